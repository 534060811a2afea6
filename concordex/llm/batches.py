"""Shared executor-side helpers for processing Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BYTES_PER_CHUNK = 4 << 20
BYTES_PER_CALL = 1 << 20


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of consecutive items whose total size, excluding each slice's first item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows, each with about ``n_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_size(_byte_lengths(batch["text"]), n_bytes)
        )


def make_batch_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one list per column.

    The first column must be text, and each call receives about a megabyte of it.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            for row_slice in slices_by_size(_byte_lengths(columns[0]), BYTES_PER_CALL):
                yield pa.array(
                    func(*[column[row_slice].to_pylist() for column in columns]),
                    arrow_type,
                )
        # The Python worker is reused for later tasks and would otherwise retain the memory that Arrow has freed.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or the optimiser would copy the call into every filter on its result and run it twice.
    udf = arrow_udf(apply, spark_type).asNondeterministic()
    return lambda *args: udf(struct(*args))


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with the values of each row. The first column must be text."""
    return make_batch_udf(lambda *columns: map(func, *columns), return_type)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each 64-bit integer, using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def group_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
