"""A distributed count-min sketch that finds the text positions whose key may occur more than once in a corpus.

A single-machine sketch would saturate after a few gigabytes of text. This one scales with the corpus because it is
hash-partitioned into slices by key. Each input partition shuffles its sparse sketch entries to their slices, where
the partial sketches are merged and probed. The sketch is never broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, xxhash64

from concordex.llm.batches import (
    positions_within_groups,
    group_start_indices,
    iter_text_chunks,
)
from concordex.llm.records import (
    BLOCK_SCHEMA,
    Batches,
    partition_by_hash,
    map_texts_to_blocks,
    aggregate_bitmaps,
    hash_document_keys,
    apply_per_shard,
    received,
)
from concordex.llm.steps import checkpointed, document_key, join_results, text_bytes

# With one key per word and this much text per slice, about 2% of unique keys are falsely reported as repeated.
TEXT_BYTES_PER_SLICE = 16 << 20
WIDTH_BITS = 23
# One odd multiplier for each row of the sketch.
ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
REPEAT_THRESHOLD = 2

ENTRY_DTYPE = np.dtype(
    [("key", "u4"), ("count", "u1"), ("slot", "i8"), ("place", "i4")]
)
CANDIDATE_DTYPE = np.dtype([("slot", "i8"), ("place", "i4")])

KeyExtractor = Callable[[bytes], np.ndarray]


class SketchSlice:
    """One slice of the sketch. Counters saturate at ``REPEAT_THRESHOLD``, since higher counts are never needed."""

    def __init__(self, width_bits: int = WIDTH_BITS) -> None:
        self._shift = 32 - width_bits
        self._rows = np.zeros((len(ROW_MULTIPLIERS), 1 << width_bits), np.uint8)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        occurrences = np.repeat(keys, counts)
        for row, multiplier in zip(self._rows, ROW_MULTIPLIERS):
            cells, increments = np.unique(
                self._cells(occurrences, multiplier), return_counts=True
            )
            row[cells] = np.minimum(row[cells] + increments, REPEAT_THRESHOLD)

    def estimates(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count, capped at ``REPEAT_THRESHOLD``. Counts up to the cap are never underestimated."""
        return np.minimum.reduce(
            [row[self._cells(keys, m)] for row, m in zip(self._rows, ROW_MULTIPLIERS)]
        )

    def _cells(self, keys: np.ndarray, multiplier: int) -> np.ndarray:
        return keys * np.uint32(multiplier) >> self._shift


def estimate_num_slices(docs_df: DataFrame) -> int:
    """Estimate the number of slices from the total text size, with the default parallelism as the minimum."""
    n_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(n_bytes / TEXT_BYTES_PER_SLICE),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )


def find_candidate_texts(
    docs_df: DataFrame, keys_of: KeyExtractor, n_slices: int
) -> DataFrame:
    """Return ``(id, text_hash, text, marks)`` for the rows containing a key that is estimated to repeat.

    ``keys_of`` returns a 64-bit hash for each position in a text. ``marks`` is a bitmap of every position whose key
    also occurs at another position in any row, plus a few false positives.
    """
    slot = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("slot")
    texts = docs_df.select(slot, *document_key(), text_bytes())
    return join_results(
        texts, _candidate_bitmaps(texts, keys_of, n_slices), "slot"
    ).drop("slot")


@checkpointed
def _candidate_bitmaps(
    texts: DataFrame, keys_of: KeyExtractor, n_slices: int
) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            entries, keys = _build_sparse_sketch(chunk, keys_of)
            yield partition_by_hash(
                entries,
                np.where(
                    entries["count"] > 0, keys, hash_document_keys(entries, ["slot"])
                ),
                n_slices,
            )

    def merge_and_probe(batches: Batches) -> Batches:
        blocks, sketch = list(batches), SketchSlice()
        for entries in received(blocks, ENTRY_DTYPE):
            sketch.add(entries["key"], entries["count"])
        for entries in received(blocks, ENTRY_DTYPE):
            is_candidate = (entries["count"] == 0) | (
                sketch.estimates(entries["key"]) >= REPEAT_THRESHOLD
            )
            candidates = entries[is_candidate][list(CANDIDATE_DTYPE.names)].astype(
                CANDIDATE_DTYPE
            )
            yield partition_by_hash(
                candidates, hash_document_keys(candidates, ["slot"]), n_slices
            )

    sketches_df = map_texts_to_blocks(texts, sketch_partition)
    return aggregate_bitmaps(
        apply_per_shard(sketches_df, n_slices, merge_and_probe, BLOCK_SCHEMA),
        n_slices,
        CANDIDATE_DTYPE,
    )


def _build_sparse_sketch(
    chunk: pa.RecordBatch, keys_of: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sketch entry and the 64-bit key for each position in a chunk of texts.

    Only the first entry for a key stores its count. Later entries have a count of zero: they are known duplicates and
    need not be shuffled to the key's slice. This avoids skew even if a passage appears in a third of the corpus.
    """
    keys_by_text = [keys_of(text) for text in chunk["text"].to_pylist()]
    keys, sizes = np.concatenate(keys_by_text), np.array(
        [len(keys) for keys in keys_by_text]
    )
    entries = np.zeros(len(keys), ENTRY_DTYPE)
    entries["key"] = keys.astype(np.uint32)
    entries["slot"] = np.repeat(chunk["slot"].to_numpy(), sizes)
    entries["place"] = positions_within_groups(sizes)
    sort_order = np.argsort(keys)
    starts = group_start_indices(keys[sort_order])
    entries["count"][np.minimum.reduceat(sort_order, starts)] = np.minimum(
        np.diff(starts, append=len(keys)), REPEAT_THRESHOLD
    )
    return entries, keys
