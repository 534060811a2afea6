"""Shuffle helpers for large numbers of tiny records, such as one per word in a corpus.

Storing each record as its own row would take five times the space, so a task packs its records for each shard into a
single compressed block before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from concordex.llm.batches import group_start_indices, splitmix64

BLOCK_SCHEMA = "shard int, block binary"
RECORDS_PER_CHUNK = 1 << 19
MARKED_TEXTS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def map_texts_to_blocks(
    texts: DataFrame, func: Callable[[Batches], Batches]
) -> DataFrame:
    """Apply ``func`` to each partition of ``texts (id, text_hash, ...)`` to produce blocks.

    A record's shard may depend on the other rows in its batch, so rows are sorted to keep the assignment
    deterministic. A task retried after some shards have read its original output must send every record to the same
    shard as before.
    """
    return texts.sortWithinPartitions("id", "text_hash").mapInArrow(func, BLOCK_SCHEMA)


def apply_per_shard(
    blocks: DataFrame, n_shards: int, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Repartition ``blocks`` by shard and apply ``func`` to each partition."""
    return blocks.repartitionById(n_shards, "shard").mapInArrow(func, schema)


def partition_by_hash(
    records: np.ndarray, hashes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Partition records by their upper 32 hash bits into one block per non-empty shard, preserving record order."""
    shards = ((hashes >> 32) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    starts = group_start_indices(shards[order])
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    # Transpose into byte planes: ids and positions change little between records, so the planes compress very well.
    blocks = [
        zstandard.compress(record_bytes.take(indices, axis=0).T.tobytes(), 1)
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shards[order[starts]], pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def received(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Decompress blocks and yield their records in chunks of about ``RECORDS_PER_CHUNK``."""

    def decode_records(byte_planes: list[np.ndarray]) -> np.ndarray:
        return np.ascontiguousarray(np.hstack(byte_planes).T).view(dtype).ravel()

    buffer, n_buffered = [], 0
    for block in (block for batch in batches for block in batch["block"]):
        buffer.append(
            np.frombuffer(zstandard.decompress(block.as_py()), np.uint8).reshape(
                dtype.itemsize, -1
            )
        )
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= RECORDS_PER_CHUNK:
            yield decode_records(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield decode_records(buffer)


def hash_document_keys(records: np.ndarray, key_fields: Sequence[str]) -> np.ndarray:
    """Hash the document key fields of each record."""
    return splitmix64(sum(records[field] for field in key_fields))


def aggregate_bitmaps(blocks: DataFrame, n_shards: int, dtype: np.dtype) -> DataFrame:
    """Aggregate record positions into one bitmap per document, returning the key columns and ``marks``.

    Records must consist of the document key fields and ``place``, and be partitioned by :func:`hash_document_keys`.
    """
    key_fields = [field for field in dtype.names if field != "place"]

    def build_bitmaps(batches: Batches) -> Batches:
        bits_by_key: dict[tuple, int] = defaultdict(int)
        for records in received(batches, dtype):
            records = records[np.lexsort([records[field] for field in key_fields])]
            starts = group_start_indices(*[records[field] for field in key_fields])
            for key, positions in zip(
                records[key_fields][starts].tolist(),
                np.split(records["place"], starts[1:]),
            ):
                bits_by_key[key] |= int.from_bytes(
                    np.packbits(np.bincount(positions) > 0, bitorder="little"), "little"
                )
        if bits_by_key:
            bitmaps = [
                bits.to_bytes((bits.bit_length() + 7) // 8, "little")
                for bits in bits_by_key.values()
            ]
            table = pa.table(
                [*map(list, zip(*bits_by_key)), bitmaps], [*key_fields, "marks"]
            )
            yield from table.to_batches(MARKED_TEXTS_PER_BATCH)

    return apply_per_shard(
        blocks,
        n_shards,
        build_bitmaps,
        ", ".join(f"{field} long" for field in key_fields) + ", marks binary",
    )


def bitmap_positions(bitmap: bytes, n_positions: int) -> np.ndarray:
    """Return the indices of the set bits among the first ``n_positions`` bits of ``bitmap``."""
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[:n_positions]
    )
