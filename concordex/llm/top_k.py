"""Exact top-k search by inner product.

Queries are partitioned into blocks and the corpus into shards. Each (block, shard) pair is a tile: one task multiplies
its two matrices and keeps the top k results per query. The partial results are then merged by tree aggregation.
Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from concordex.sources.scratch import MeasuredDataFrame, materialize_measured

TILE_SIDE_BYTES = 16 << 20
MAX_SCORES_PER_BATCH = 1 << 20
MERGE_FAN_IN = 16
LONG_RANGE = (-(2**63), 2**63 - 1)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    tile_side_bytes: int = TILE_SIDE_BYTES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products, breaking ties by lower ID.

    Both inputs are ``(vec_id, vector, …)`` with integer components. Corpus rows with the query's own ID are
    excluded, and rows with a null ID, vector or component are ignored. Shorter or empty vectors are zero-padded.
    Queries are deduplicated, but duplicate corpus rows are ranked separately. Scores are exact and clamped to the long
    range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_side = _with_row_numbers(_filter_valid_vectors(queries).distinct())
    corpus_side = _with_row_numbers(_filter_valid_vectors(corpus))
    n_blocks = max(math.ceil(query_side.n_bytes / tile_side_bytes), 1)
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(corpus_side.n_bytes / tile_side_bytes), math.ceil(n_cores / n_blocks)
    )

    def assign_tiles(
        side: MeasuredDataFrame, key: str, n_parts: int, other_key: str, n_replicas: int
    ) -> DataFrame:
        part = pmod(xxhash64("row_no"), lit(n_parts)).cast("int").alias(key)
        return side.rows.select(
            "*", part, explode(sequence(lit(0), lit(n_replicas - 1))).alias(other_key)
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return block.select(["row_no", "vec_id", "shard"]).append_column(
            "best", _tile_top_k(block, shard, k)
        )

    blocks = assign_tiles(query_side, "block", n_blocks, "shard", n_shards).groupBy(
        "block", "shard"
    )
    shards = assign_tiles(corpus_side, "shard", n_shards, "block", n_blocks).groupBy(
        "block", "shard"
    )
    top_k = blocks.cogroup(shards).applyInArrow(
        search_tile,
        "row_no long, vec_id long, shard int, best array<struct<inverted_score: long, vec_id: long>>",
    )
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while n_shards > 1:
        top_k = top_k.groupBy(
            "row_no", "vec_id", floor(col("shard") / MERGE_FAN_IN).alias("shard")
        ).agg(merged)
        n_shards = math.ceil(n_shards / MERGE_FAN_IN)
    return top_k.select(
        col("vec_id").alias("query_id"), posexplode(sort_array("best"))
    ).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        bitwise_not("col.inverted_score").alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _with_row_numbers(vectors: DataFrame) -> MeasuredDataFrame:
    """Add ``row_no`` to spread duplicate rows across tiles, and materialize it so it is stable across task retries."""
    return materialize_measured(
        vectors.withColumn("row_no", monotonically_increasing_id())
    )


def _tile_top_k(block: pa.Table, shard: pa.Table, k: int) -> pa.Array:
    """Return each query's top ``k`` rows, unsorted. Scores are bitwise inverted so an ascending sort ranks them."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    query_matrix, corpus_matrix = _to_padded_matrices(block["vector"], shard["vector"])
    counts = [[0]]
    scores = [np.empty(0, np.int64)]
    top_ids = [np.empty(0, np.int64)]
    batch_size = max(MAX_SCORES_PER_BATCH // max(len(corpus_ids), 1), 1)
    for start in range(0, len(query_ids), batch_size):
        products = query_matrix[start : start + batch_size] @ corpus_matrix.T
        products = (
            np.clip(products, *LONG_RANGE) if products.dtype == object else products
        ).astype(np.int64)
        mask = _top_k_mask(
            products, query_ids[start : start + batch_size, None] != corpus_ids, k
        )
        rows, columns = np.nonzero(mask)
        counts.append(np.bincount(rows, minlength=len(products)))
        scores.append(products[rows, columns])
        top_ids.append(corpus_ids[columns])
    entries = pa.StructArray.from_arrays(
        [~np.concatenate(scores), np.concatenate(top_ids)], ["inverted_score", "vec_id"]
    )
    return pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(counts), dtype=np.int32), entries
    )


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest allowed scores per row, without sorting. Ties go to the lowest index."""
    if scores.shape[1] <= k:
        return allowed
    threshold = np.partition(np.where(allowed, scores, LONG_RANGE[0]), -k, axis=1)[
        :, -k, None
    ]
    above_threshold = allowed & (scores > threshold)
    at_threshold = allowed & (scores == threshold)
    n_remaining = k - above_threshold.sum(axis=1)
    has_excess_ties = at_threshold.sum(axis=1) > n_remaining
    at_threshold[has_excess_ties] &= (
        np.cumsum(at_threshold[has_excess_ties], axis=1)
        <= n_remaining[has_excess_ties, None]
    )
    return above_threshold | at_threshold


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vector columns to equal width, in the fastest dtype that keeps their product's partial sums exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = int(max(row_lengths.max(initial=0) for row_lengths in lengths))
    matrices, bound = [], width
    for column, row_lengths in zip(columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        matrices.append(matrix)
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    exact_limits = {
        np.float32: 2**24,
        np.float64: 2**53,
        np.int64: LONG_RANGE[1],
        object: math.inf,
    }
    dtype = next(dtype for dtype, limit in exact_limits.items() if bound <= limit)
    return [matrix.astype(dtype) for matrix in matrices]
