"""Cluster documents by topic into index shards, so that a search reads only a few shards.

Uses spherical k-means on hashed TF-IDF vectors, with soft assignments and centroids taken relative to the corpus
mean. Hard assignments get stuck immediately on sparse texts, since each document pulls its own centroid towards
itself. The model has ``N_FEATURES`` rows regardless of vocabulary size, and tasks emit only partial sums of that size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, size, transform

from concordex.functions.arrays import evaluate_once, total
from concordex.functions.text import ngram_occurrences, space_delimited_words
from concordex.sources.scratch import materialize_measured

N_SHARDS = 12
N_FEATURES = 1 << 14
N_PASSES = 8

MODEL_SCHEMA = "feature INT, weights ARRAY<DOUBLE>"


def term_counts(documents: DataFrame) -> DataFrame:
    """Return the hashed terms (``features``), their ``counts`` and ``n_words`` for each document that has words."""
    features = transform(
        "terms", lambda term: pmod(F.hash(term["ngram"]), lit(N_FEATURES))
    )
    counts = transform("terms", lambda term: size(term["positions"]))
    return (
        documents.select(
            "doc_id",
            evaluate_once(ngram_occurrences(space_delimited_words("text"))).alias(
                "terms"
            ),
        )
        .filter(size("terms") > 0)
        .select("doc_id", features.alias("features"), counts.alias("counts"))
        .withColumn("n_words", total(col("counts")))
    )


def train(terms: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """Fit the model on the output of :func:`term_counts` and return each feature's weight for each shard.

    Texts are deduplicated first so that a large group of duplicates cannot bias the centroids.
    """
    texts, n_texts, _ = materialize_measured(
        terms.select("features", "counts").distinct()
    )
    doc_freq = _to_feature_matrix(
        texts.select(explode("features").alias("feature")).groupBy("feature").count()
    )[:, 0]
    idf = np.log((n_texts + 1) / (doc_freq + 1)) * (doc_freq > 1)

    centroids = np.random.default_rng(seed).normal(size=(N_FEATURES, n_shards))
    shard_cols = [f"shard_{k}" for k in range(n_shards)]
    schema = ", ".join(["feature int", *[f"{name} double" for name in shard_cols]])
    for _ in range(N_PASSES):
        partial_sums = texts.mapInArrow(_weighted_sums(idf, centroids), schema)
        sums = _to_feature_matrix(partial_sums.groupBy("feature").sum(*shard_cols))
        eps = np.finfo(float).eps
        centroids = sums / (sums.sum(axis=0) + eps) - sums.sum(
            axis=1, keepdims=True
        ) / (sums.sum() + eps)
        centroids /= np.linalg.norm(centroids, axis=0) + eps

    model = {
        "feature": np.arange(N_FEATURES, dtype=np.int32),
        "weights": list(centroids * idf[:, None]),
    }
    return terms.sparkSession.createDataFrame(pa.table(model), MODEL_SCHEMA)


def assign_shards(terms: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words, shard)`` for each row of :func:`term_counts`, including unseen documents."""
    weights = np.array(
        model.orderBy("feature").limit(N_FEATURES).toArrow()["weights"].to_pylist()
    )

    @arrow_udf("int")
    def predict_shard(features: pa.Array, counts: pa.Array) -> pa.Array:
        starts = features.offsets.to_numpy()[:-1] - features.offsets[0].as_py()
        indices = features.flatten().to_numpy()
        values = np.log1p(counts.flatten().to_numpy())
        scores = [
            np.add.reduceat(values * shard_weights[indices], starts)
            for shard_weights in weights.T
        ]
        return pa.array(np.argmax(scores, axis=0), pa.int32())

    return terms.select(
        "doc_id", "n_words", predict_shard("features", "counts").alias("shard")
    )


def _to_feature_matrix(df: DataFrame) -> np.ndarray:
    """Collect a DataFrame with at most one row per feature into a dense matrix of its remaining columns."""
    table = df.toArrow()
    matrix = np.zeros((N_FEATURES, table.num_columns - 1))
    matrix[table["feature"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in table.columns[1:]]
    )
    return matrix


def _weighted_sums(
    idf: np.ndarray, centroids: np.ndarray
) -> Callable[[Iterator], Iterator]:
    """Return a partition function that sums document unit vectors per shard, weighted by their soft assignments."""
    shard_centroids = np.ascontiguousarray(centroids.T, dtype=np.float32)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shard_centroids.shape)
        for batch in batches:
            indices = batch["features"].flatten().to_numpy()
            row_ids = np.repeat(
                np.arange(batch.num_rows), batch["features"].value_lengths()
            )
            values = np.log1p(batch["counts"].flatten().to_numpy()) * idf[indices]
            values /= np.sqrt(np.bincount(row_ids, values**2))[row_ids] + 1e-12
            scores = np.array(
                [
                    np.bincount(row_ids, values * centroid[indices])
                    for centroid in shard_centroids
                ]
            )
            weights = np.exp(
                (scores - scores.mean(axis=0)) / (scores.std(axis=0) + 1e-12)
            )
            for shard, membership in enumerate(weights / weights.sum(axis=0)):
                sums[shard] += np.bincount(
                    indices, values * membership[row_ids], N_FEATURES
                )
        nonzero = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [nonzero, *sums[:, nonzero]],
            ["feature", *[f"shard_{k}" for k in range(len(sums))]],
        )

    return sum_partition
