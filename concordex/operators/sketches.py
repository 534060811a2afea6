"""Cheap estimates from fixed-size sketches, for sizing the store and detecting skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    size,
)

from concordex.functions.arrays import evaluate_once
from concordex.functions.ngrams import ngram_keys
from concordex.functions.text import word_count, words
from concordex.operators.ngram_tables import STANDARD_SIZES, create_sizes_df
from concordex.operators.postings import filter_accepted_requests

# 2^16 registers give HyperLogLog a standard error of 0.4%.
HLL_LOG2_REGISTERS = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PER_MILLES = (500, 900, 990, 999)


def estimate_ngram_cardinalities(
    documents: DataFrame, sizes: Sequence[int] = (1, *STANDARD_SIZES)
) -> DataFrame:
    """Return the exact total and approximate distinct n-gram counts per size. Only the sketches are shuffled."""
    estimate = hll_sketch_estimate(hll_sketch_agg("key", HLL_LOG2_REGISTERS))
    keys_by_size = map_from_arrays(
        lit(list(sizes)), array(*[ngram_keys(col("words"), n) for n in sizes])
    )
    counts = (
        documents.select(evaluate_once(words("text")).alias("words"))
        .select(explode(keys_by_size).alias("n", "keys"))
        .select("n", explode("keys").alias("key"))
        .groupBy("n")
        .agg(count("*").alias("n_occurrences"), estimate.alias("approx_distinct"))
    )
    return (
        create_sizes_df(documents.sparkSession, sizes)
        .join(counts, "n", "left")
        .fillna(0)
    )


def find_frequent_words(
    requests: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every word with at least ``share`` of the accepted requests, and none with less than ``share - error``.

    A frequent-items sketch with m counters is off by at most 3.5 / m of the total. The sketch is sized to keep this
    under half the allowed error, and the cutoff is the midpoint of the error margin.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"expected 0 < error < share <= 1, got error {error} and share {share}"
        )
    max_items = math.ceil(1 / (share - error))
    frequent_items = expr(
        f"approx_top_k(word, {max_items}, {max(math.ceil(8 / error), max_items)})"
    )
    return (
        filter_accepted_requests(requests)
        .agg(frequent_items.alias("frequent"), count("*").alias("n_total"))
        .select(inline("frequent").alias("word", "approx_requests"), "n_total")
        .filter(col("approx_requests") >= (share - error / 2) * col("n_total"))
    )


def estimate_length_quantiles(
    documents: DataFrame, postings: DataFrame, per_milles: Sequence[int] = PER_MILLES
) -> DataFrame:
    """Estimate quantiles of words per article, articles per word and positions per posting."""
    metrics = {
        "words_per_article": documents.select(word_count("text")),
        "articles_per_word": postings.groupBy("word").count().select("count"),
        "positions_per_posting": postings.select(size("positions").cast("long")),
    }
    quantiles = percentile_approx(
        "value", [per_mille / 1000 for per_mille in per_milles], QUANTILE_ACCURACY
    )
    summaries = [
        values.toDF("value").agg(
            lit(name).alias("measure"),
            count("*").alias("n_values"),
            quantiles.alias("all"),
        )
        for name, values in metrics.items()
    ]
    return (
        reduce(DataFrame.unionByName, summaries)
        .select("*", posexplode(lit(list(per_milles))).alias("index", "per_mille"))
        .select(
            "measure",
            "per_mille",
            "n_values",
            get("all", "index").alias("approx_value"),
        )
    )
