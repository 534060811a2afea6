"""Approximate queries with known error bounds, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.operators import prescreen, sketches
from concordex.operators.postings import build_postings
from concordex.operators.whole_copies import find_near_duplicates
from concordex.plans.hashing import publish_bloom_filter
from concordex.sources.inputs import read_table, read_texts
from concordex.sources.store import Store


def approx_store_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words and n-grams, to size the tables before building them.

    Returns one row per n-gram size: 1 (words), 5, 7 and 10. ``n_occurrences`` is exact; ``approx_distinct`` has a
    standard error below 0.5%.
    """
    return sketches.estimate_ngram_cardinalities(
        read_texts(spark, data_dir, "articles")
    )


def approx_hot_update_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot index keys that receive at least 0.5% of all accepted upsert requests.

    Words slightly below the threshold may be included. ``approx_requests`` is accurate to within 0.1% of ``n_total``.
    """
    return sketches.find_frequent_words(read_table(spark, data_dir, "index_updates"))


def approx_posting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of article and posting list lengths, to plan for skew in the index.

    Returns the p50, p90, p99 and p99.9 of words per article, articles per word and positions per posting.
    The relative rank error is at most 0.01%.
    """
    articles = read_texts(spark, data_dir, "articles")
    return sketches.estimate_length_quantiles(articles, build_postings(articles))


def approx_ngram_prescreen(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Screen submissions against a stored Bloom filter of article n-grams, so those with no hits skip full matching.

    ``n_maybe`` of a submission's ``n_ngrams`` may occur in an article. There are no false negatives: 0 means no match.
    """
    bloom_filter = publish_bloom_filter(
        Store.in_scratch(spark), n, read_texts(spark, data_dir, "articles")
    )
    return prescreen.screen_submissions(
        read_texts(spark, data_dir, "submissions"), bloom_filter, n
    )


def approx_whole_copy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions that are near-duplicates of an article. False negatives are possible but rare.

    Returns one row per pair with a 5-gram Jaccard similarity of at least 0.7, along with that similarity.
    """
    pairs = find_near_duplicates(
        read_texts(spark, data_dir, "submissions"),
        read_texts(spark, data_dir, "articles"),
    )
    return pairs.withColumnRenamed("similarity", "approx_similarity")
