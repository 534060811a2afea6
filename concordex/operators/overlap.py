"""Text overlap within one collection: between articles, or between submissions.

Texts are linked only by n-grams found in at most ``max_doc_freq`` texts, which bounds the pairs per n-gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, posexplode, size

from concordex.operators.graphs import connected_components
from concordex.operators.groups import collect_small_groups
from concordex.operators.joins import broadcast_prefilter
from concordex.operators.ngram_tables import (
    BOILERPLATE_DOC_THRESHOLD,
    build_hashed_ngrams,
)
from concordex.sources.scratch import materialize_measured


def _count_shared_by_pair(ngram_groups: DataFrame) -> DataFrame:
    """Return ``(a, b, n_shared)`` with a < b. N-grams with the same members, as in a passage, are exploded once."""
    return (
        ngram_groups.groupBy("members")
        .count()
        .select("*", posexplode("members").alias("index", "a"))
        .select(
            "a",
            explode(F.slice("members", col("index") + 2, size("members"))).alias("b"),
            "count",
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_shared"))
    )


def find_overlapping_articles(
    ngrams: DataFrame, max_doc_freq: int = BOILERPLATE_DOC_THRESHOLD
) -> DataFrame:
    """Find document pairs that share non-boilerplate n-grams, with each document's overlap ratio."""
    ngram_groups = collect_small_groups(
        ngrams.select("hash", "doc_id", "n_hashes"), "hash", "doc_id", max_doc_freq
    )
    return _count_shared_by_pair(ngram_groups).select(
        col("a.doc_id").alias("doc_a"),
        col("b.doc_id").alias("doc_b"),
        "n_shared",
        (col("n_shared") / col("a.n_hashes")).alias("share_a"),
        (col("n_shared") / col("b.n_hashes")).alias("share_b"),
    )


def cluster_articles(
    ngrams: DataFrame, max_doc_freq: int = BOILERPLATE_DOC_THRESHOLD
) -> DataFrame:
    """Cluster documents into connected components by shared n-grams, each identified by its lowest document id."""
    ngram_groups = collect_small_groups(
        ngrams.select("hash", "doc_id"), "hash", "doc_id", max_doc_freq
    )
    doc_ids = col("members.doc_id")
    # Linking each group's documents to its first one gives the same components as linking all pairs.
    edges = ngram_groups.select(doc_ids[0].alias("a"), explode(doc_ids).alias("b"))
    return connected_components(edges).toDF("doc_id", "family_id", "family_size")


def find_colluding_submissions(
    submissions: DataFrame,
    article_ngrams: DataFrame,
    n: int,
    max_doc_freq: int = BOILERPLATE_DOC_THRESHOLD,
) -> DataFrame:
    """Find submission pairs that share n-grams found in no article, excluding pairs known to have the same author."""
    ngrams = build_hashed_ngrams(
        submissions, n, "submitted_at", "author_id", id_column="submission_id"
    )
    sortable_by_time = ngrams.select(
        "hash", "submitted_at", "submission_id", "author_id", "n_hashes"
    )
    shared, n_shared, _ = materialize_measured(
        collect_small_groups(sortable_by_time, "hash", "submission_id", max_doc_freq)
    )
    article_hashes = broadcast_prefilter(
        article_ngrams.select("hash"), shared, "hash", n_wanted=n_shared
    ).distinct()
    return (
        _count_shared_by_pair(
            shared.join(article_hashes.hint("merge"), "hash", "left_anti")
        )
        .filter(coalesce(col("a.author_id") != col("b.author_id"), lit(True)))
        .select(
            col("a.submission_id").alias("earlier_id"),
            col("b.submission_id").alias("later_id"),
            "n_shared",
            (col("n_shared") / col("b.n_hashes")).alias("later_share"),
        )
    )
