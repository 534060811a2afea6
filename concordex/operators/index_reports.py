"""Reports on index health and upsert requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from concordex.functions.text import index_key, words
from concordex.operators.groups import first_per_group
from concordex.operators.joins import broadcast_prefilter
from concordex.operators.postings import (
    POSTING_COLUMNS,
    filter_accepted_requests,
    build_postings,
    is_accepted,
    get_stored_postings,
    flatten_index,
)


def count_posting_copies(entries: DataFrame) -> DataFrame:
    """Count the copies of each posting in a nested index and the segments that contain it."""
    per_segment = flatten_index(entries).groupBy(*POSTING_COLUMNS, "segment_id").count()
    return per_segment.groupBy(*POSTING_COLUMNS).agg(
        F.sum("count").alias("n_copies"), count("*").alias("n_segments")
    )


def check_format(entries: DataFrame) -> DataFrame:
    """Count incomplete, empty and out-of-order entries and pairs in each segment of a nested index."""
    pairs = coalesce("doc_list", array())

    def count_pairs(predicate: Callable[[Column], Column]) -> Column:
        return F.sum(size(F.filter(pairs, lambda pair: predicate(pair))))

    def is_unordered(pair: Column) -> Column:
        return pair["positions"] != sort_array(array_distinct(pair["positions"]))

    return entries.groupBy("segment_id").agg(
        count("*").alias("n_entries"),
        count_if(col("word").isNull()).alias("n_no_word"),
        count_if(col("doc_list").isNull()).alias("n_no_list"),
        count_if(array_size("doc_list") == 0).alias("n_empty_list"),
        F.sum(size(pairs)).alias("n_pairs"),
        count_pairs(
            lambda pair: pair["doc_id"].isNull() | pair["positions"].isNull()
        ).alias("n_incomplete"),
        count_pairs(lambda pair: array_size(pair["positions"]) == 0).alias(
            "n_empty_positions"
        ),
        count_pairs(is_unordered).alias("n_unordered"),
    )


def entry_sizes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the size of each word's entry after the requests are applied."""
    postings = (
        flatten_index(entries)
        .select(*POSTING_COLUMNS)
        .unionByName(filter_accepted_requests(requests).select(*POSTING_COLUMNS))
        .distinct()
    )
    n_positions = size("positions").cast("long")
    return postings.groupBy("word").agg(
        count("*").alias("n_postings"),
        count_distinct("doc_id").alias("n_docs"),
        F.sum(n_positions).alias("n_positions"),
        F.max(n_positions).alias("max_positions"),
    )


def request_outcomes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the outcome of each upsert request when all are applied in order of ``sent_at``, then ``update_id``.

    Requests are not replayed sequentially. A request adds a posting if it is the first for a posting that is not
    stored, and creates an entry if it is the first accepted request for a word without one.
    """
    accepted = filter_accepted_requests(requests)
    order_by = ["sent_at", "update_id"]
    new_postings = first_per_group(accepted, POSTING_COLUMNS, order_by).join(
        get_stored_postings(entries), POSTING_COLUMNS, "left_anti"
    )
    new_entries = first_per_group(accepted, ["word"], order_by).join(
        entries.select("word").distinct(), "word", "left_anti"
    )
    outcome = (
        when(~col("accepted"), "rejected")
        .when(col("creates"), "created")
        .when(col("adds"), "appended")
        .otherwise("unchanged")
    )
    return (
        requests.select(
            "update_id",
            index_key("word").alias("word"),
            is_accepted().alias("accepted"),
        )
        .distinct()
        .join(
            new_postings.select("update_id", lit(True).alias("adds")),
            "update_id",
            "left",
        )
        .join(
            new_entries.select("update_id", lit(True).alias("creates")),
            "update_id",
            "left",
        )
        .select("update_id", "word", outcome.alias("outcome"))
    )


def staleness(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each document's current, stale and missing postings by comparing the index with its text."""
    stored = get_stored_postings(entries)
    indexed_docs = broadcast_prefilter(
        documents, flatten_index(entries).select("doc_id").distinct(), "doc_id"
    )
    expected = build_postings(indexed_docs).withColumn("is_true", lit(True))
    stored_counts = (
        stored.join(expected.hint("merge"), POSTING_COLUMNS, "left")
        .groupBy("doc_id")
        .agg(count("*").alias("n_stored"), count("is_true").alias("n_current"))
    )
    expected_counts = documents.select(
        "doc_id", size(array_distinct(words("text"))).alias("n_true")
    )
    return (
        expected_counts.join(stored_counts, "doc_id", "full")
        .withColumn("is_orphan", col("n_true").isNull())
        .fillna(0, ["n_true", "n_stored", "n_current"])
        .select(
            "doc_id",
            "n_current",
            (col("n_stored") - col("n_current")).alias("n_stale"),
            (col("n_true") - col("n_current")).alias("n_missing"),
            "is_orphan",
        )
    )


def compare_entry_sizes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the postings per word in two snapshots of an index."""
    combined = before.select("word", lit(True).alias("old")).unionByName(
        after.select("word", lit(False).alias("old"))
    )
    return combined.groupBy("word").agg(
        count_if("old").alias("n_before"), count_if(~col("old")).alias("n_after")
    )
