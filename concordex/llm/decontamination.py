"""Benchmark decontamination: find and drop training documents that overlap with benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from concordex.llm.steps import (
    checkpointed,
    document_id,
    join_results,
    with_document_key,
    unpack_rows,
)
from concordex.llm.token_index import (
    build_index,
    find_phrases,
    indexed_documents,
    tokenize,
)
from concordex.operators.joins import lookup_join


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(item_id, words)`` for each sliding window of ``window_words`` words in a benchmark item.

    Shorter items produce a single window, and empty items produce none.
    """
    items = benchmark.select("item_id", tokenize(col("text")).alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.withColumn("start", explode(starts))
    return windows.select(
        "item_id", F.slice("words", col("start"), window_words).alias("words")
    )


@checkpointed
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    one_word_in: int = 20,
    slop: int = 0,
) -> DataFrame:
    """Match ``docs (doc_id, text, …)`` against the windows of ``benchmark (item_id, text)``.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash`` (distinguishes rows with the same
    id), ``n_words``, ``spans`` (word offsets of each match, end exclusive), ``n_hit`` (number of words covered by any
    span), ``item_ids`` (sorted and deduplicated) and ``contaminated`` (true if at least ``1 / one_word_in`` of the
    words are covered). ``slop`` allows matched words to be displaced by up to that many positions.

    Null text in either input counts as zero words. Items with a null id still match but are omitted from
    ``item_ids``. Empty ``docs`` gives an empty result; an empty ``benchmark`` gives no matches.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    index = build_index(docs)
    matches = (
        find_phrases(index, benchmark_windows(benchmark, window_words), slop)
        .groupBy("segment", "doc_no")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    array_cols = [
        sort_array(coalesce(name, array())).alias(name)
        for name in ("spans", "item_ids")
    ]
    return (
        join_results(indexed_documents(index), matches, ["segment", "doc_no"], "left")
        .select("doc_id", "text_hash", "n_words", *array_cols)
        .withColumn("n_hit", _count_covered_words(col("spans")))
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (one_word_in * col("n_hit") >= col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    one_word_in: int = 20,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows flagged by :func:`contamination`, preserving all input columns."""
    contaminated = contamination(
        docs, benchmark, window_words, one_word_in, slop
    ).filter("contaminated")
    contaminated_keys = contaminated.select(document_id(), "text_hash").distinct()
    return unpack_rows(
        lookup_join(
            with_document_key(docs), contaminated_keys, ["id", "text_hash"], "left_anti"
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    return aggregate(
        spans, struct(lit(0).cast("long").alias("n"), lit(0).alias("end")), merge_span
    )["n"]
