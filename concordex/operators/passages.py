"""Convert the matches from :func:`concordex.operators.reuse.match_submissions` into text passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    inline_outer,
    lag,
    lead,
    lit,
    struct,
    when,
)

from concordex.functions.arrays import evaluate_once
from concordex.functions.text import view_index
from concordex.operators.joins import (
    lookup_join,
    bloom_prefilter,
    is_bloom_selective,
    filter_by_keys,
)
from concordex.operators.reuse import MATCH_SIZE, PAIR, collect_runs
from concordex.sources.scratch import materialize_measured

# Matches expand to several times their size during passage extraction, so keep the input per task small.
MATCH_BYTES_PER_TASK = 4 << 20


def find_verbatim_passages(matches: DataFrame, n: int = MATCH_SIZE) -> DataFrame:
    """Return every maximal run of hits that is consecutive in both the submission and the article.

    A *hit* is a pair of positions, one in each text, where the same matching n-gram starts. A line repeated 2,000
    times in both texts has millions of hits but only thousands of passages, so only hits that open or close a passage
    are generated. Along each diagonal (same offset between the two positions), opening and closing hits alternate.
    """
    start = col("submission_pos")
    diagonal_window = Window.partitionBy(*PAIR, start - col("doc_pos")).orderBy(
        start, "closes"
    )
    return (
        _find_boundary_hits(_with_neighbours(matches))
        .withColumn("n_words", lead(start).over(diagonal_window) - start + n)
        .filter(~col("closes"))
        .drop("closes")
    )


def _with_neighbours(matches: DataFrame) -> DataFrame:
    """Return two rows per occurrence of a matching n-gram on either ``side`` of a pair.

    ``neighbour`` is the matching n-gram one word earlier, or one word later when ``closes`` is true. It is null if
    none starts there. An n-gram is identified by its first position in the submission.
    """
    pos, ngram = col("pos"), col("ngram")
    positions_by_side = create_map(
        lit("submission"), col("occurs"), lit("article"), col("doc_occurs")
    )
    text_window = Window.partitionBy(*PAIR, "side").orderBy(pos)
    prev_ngram = when(
        lag(pos).over(text_window) == pos - 1, lag(ngram).over(text_window)
    )
    next_ngram = when(
        lead(pos).over(text_window) == pos + 1, lead(ngram).over(text_window)
    )
    materialized = materialize_measured(matches.select(*PAIR, "occurs", "doc_occurs"))
    n_partitions = max(
        materialized.n_bytes // MATCH_BYTES_PER_TASK + 1,
        matches.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        materialized.rows.repartition(n_partitions, *PAIR)
        .select(
            *PAIR,
            col("occurs")[0].alias("ngram"),
            explode(positions_by_side).alias("side", "positions"),
        )
        .select(*PAIR, "ngram", "side", explode("positions").alias("pos"))
        .withColumn(
            "neighbours", create_map(lit(False), prev_ngram, lit(True), next_ngram)
        )
        .select(
            *PAIR,
            "ngram",
            "side",
            "pos",
            explode("neighbours").alias("closes", "neighbour"),
        )
    )


def _find_boundary_hits(occurrences: DataFrame) -> DataFrame:
    """Return the hits that open or close a passage: those whose neighbours in the two texts differ or are null.

    Occurrences are grouped by neighbour and only non-matching groups are paired, so interior hits are never generated.
    """

    def collect_groups(side: str) -> Column:
        return collect_list(
            when(col("side") == side, struct("neighbour", "positions"))
        ).alias(side)

    return (
        occurrences.groupBy(*PAIR, "ngram", "closes", "side", "neighbour")
        .agg(collect_list("pos").alias("positions"))
        .groupBy(*PAIR, "ngram", "closes")
        .agg(collect_groups("submission"), collect_groups("article"))
        .withColumn("submission", explode("submission"))
        .withColumn("article", explode("article"))
        .filter(
            coalesce(col("submission.neighbour") != col("article.neighbour"), lit(True))
        )
        .withColumn("submission_pos", explode("submission.positions"))
        .select(
            *PAIR,
            "closes",
            "submission_pos",
            explode("article.positions").alias("doc_pos"),
        )
    )


def with_character_spans(
    passages: DataFrame, submissions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add start and end character offsets in both original texts to the output of :func:`find_verbatim_passages`."""
    materialized = materialize_measured(passages)
    result = materialized.rows
    for side, texts in (("submission", submissions), ("doc", documents)):
        key = f"{side}_id"
        first_pos = col(f"{side}_pos")
        filtered_texts = (
            bloom_prefilter(texts, materialized, key)
            if is_bloom_selective(texts, materialized.n_rows)
            else filter_by_keys(texts, materialized, key)
        )
        spans = filtered_texts.select(
            key, evaluate_once(view_index("text")).alias("spans")
        )
        offsets = spans.select(
            key,
            col("spans.start_char").alias("starts"),
            col("spans.end_char").alias("ends"),
        )
        result = lookup_join(result, offsets, key).select(
            *result.columns,
            col("starts")[first_pos].alias(f"{side}_start"),
            col("ends")[first_pos + col("n_words") - 1].alias(f"{side}_end"),
        )
    return result


def find_edited_passages(
    matches: DataFrame, n: int = MATCH_SIZE, max_gap: int = 10, min_covered: int = 10
) -> DataFrame:
    """Return the submission spans covered by a single source, allowing gaps of at most ``max_gap`` words."""
    first_pos = col("first_pos")
    last_pos = col("last_pos")
    pair_window = Window.partitionBy(*PAIR).orderBy(first_pos)
    return (
        matches.groupBy(*PAIR)
        .agg(collect_runs("occurs", n).alias("runs"))
        .select(*PAIR, inline_outer("runs"))
        .withColumn("gap", first_pos - lag(last_pos).over(pair_window) - 1)
        .withColumn("stretch", count_if(col("gap") > max_gap).over(pair_window))
        .groupBy(*PAIR, "stretch")
        .agg(
            F.min(first_pos).alias("first_pos"),
            F.max(last_pos).alias("last_pos"),
            F.sum(last_pos - first_pos + 1).alias("n_covered"),
            (count("*") - 1).alias("n_gaps"),
        )
        .filter(col("n_covered") >= min_covered)
        .drop("stretch")
    )
