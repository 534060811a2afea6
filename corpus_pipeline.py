"""From raw documents to a training mix: filter by quality, remove copies and test data, then weigh the sources.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory of input tables, from which stages read the labels and the benchmark.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from concordex.llm import queries
from concordex.llm.decontamination import drop_contaminated
from concordex.llm.mixing import cyclic_weights, mix_sources
from concordex.llm.quality import with_quality
from concordex.llm.simhash import drop_near_duplicates
from concordex.llm.steps import checkpointed, unpack_rows
from concordex.llm.suffix_dedup import remove_repeated_bytes
from concordex.llm.tables import read_table
from concordex.session import build_session
from concordex.sources.inputs import repartition_if_small


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank texts. Other rows are unchanged."""
    scored = with_quality(
        _pack_input_columns(docs), queries.quality_model(spark, sf_dir)
    )
    return unpack_rows(scored.filter(col("score") >= queries.QUALITY_THRESHOLD))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        repartition_if_small(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and update ``n_chars`` for the modified texts.

    A document is dropped if the removal leaves only whitespace. Unmodified rows pass through, even empty ones.
    """
    is_modified = size("removed") > 0
    deduplicated = remove_repeated_bytes(
        _pack_input_columns(docs), queries.MIN_REPEAT_BYTES
    ).filter(~is_modified | col("text").rlike(r"\S"))
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(deduplicated, text=col("text"), n_chars=n_chars)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark data. Other rows, including null texts, are unchanged."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    window_words = queries.BENCHMARK_WINDOW_WORDS
    return drop_contaminated(
        repartition_if_small(docs),
        benchmark,
        window_words,
        queries.CONTAMINATION_RATIO_DENOMINATOR,
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, adding a 0-based ``copy_no``. Skip texts without words."""
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(
        repartition_if_small(docs), weights, queries.MIX_SHARE, queries.MAX_REPEATS
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result as Parquet in the shared directory.

    Every stage preserves extra columns regardless of their names, handles nulls and duplicate rows as documented by
    its operator, and returns an empty result for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@checkpointed
def _apply_stage(
    docs: DataFrame,
    stage: Callable[[SparkSession, DataFrame, str], DataFrame],
    sf_dir: str,
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, row)``, nesting the input columns in a struct so operators cannot overwrite them."""
    return repartition_if_small(docs).select("doc_id", "text", struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder for the mix, which must not exist yet")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
