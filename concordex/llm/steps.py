"""Spark helpers shared by the operators: step checkpointing with automatic cleanup, and row keys.

Operators that return their input rows pack them into a single ``row`` struct, so intermediate columns never collide
with the caller's column names.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, translate, xxhash64

from concordex.sources.scratch import scratch_path, short_lived_scratch

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
NULL_ID_SENTINEL = 2**63 - 1

Options = ParamSpec("Options")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already has a limit configured.

    Spark's default suits narrow rows. With full document texts, the copies of a batch in the JVM and in each Python
    worker use a large share of executor memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def checkpointed(
    step: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Decorate a step to run eagerly and return its result as a table in the shared checkpoint directory.

    The checkpoint survives executor loss. Shuffle files are deleted as each job finishes, and scratch tables when the
    step returns, so an operator's peak disk usage is that of its largest step rather than the sum of all steps.
    """

    @wraps(step)
    def wrapper(
        df: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        spark = df.sparkSession
        limit_arrow_batch_size(spark)
        path = scratch_path(spark, "table")
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            with short_lived_scratch(spark):
                result = step(df, *args, **kwargs)
                result.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters (A-Z) only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def document_id() -> Column:
    """Return ``doc_id`` as a non-null ``id``, replacing nulls with a sentinel that sorts last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id")


def document_key() -> list[Column]:
    """Return the composite key ``(id, text_hash)``, which distinguishes documents that share an id."""
    return [document_id(), xxhash64("text").alias("text_hash")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct and add the document key, returning ``(row, id, text_hash)``."""
    return docs.select(struct("*").alias("row"), *document_key())


def join_results(
    df: DataFrame, results: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its computed ``results`` with a sort-merge join, regardless of input size.

    Results grow with the corpus, and their compressed file size is a poor estimate of their in-memory size, so the
    hint prevents Spark from broadcasting them. Spark can still split skewed partitions.
    """
    return df.join(results.hint("merge"), on, how)


def row_hash() -> Column:
    """Hash all fields of the ``row`` struct, regardless of their types."""
    return xxhash64(col("row").cast("string"))


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns with the same names."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_cols
            | {name: column.alias(name) for name, column in result_cols.items()}
        ).values()
    )
