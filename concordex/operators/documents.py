"""Transformations for documents, their tokens and their change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    octet_length,
    spark_partition_id,
)

from concordex.functions.text import (
    index_key,
    space_delimited_words,
    tokens,
    view_index,
)

SPACED_WORDS = "spaced_words"
BYTES_PER_TASK_SETTING = "spark.concordex.textBytesPerTask"
DEFAULT_BYTES_PER_TASK = 16 << 20


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its space-delimited words. Materialize this when several tables derive from it."""
    return documents.select("doc_id", space_delimited_words("text").alias(SPACED_WORDS))


def get_space_delimited_words(texts: DataFrame) -> Column:
    """Return the words precomputed by :func:`tokenize_documents` if present, otherwise tokenize ``text``."""
    return (
        col(SPACED_WORDS)
        if SPACED_WORDS in texts.columns
        else space_delimited_words("text")
    )


def repartition_by_text_size(documents: DataFrame) -> DataFrame:
    """Repartition documents, if needed, so each task can sort or count its n-grams in memory. Costs one extra scan.

    A full input split of compressed text yields gigabytes of n-grams. Shuffling the text is far cheaper than spilling.
    """
    spark = documents.sparkSession
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    n_bytes = octet_length(
        SPACED_WORDS if SPACED_WORDS in documents.columns else "text"
    )
    row_sizes = documents.select(
        spark_partition_id().alias("task"), n_bytes.alias("n_bytes")
    )
    partition_sizes = row_sizes.groupBy("task").agg(F.sum("n_bytes").alias("n_bytes"))
    max_bytes, total_bytes = partition_sizes.agg(
        F.max("n_bytes"), F.sum("n_bytes")
    ).first()
    if (max_bytes or 0) <= bytes_per_task:
        return documents
    # Hash partitions are uneven. Leave 25% headroom so they stay within the limit and need no further repartitioning.
    return documents.repartition(
        max(
            4 * total_bytes // (3 * bytes_per_task) + 1,
            spark.sparkContext.defaultParallelism,
        ),
        "doc_id",
    )


def with_view_index(articles: DataFrame) -> DataFrame:
    """Add the ``viewindex`` column that the documents table stores alongside each text."""
    return articles.withColumn("viewindex", view_index("text"))


def token_spans(articles: DataFrame) -> DataFrame:
    """Return one row per token with its position, original text, index key and character span."""
    pairs = arrays_zip(tokens("text").alias("token"), view_index("text").alias("span"))
    return articles.select("doc_id", inline(pairs).alias("token", "span")).select(
        "doc_id",
        "span.pos",
        "token",
        index_key("token").alias("word"),
        "span.start_char",
        "span.end_char",
    )


def latest_change_order() -> list[Column]:
    """Return the latest-first sort order for a document's changes. IDs are not chronological and only break ties."""
    return [desc("changed_at"), desc("change_id")]
