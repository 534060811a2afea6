"""Schemas and readers for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.sources.inputs import repartition_if_small, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(doc_id, text)`` for all documents, repartitioning across the available cores if the table is small."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
