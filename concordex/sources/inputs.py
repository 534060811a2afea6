"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.sources import files

SCHEMAS = {
    "dump_pieces": "piece_id BIGINT, file_name STRING, raw_xml STRING",
    "wiki_pages": """
        id BIGINT, ns BIGINT, title STRING, redirect STRUCT<_title: STRING>,
        revision STRUCT<
            id: BIGINT, parentid: BIGINT, saved_at: TIMESTAMP,
            contributor: STRUCT<username: STRING, id: BIGINT, ip: STRING>,
            summary: STRING, text: STRUCT<_value: STRING, _bytes: BIGINT, _space: STRING>>""",
    "wiki_namespaces": "ns BIGINT, ns_name STRING",
    "articles": "doc_id BIGINT, title STRING, text STRING",
    "article_changes": """
        change_id BIGINT, doc_id BIGINT, changed_at TIMESTAMP, deleted BOOLEAN, title STRING, text STRING""",
    "stored_index": "word STRING, segment_id BIGINT, doc_list ARRAY<STRUCT<doc_id: BIGINT, positions: ARRAY<INT>>>",
    "index_updates": "update_id BIGINT, word STRING, doc_id BIGINT, positions ARRAY<INT>, sent_at TIMESTAMP",
    "submissions": "submission_id BIGINT, author_id BIGINT, submitted_at TIMESTAMP, text STRING",
    "reuse_reviews": "review_id BIGINT, submission_id BIGINT, doc_id BIGINT, copied BOOLEAN, reviewed_at TIMESTAMP",
    "search_queries": "query_id BIGINT, query_text STRING, excluded_text STRING",
    "lookup_words": "list_id BIGINT, word STRING",
}

# Typical size of a Parquet row group, the smallest unit of a file that a task can read.
ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text cleaning or tokenisation, repartitioning small inputs for parallelism."""
    return repartition_if_small(read_table(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan if one row group would leave most cores idle. Large scans are not shuffled.

    The first column is the partition key and must be a high-cardinality id.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if not 0 < files.count_input_files(df) < cores:
        return df
    sizes = [files.get_file_size(spark, path) for path in files.get_input_paths(df)]
    max_split_bytes = min(max(sizes), ROW_GROUP_BYTES)
    bytes_per_core = sum(sizes) / cores
    return (
        df.repartition(cores, df.columns[0])
        if max_split_bytes > 2 * bytes_per_core
        else df
    )
