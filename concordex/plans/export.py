"""Export documents as JSON Lines to a stable path for downstream systems.

An export is written to a sibling staging directory and renamed into place only once it is complete. The previous
export is moved to a backup path rather than deleted, and that path is returned to the caller.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from concordex.sources import files

EXPORT_SCHEMA = "_id BIGINT, title STRING, text STRING"
# Written last. Marks the directory as a complete export and records its file count.
EXPORT_MARKER_FILE = "_CONCORDEX_EXPORT"


def export_json_lines(documents: DataFrame, path: str) -> str | None:
    """Write one JSON object per document with the fields ``_id``, ``title`` and ``text``.

    Returns the backup path of the previous export, if there was one. Raises ``FileExistsError`` if the directory
    contains anything other than a previous export.
    """
    spark = documents.sparkSession
    path = path.rstrip("/")
    run_id = uuid4().hex
    if files.count_entries(spark, path) != _read_exported_file_count(spark, path):
        raise FileExistsError(f"{path} holds files that no export wrote")
    staging_path = f"{path}.staged-{run_id}"
    documents.select(col("doc_id").alias("_id"), "title", "text").write.json(
        staging_path, ignoreNullFields=False
    )
    files.write_text_atomic(
        spark,
        f"{staging_path}/{EXPORT_MARKER_FILE}",
        str(files.count_entries(spark, staging_path)),
    )

    backup_path = f"{path}.replaced-{run_id}" if files.exists(spark, path) else None
    if backup_path:
        files.rename(spark, path, backup_path)
    files.rename(spark, staging_path, path)
    return backup_path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of a completed export."""
    if not files.exists(spark, f"{path}/{EXPORT_MARKER_FILE}"):
        raise FileNotFoundError(f"no finished export in {path}")
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .json(path, mode="FAILFAST")
        .withColumnRenamed("_id", "doc_id")
    )


def _read_exported_file_count(spark: SparkSession, path: str) -> int:
    marker_path = f"{path}/{EXPORT_MARKER_FILE}"
    return (
        int(files.read_text(spark, marker_path))
        if files.exists(spark, marker_path)
        else 0
    )
