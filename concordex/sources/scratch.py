"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, octet_length
from pyspark.sql.types import ArrayType, BooleanType, NumericType, TimestampType

from concordex.sources import files

ROW_OVERHEAD_BYTES = 32

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


class MeasuredDataFrame(NamedTuple):
    """A DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def bounding(self, df: DataFrame) -> MeasuredDataFrame:
        """Reuse these size metrics as upper bounds for ``df``, which must be no larger (e.g. a subset)."""
        return self._replace(rows=df)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing :func:`short_lived_scratch` exits."""
    return f"{_scoped_scratch_folder.get() or _get_application_folder(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit, so it does not accumulate in long-running streams."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and avoid recomputation.

    The result is bound to ``target_session``, which defaults to the session of ``df``.
    """
    spark = target_session or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame) -> MeasuredDataFrame:
    """Like :func:`materialize`, but also collect size metrics during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_size_metrics(df)))
    return MeasuredDataFrame(materialized_df, **observation.get)


def measure(df: DataFrame) -> MeasuredDataFrame:
    """Compute size metrics without materializing ``df``. Use when it is cheap to recompute."""
    return MeasuredDataFrame(df, *df.agg(*_size_metrics(df)).first())


@lru_cache(maxsize=16)
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temp_folder(spark, parent)


def _size_metrics(df: DataFrame) -> list[Column]:
    row_bytes = lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        column = col(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType):
            row_bytes += 8 * coalesce(array_size(column), lit(0)).cast("long")
            data_type = data_type.elementType
        if not isinstance(data_type, (NumericType, BooleanType, TimestampType)):
            row_bytes += coalesce(octet_length(column.cast("string")), lit(0))
    return [
        count("*").alias("n_rows"),
        coalesce(F.sum(row_bytes), lit(0)).alias("n_bytes"),
    ]
