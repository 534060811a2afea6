"""Helpers for creating, reading and comparing small DataFrames."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from concordex.sources.table import Table


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def create_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, dicts or tuples to a multiset of nested tuples, rounding floats."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 8)
        if isinstance(value, datetime):
            return value.timestamp()
        if isinstance(value, dict):
            return normalize(list(value.values()))
        return (
            tuple(map(normalize, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(
        map(normalize, collect_dicts(rows) if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {str(unexpected[:3])[:1000]}\nmissing: {str(missing[:3])[:1000]}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(monkeypatch, number: int):
    """Allow ``number`` commits, then fail the next after its files are written but before it is published."""
    original_publish = Table._publish
    committed_paths = []

    def publish_or_fail(table, manifest):
        if len(committed_paths) == number:
            raise Stopped
        committed_paths.append(table.path)
        original_publish(table, manifest)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_publish", publish_or_fail)
        yield
