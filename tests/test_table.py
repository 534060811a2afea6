"""Tests that table writes are atomic and scratch data is stored in the shared checkpoint directory."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, md5, raise_error

from concordex.sources import files, scratch
from concordex.sources.inputs import repartition_if_small
from concordex.sources.store import Store
from tests.support.frames import Stopped, assert_same_rows, create_df, stop_at_commit

SCHEMA = "id BIGINT, name STRING"


@pytest.fixture
def rows(spark):
    return lambda *tuples: create_df(spark, SCHEMA, tuples)


@pytest.fixture
def table(store, rows):
    table = store.table("things", SCHEMA)
    table.append(rows((1, "a"), (2, "b")))
    return table


def test_new_table_is_empty(store):
    table = store.table("things", SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    assert table.read().count() == 0


def test_store_requires_location(spark):
    with pytest.raises(ValueError):
        Store(spark, "")


def test_rows_can_be_replaced_deleted_and_reinserted(table, rows):
    table.replace(rows((2, "c"), (2, "d"), (3, "e")), ["id"])
    table.replace(rows(), ["id"], withdrawn=rows((1, None), (3, None)))
    table.append(rows((1, "f")))
    assert_same_rows(table.read(), [(1, "f"), (2, "c"), (2, "d")])


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows((9, "z")))
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert_same_rows(table.read(), [(9, "z")])


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException):
        table.overwrite(
            rows((9, "z")).withColumn("name", raise_error("the task is lost"))
        )
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_uncommitted_files_are_not_visible(table, rows, monkeypatch):
    with stop_at_commit(monkeypatch, 0), pytest.raises(Stopped):
        table.replace(rows((1, "x")), ["id"], step=1)
    assert table.progress() == {}
    table.append(rows((3, "c")), step=2)
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert table.progress() == {"step": 2}
    assert len(table.unused_folders()) == 1


def test_compaction_preserves_rows_progress_and_old_files(table, rows):
    table.replace(rows((1, "x")), ["id"], step=7)
    table.compact(max_segments=2)
    assert table.unused_folders() == []
    table.compact()
    assert_same_rows(table.read(), [(1, "x"), (2, "b")])
    assert table.progress() == {"step": 7}
    assert [os.path.isdir(folder) for folder in table.unused_folders()] == [True, True]


def test_compacting_recent_segments_does_not_rewrite_large_base_segment(
    spark, store, rows
):
    table = store.table("things", SCHEMA)
    base_df = table.append(
        spark.range(5000).select("id", md5(col("id").cast("string")).alias("name"))
    )
    for step in range(7):
        table.replace(
            rows((0, f"v{step}"), (-1 - step, "new")),
            ["id"],
            withdrawn=rows((0, None), (1 + step, None)),
        )
        table.compact(max_segments=3)
    assert set(base_df.inputFiles()) <= set(table.read().inputFiles())
    assert table.unused_folders()
    assert_same_rows(
        table.read().filter("id < 8"),
        [(0, "v6"), *[(-1 - step, "new") for step in range(7)]],
    )
    assert table.read().count() == 5000


def test_dropped_table_can_be_recreated(table, rows):
    table.drop()
    assert not table.exists()
    table.append(rows((3, "c")))
    assert_same_rows(table.read(), [(3, "c")])


def test_atomic_write_never_overwrites_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, f"{tmp_path}/state", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{tmp_path}/state", "second")
    assert (
        files.read_text(spark, files.get_last_entry(spark, str(tmp_path)).path)
        == "first"
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, rows):
    measured = scratch.materialize_measured(rows((1, "a" * 1000), (2, None)))
    assert measured.n_rows == 2
    assert 1000 < measured.n_bytes < 1200
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in measured.rows.inputFiles()
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark, rows):
    def write_scratch_table():
        return files.get_input_paths(scratch.materialize(rows((1, "a"))))[0]

    outer_path = write_scratch_table()
    with scratch.short_lived_scratch(spark):
        scoped_path = write_scratch_table()
    assert [
        files.exists(spark, path)
        for path in (outer_path, scoped_path, write_scratch_table())
    ] == [True, False, True]


def test_scan_is_repartitioned_only_with_too_few_files(spark, tmp_path):
    for n_files in (1, 8):
        spark.range(1000, numPartitions=n_files).write.parquet(f"{tmp_path}/{n_files}")
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{n_files}") for n_files in (1, 8)
    )
    assert (
        repartition_if_small(single_file_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(multi_file_df) is multi_file_df
