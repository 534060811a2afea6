"""Tests that joins and aggregations stay correct and balanced when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from concordex.operators.groups import (
    filter_superseding_rows,
    collect_small_groups,
    top_per_group,
    with_running_sums,
)
from concordex.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    broadcast_prefilter,
)
from tests.support.frames import assert_same_rows, create_df, get_query_plan, settings

N_ROWS = 30_000


@pytest.fixture
def rows(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 100 != 1, col("id") % 5000)
    return spark.range(N_ROWS).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        "key INT, label STRING",
        [(7, "hot"), (None, "none"), *[(k, f"k{k}") for k in range(2500)]],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how, no_broadcasts):
    assert_same_rows(
        lookup_join(rows, lookup, "key", how), rows.join(lookup, "key", how)
    )


def test_salted_join_on_composite_key(rows, lookup, no_broadcasts):
    rows = rows.withColumn("part", col("id") % 2)
    lookup = lookup.withColumn("part", lit(1))
    assert_same_rows(
        lookup_join(rows, lookup, ["key", "part"]), rows.join(lookup, ["key", "part"])
    )


def test_salting_distributes_hot_key_across_partitions(
    spark, rows, lookup, no_broadcasts
):
    n_partitions = 32
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_ids_df = lookup_join(rows, lookup, "key", "left").select(
            spark_partition_id().alias("task")
        )
        max_partition_rows = (
            partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]
        )
        assert max_partition_rows < 3 * partition_ids_df.count() / n_partitions


def test_lookup_is_broadcast_only_within_size_limit(spark, rows, lookup):
    assert "SortMergeJoin" not in get_query_plan(lookup_join(rows, lookup, "key"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert "SortMergeJoin" in get_query_plan(lookup_join(rows, lookup, "key"))
        assert broadcast_prefilter(rows, lookup, "key") is rows


def test_broadcast_prefilter_keeps_all_matching_rows(rows, lookup):
    assert_same_rows(
        broadcast_prefilter(rows, lookup, "key").dropna(),
        rows.join(lookup, "key", "left_semi"),
    )


def test_group_limit_is_applied_before_shuffle(rows):
    for limited_df in (
        top_per_group(rows, ["key"], ["id"], 10),
        collect_small_groups(rows, "key", "id", 20),
    ):
        pre_shuffle_plan = get_query_plan(limited_df).split(
            "Exchange hashpartitioning", 1
        )[1]
        assert "WindowGroupLimit" in pre_shuffle_plan
        assert "Exchange" not in pre_shuffle_plan


def test_small_groups_are_collected_in_full_and_large_groups_dropped(spark):
    members_df = create_df(
        spark,
        "size INT, member INT",
        [(size, member) for size in range(6) for member in range(size)],
    )
    assert_same_rows(
        collect_small_groups(members_df, "size", "member", 3),
        [(2, [(0,), (1,)]), (3, [(0,), (1,), (2,)])],
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_sums_accumulate_across_range_partitions(spark, rows, group):
    rows = rows.dropna()
    expected_df = rows.withColumn(
        "so_far", F.sum("id").over(Window.partitionBy(*group).orderBy(desc("id")))
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            with_running_sums(rows, group, [desc("id")], {"so_far": col("id")}),
            expected_df,
        )


def test_only_strictly_newer_version_supersedes_stored_row(spark):
    stored_df = create_df(
        spark, "key INT, version INT", [(1, 5), (2, 5), (3, 5), (9, 5)]
    )
    incoming_df = create_df(
        spark, "key INT, version INT", [(1, 4), (2, 5), (3, 6), (3, 7), (4, 1)]
    )
    assert_same_rows(
        filter_superseding_rows(incoming_df, stored_df, ["key"], [desc("version")]),
        [(3, 7), (4, 1)],
    )
