"""Skew-safe ranking and numbering within groups, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from concordex.operators.joins import broadcast_prefilter
from concordex.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the limit before
    the shuffle, so each task shuffles at most ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("place")


def filter_superseding_rows(
    candidates: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first candidate per key, if the key is new or the candidate sorts strictly before its stored row."""
    existing = broadcast_prefilter(stored, candidates, *key).withColumn(
        "_stored", lit(True)
    )
    combined = candidates.withColumn("_stored", lit(False)).unionByName(
        existing, allowMissingColumns=True
    )
    return (
        first_per_group(combined, key, [*order_by, desc("_stored")])
        .filter(~col("_stored"))
        .select(*candidates.columns)
    )


def collect_small_groups(
    df: DataFrame, group_col: str, order_by: str, max_size: int
) -> DataFrame:
    """Collect each group of 2 to ``max_size`` rows into ``members``, a sorted array of structs of the other columns.

    One extra row is enough to detect an oversized group, so no task shuffles more than ``max_size + 1`` of its rows.
    Each group's first row is copied onto the others, so the many single-row groups are dropped before the aggregation.
    """
    member = struct(*[name for name in df.columns if name != group_col])
    running_window = (
        Window.partitionBy(group_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("member", member)
        .withColumns(
            {
                "place": F.row_number().over(running_window),
                "first": first("member").over(running_window),
            }
        )
        .filter(col("place").between(2, max_size + 1))
        .groupBy(group_col)
        .agg(
            sort_array(array_append(collect_list("member"), first("first"))).alias(
                "members"
            )
        )
        .filter(size("members") <= max_size)
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum for each of ``sums`` per group, or over the whole table if ``group_cols`` is empty.

    Rows are range-partitioned, and each partition is summed independently and offset by the preceding totals. Only
    a partition's first group can start in an earlier one, so there is at most one offset row per partition. Group
    columns must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_range"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            *partition_cols,
            *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        )
        .dropna(how="all", subset=list(sums))
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (coalesce(name, lit(0)) + F.sum(value).over(running_window)).alias(name)
        for name, value in sums.items()
    ]
    return partitioned.join(broadcast(offsets), partition_cols, "left").select(
        *df.columns, *totals
    )
