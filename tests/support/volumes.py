"""Collect Spark shuffle, output and per-task row metrics for a query."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class QueryMetrics(NamedTuple):
    rows: list
    shuffled_bytes: int
    shuffled_rows: int
    written_rows: int
    most_rows_per_task: int


def collect_query_metrics(spark, build_query: Callable[[], DataFrame]) -> QueryMetrics:
    """Build and collect a query, returning its rows and the metrics aggregated across its stages."""
    scala_context = spark.sparkContext._jsc.sc()
    status_store = scala_context.statusStore()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    rows = [tuple(row) for row in build_query().collect()]
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, scala_context.dagScheduler().numTotalJobs()),
    )
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}
    ]
    return QueryMetrics(
        rows,
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        max(
            stage.shuffleWriteRecords() // max(stage.numTasks(), 1) for stage in stages
        ),
    )
