"""Run a stream against the store in micro-batches.

Rows may arrive days late and must not be dropped, so the jobs set no watermark. Most compare each batch with their
target table and need no other state; the counting jobs track seen ids in RocksDB. Spark retries an interrupted
batch, so every job is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from concordex.sources import files
from concordex.sources.inputs import SCHEMAS, read_table, table_path
from concordex.sources.scratch import scratch_path, short_lived_scratch
from concordex.sources.store import Store
from concordex.sources.table import Table

# Defaults for streaming jobs. Values set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each batch adds a segment to its tables; above this limit, a table's small recent segments are compacted.
MAX_SEGMENTS = 64

REPLAY_BATCHES = 3
REPLAY_BYTES_PER_FILE = 1 << 20


@dataclass
class StreamJob:
    """A source stream, its micro-batch handler and the handler's target tables.

    The checkpoint is saved in the store under ``name``, alongside the target tables, so a job restarted on the
    same store resumes where it stopped.
    """

    store: Store
    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    tables: Sequence[Table]
    max_segments: int = MAX_SEGMENTS

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``; by default, batches run back to back."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._run_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _temporary_state_store_config(self.stream.sparkSession):
            return writer.start(
                checkpointLocation=f"{self.store.path}/checkpoints/{self.name}"
            )

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.store.spark):
            self.handle(batch, batch_id)
        for table in self.tables:
            table.compact(self.max_segments)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch is already committed. The table must record ``batch_id`` with each commit."""
    return table.progress().get("batch_id", -1) >= batch_id


def read_parquet_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they land in a directory, using the schema of the input table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def compute_files_per_batch(df: DataFrame, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the number of files per batch needed to read the input files of ``df`` in ``n_batches`` batches."""
    return max(1, math.ceil(files.count_input_files(df) / n_batches))


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream of several batches, repartitioning it first if it has too few files."""
    df, source_dir = read_table(spark, data_dir, name), table_path(data_dir, name)
    if files.count_input_files(df) < max(n_batches, 2):
        batch_bytes = (
            sum(files.get_file_size(spark, path) for path in files.get_input_paths(df))
            // n_batches
        )
        n_files = min(
            batch_bytes // REPLAY_BYTES_PER_FILE + 1,
            spark.sparkContext.defaultParallelism,
        )
        source_dir = scratch_path(spark, name)
        df.repartition(n_batches * n_files).write.parquet(source_dir)
        df = spark.read.schema(SCHEMAS[name]).parquet(source_dir)
    return read_parquet_stream(
        spark, source_dir, name, compute_files_per_batch(df, n_batches)
    )


@contextmanager
def _temporary_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config at startup, so it keeps them."""
    context = spark.sparkContext
    defaults = dict(STATE_STORE_CONFIG)
    if context.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    missing = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
