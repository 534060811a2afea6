"""Streaming jobs for the article change feed, whose events may be out of order or duplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, unix_micros, when

from concordex.operators.documents import latest_change_order
from concordex.operators.groups import filter_superseding_rows
from concordex.operators.joins import filter_by_keys
from concordex.plans.changes import applied_changes_table, merge_into_index
from concordex.sources.scratch import materialize, measure
from concordex.sources.store import Store
from concordex.sources.table import Table
from concordex.streaming.batches import StreamJob, is_batch_committed
from concordex.streaming.deliveries import deduplicate_stream

BURST_GAP = timedelta(minutes=30)

STATES_SCHEMA = "doc_id BIGINT, change_id BIGINT, changed_at TIMESTAMP, deleted BOOLEAN, title STRING, text STRING"
BURSTS_SCHEMA = "doc_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, n_changes BIGINT, last_change_id BIGINT"


def get_states_table(store: Store) -> Table:
    """Return the target table of :func:`track_states`."""
    return store.table("document_states", STATES_SCHEMA)


def get_bursts_table(store: Store) -> Table:
    """Return the target table of :func:`track_bursts`."""
    return store.table("change_bursts", BURSTS_SCHEMA)


def track_states(store: Store, changes: DataFrame) -> StreamJob:
    """Upsert each document's latest change. Deletes remain as tombstones, so a late older edit cannot undo them.

    The target table is the only state, and batches never read the stored text.
    """
    states = get_states_table(store)
    content_columns = {
        name: when(~col("deleted"), col(name)) for name in ("title", "text")
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        versions = states.read().select("doc_id", "change_id", "changed_at")
        existing = materialize(
            filter_by_keys(versions, measure(batch.select("doc_id")), "doc_id")
        )
        upserts = materialize(
            filter_superseding_rows(
                batch.withColumns(content_columns),
                existing,
                ["doc_id"],
                latest_change_order(),
            ),
            store.spark,
        )
        states.replace(
            upserts, ["doc_id"], withdrawn=existing.join(upserts, "doc_id", "left_semi")
        )

    return StreamJob(store, "document_states", changes, process_batch, [states])


def index_changes(store: Store, changes: DataFrame) -> StreamJob:
    """Index edits as they arrive, removing the postings of replaced and deleted texts.

    The job shares its applied-changes table with the batch merge, so the two can run alternately on the same index.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        merge_into_index(store, batch)

    return StreamJob(
        store,
        "live_index",
        changes,
        process_batch,
        [store.index, applied_changes_table(store.index)],
    )


def track_bursts(
    store: Store, changes: DataFrame, gap: timedelta = BURST_GAP
) -> StreamJob:
    """Sessionize each document's changes into bursts of events at most ``gap`` apart.

    A late change can merge two bursts. Without a watermark, Spark's session windows would rewrite all bursts in
    every batch. This job rewrites only the bursts of the documents in the batch.
    """
    bursts = get_bursts_table(store)
    single_change_bursts = deduplicate_stream(
        changes.select("change_id", "doc_id", "changed_at"), "change_id"
    ).select(
        "doc_id",
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        lit(1).alias("n_changes"),
        col("change_id").alias("last_change_id"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark only commits its state when the batch is consumed, so materialize it even if the table already has it.
        incoming = materialize(batch, store.spark)
        if not is_batch_committed(bursts, batch_id):
            existing = filter_by_keys(
                bursts.read(), measure(incoming.select("doc_id")), "doc_id"
            )
            bursts.replace(
                merge_bursts(existing.unionByName(incoming), gap),
                ["doc_id"],
                batch_id=batch_id,
            )

    return StreamJob(
        store, "change_bursts", single_change_bursts, process_batch, [bursts]
    )


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each document's bursts that overlap or are at most ``gap`` apart.

    Bursts that start in the same time bucket of width ``gap`` always merge, so they are pre-aggregated before the
    shuffle. A document's window partition therefore scales with its time span, not its number of changes.
    """
    gap_micros = gap // timedelta(microseconds=1)
    start_micros = unix_micros("first_at")
    end_micros = unix_micros("last_at")

    def aggregate_bursts(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy("doc_id", group_key.alias("group")).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_changes").alias("n_changes"),
            F.max(struct("last_at", "last_change_id"))["last_change_id"].alias(
                "last_change_id"
            ),
        )

    doc_window = Window.partitionBy("doc_id").orderBy("first_at")
    max_previous_end = F.max(end_micros).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_bursts = (
        aggregate_bursts(
            bursts, start_micros - pmod(start_micros, lit(max(gap_micros, 1)))
        )
        .withColumn("opens", start_micros - max_previous_end > gap_micros)
        .withColumn("burst_no", count_if("opens").over(doc_window))
    )
    return aggregate_bursts(numbered_bursts, col("burst_no")).drop("group")
