"""Streaming jobs for upsert requests, which may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from concordex.operators.joins import fits_in_filter, broadcast_prefilter
from concordex.operators.postings import (
    FIRST_REQUEST_COLUMNS,
    POSTING_COLUMNS,
    filter_accepted_requests,
    is_accepted,
    get_requested_postings,
)
from concordex.plans.indexing import quarantine_requests, rejected_requests_table
from concordex.sources.scratch import materialize, measure
from concordex.sources.store import Store
from concordex.sources.table import Table
from concordex.streaming.batches import StreamJob
from concordex.streaming.deliveries import deduplicate_stream

RATES_SCHEMA = "hour_start TIMESTAMP, n_requests BIGINT, n_redelivered BIGINT, n_rejected BIGINT, n_positions BIGINT"
SECONDS_PER_HOUR = 3600


def upsert_requests(store: Store, requests: DataFrame) -> StreamJob:
    """Upsert requests into the index and quarantine invalid ones. A posting stores its earliest request's time and id.

    The index is the only state. Each batch appends the postings missing from the index, and replaces an existing
    posting only if an earlier request for it arrives late.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        quarantine_requests(store, batch)
        incoming = get_requested_postings(batch)
        if not store.index.exists():
            store.index.append(incoming)
            return
        existing = _read_postings_for_batch(store, batch).select(
            *POSTING_COLUMNS, struct(*FIRST_REQUEST_COLUMNS).alias("held")
        )
        joined = incoming.join(existing, POSTING_COLUMNS, "left")
        # Postings indexed from a text have null request columns. Nulls sort first, so no request replaces them.
        is_new = col("held").isNull()
        is_earlier = struct(*FIRST_REQUEST_COLUMNS) < col("held")
        upserts = joined.filter(is_new | is_earlier)
        metrics = Observation()
        upserts = materialize(
            upserts.observe(metrics, count_if(~is_new).alias("n_moved")), store.spark
        )
        if metrics.get["n_moved"]:
            store.index.replace(
                upserts, POSTING_COLUMNS, withdrawn=upserts.filter(~is_new)
            )
        else:
            store.index.append(upserts)

    return StreamJob(
        store,
        "index_requests",
        requests,
        process_batch,
        [rejected_requests_table(store), store.index],
    )


def _read_postings_for_batch(store: Store, batch: DataFrame) -> DataFrame:
    """Read a superset of the stored postings that match a batch. A small batch prunes buckets by word."""
    keys = measure(filter_accepted_requests(batch).select("word"))
    postings = store.index.holding(keys) if fits_in_filter(keys) else store.index.read()
    return broadcast_prefilter(postings, batch.select("doc_id").distinct(), "doc_id")


def get_rates_table(store: Store) -> Table:
    """Return the target table of :func:`count_requests`."""
    return store.table("hourly_request_rates", RATES_SCHEMA)


def count_requests(store: Store, requests: DataFrame) -> StreamJob:
    """Count requests, redeliveries, rejected requests and accepted positions per UTC hour."""
    rates = get_rates_table(store)
    hour_start = timestamp_seconds(
        floor(unix_seconds("sent_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    deliveries = requests.select(
        "update_id",
        hour_start.alias("hour_start"),
        (~is_accepted()).alias("is_rejected"),
        when(is_accepted(), size("positions")).alias("n_positions"),
    )
    # The union has one row with a null id per delivery, plus one row with its id per distinct request.
    n_requests = count("update_id")
    n_deliveries = count_if(col("update_id").isNull())
    hourly_counts = (
        deduplicate_stream(deliveries, "update_id")
        .unionByName(deliveries.select("hour_start"), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            n_requests.alias("n_requests"),
            (n_deliveries - n_requests).alias("n_redelivered"),
            count_if("is_rejected").alias("n_rejected"),
            coalesce(F.sum("n_positions"), lit(0)).alias("n_positions"),
        )
    )

    def process_batch(updated_counts: DataFrame, _: int) -> None:
        rates.replace(updated_counts, ["hour_start"])

    return StreamJob(store, "request_rates", hourly_counts, process_batch, [rates])
