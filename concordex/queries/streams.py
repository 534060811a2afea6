"""Replay an input table through each streaming job in micro-batches and return the job's output table.

Late rows are never dropped, so results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from concordex.operators.postings import POSTING_COLUMNS
from concordex.operators.reuse import MATCH_SIZE
from concordex.plans.hashing import insert_ngrams
from concordex.sources import files
from concordex.sources.dump import stream_dump
from concordex.sources.dump_pieces import write_dump_batches
from concordex.sources.inputs import read_table, read_texts
from concordex.sources.scratch import scratch_path
from concordex.sources.store import Store
from concordex.streaming import changes, dumps, requests, submissions
from concordex.streaming.batches import REPLAY_BATCHES, replay_table


def stream_dump_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump files as they arrive in a landing folder and return the resulting documents.

    A later file only replaces an article with a higher-precedence version, so the result matches a single batch load.
    """
    store = Store.in_scratch(spark)
    landing_dir = scratch_path(spark, "inbox")
    pieces = read_table(spark, data_dir, "dump_pieces")
    for batch in write_dump_batches(
        pieces, scratch_path(spark, "dump"), REPLAY_BATCHES
    ):
        files.rename(spark, batch.path, f"{landing_dir}/{batch.name}")
        dumps.load_dump_files(store, stream_dump(spark, landing_dir)).drain()
    n_tokens = size("viewindex").cast("long").alias("n_tokens")
    return store.documents.read().select(
        "doc_id", "title", "text", "revision_id", n_tokens
    )


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from the stream of upsert requests, recording when each posting was first requested.

    Requests may be late or duplicated. Those missing a word or positions go to a quarantine table.
    """
    store = Store.in_scratch(spark)
    requests.upsert_requests(
        store, replay_table(spark, data_dir, "index_updates")
    ).drain()
    return store.index.read().select(*POSTING_COLUMNS, "first_sent_at")


def stream_update_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index update metrics for each hour in which requests were sent.

    The metrics count distinct requests, redeliveries, rejected requests, and positions in accepted requests.
    """
    store = Store.in_scratch(spark)
    requests.count_requests(
        store, replay_table(spark, data_dir, "index_updates")
    ).drain()
    return requests.get_rates_table(store).read()


def stream_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each document in the change feed, regardless of arrival order.

    A deleted document keeps a tombstone with null title and text, so a late-arriving older edit cannot restore it.
    """
    store = Store.in_scratch(spark)
    changes.track_states(
        store, replay_table(spark, data_dir, "article_changes")
    ).drain()
    return changes.get_states_table(store).read()


def stream_live_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the change feed, updating it after each micro-batch.

    The index holds the postings for each document's latest text, with their source ``change_id``. Postings for
    replaced or deleted texts are removed.
    """
    store = Store.in_scratch(spark)
    changes.index_changes(
        store, replay_table(spark, data_dir, "article_changes")
    ).drain()
    return store.index.read().select(*POSTING_COLUMNS, "change_id")


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each article's changes into bursts, so it is reindexed once per burst instead of once per edit.

    A burst is a session window that closes after more than 30 minutes of inactivity. One row per burst, with its first
    and last timestamps, change count and last change id.
    """
    store = Store.in_scratch(spark)
    changes.track_bursts(
        store, replay_table(spark, data_dir, "article_changes")
    ).drain()
    return changes.get_bursts_table(store).read()


def stream_submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming submission against the stored article 5-grams.

    One row per submission: the number of matching 5-grams (excluding boilerplate), the number of matching articles,
    and the article with the largest overlap.
    """
    store = Store.in_scratch(spark)
    insert_ngrams(
        store, MATCH_SIZE, read_texts(spark, data_dir, "articles"), by_hash=True
    )
    submissions.check_submissions(
        store, replay_table(spark, data_dir, "submissions")
    ).drain()
    return submissions.get_report_table(store).read()
