"""Tests that streaming jobs handle restarts, batch replays and compaction, with late and duplicate rows."""

import dataclasses

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from concordex.operators.postings import POSTING_COLUMNS
from concordex.plans.extract import insert_documents
from concordex.plans.hashing import insert_ngrams
from concordex.plans.indexing import rejected_requests_table
from concordex.sources.dump import stream_dump
from concordex.sources.inputs import SCHEMAS
from concordex.streaming import changes, dumps, requests, submissions
from concordex.streaming.batches import STATE_STORE_CONFIG, read_parquet_stream
from tests.support.frames import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_query_plan,
    stop_at_commit,
)
from tests.support.odd_tables import timestamp_at, build_dump_xml, build_page_xml

REQUEST_BATCHES = [
    [(1, "Haus", 7, [0], timestamp_at(70)), (2, None, 7, [0], timestamp_at(0))],
    [
        (3, "HAUS", 7, [0], timestamp_at(5)),
        (2, None, 7, [0], timestamp_at(0)),
        (4, "haus", 7, [1, 2], timestamp_at(80)),
        (1, "Haus", 7, [0], timestamp_at(70)),
    ],
]
CHANGE_BATCHES = [
    [
        (1, 7, timestamp_at(0), False, "A", "alt"),
        (2, 7, timestamp_at(60), False, "A", "neu"),
        (3, 8, timestamp_at(0), False, "B", "bald weg"),
    ],
    [
        (4, 7, timestamp_at(30), True, None, None),
        (5, 8, timestamp_at(31), True, "B", "weg"),
        (2, 7, timestamp_at(60), False, "A", "neu"),
    ],
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a job over two batches. The second fails before its last commit, then after it, and finally succeeds."""

    def run(job, write_batch):
        def handle_then_fail(batch_df, batch_id):
            job.handle(batch_df, batch_id)
            raise Stopped

        write_batch(0)
        job.drain()
        write_batch(1)
        with stop_at_commit(monkeypatch, len(job.tables) - 1), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job.drain()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            dataclasses.replace(job, handle=handle_then_fail).drain()
        dataclasses.replace(job, max_segments=1).drain()

    return run


@pytest.fixture
def follow(spark, store, inbox, run_with_stops):
    def run(make_job, table_name, batches):
        def write_batch(index):
            pq.write_table(
                create_arrow_table(SCHEMAS[table_name], batches[index]),
                inbox / f"{index}.parquet",
            )

        run_with_stops(
            make_job(store, read_parquet_stream(spark, str(inbox), table_name, 1)),
            write_batch,
        )

    return run


def test_upserts(spark, store, follow):
    follow(requests.upsert_requests, "index_updates", REQUEST_BATCHES)
    assert_same_rows(
        store.index.read().select(*POSTING_COLUMNS, "first_sent_at"),
        [("haus", 7, [0], timestamp_at(5)), ("haus", 7, [1, 2], timestamp_at(80))],
    )
    assert_same_rows(
        rejected_requests_table(store).read(),
        [(2, None, 7, [0], timestamp_at(0), "no_word")],
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_CONFIG)


def test_append_only_index_is_stateless_and_reads_without_a_join(
    store, follow, tmp_path
):
    follow(
        requests.upsert_requests,
        "index_updates",
        [
            REQUEST_BATCHES[0],
            [*REQUEST_BATCHES[0], (3, "Hof", 7, [1], timestamp_at(0))],
        ],
    )
    assert_same_rows(
        store.index.read().select(*POSTING_COLUMNS), [("haus", 7, [0]), ("hof", 7, [1])]
    )
    assert "Join" not in get_query_plan(store.index.read())
    assert not list(tmp_path.rglob("state"))


def test_request_rates(store, follow):
    follow(requests.count_requests, "index_updates", REQUEST_BATCHES)
    assert_same_rows(
        requests.get_rates_table(store).read(),
        [(timestamp_at(0), 2, 1, 1, 1), (timestamp_at(60), 2, 1, 0, 3)],
    )


def test_latest_article_states(store, follow):
    follow(changes.track_states, "article_changes", CHANGE_BATCHES)
    expected = [
        (7, 2, timestamp_at(60), False, "A", "neu"),
        (8, 5, timestamp_at(31), True, None, None),
    ]
    assert_same_rows(changes.get_states_table(store).read(), expected)


def test_live_index(store, follow):
    follow(changes.index_changes, "article_changes", CHANGE_BATCHES)
    assert_same_rows(
        store.index.read().select(*POSTING_COLUMNS, "change_id"), [("neu", 7, [0], 2)]
    )


def test_late_change_merges_two_bursts(store, follow):
    follow(changes.track_bursts, "article_changes", CHANGE_BATCHES)
    expected = [
        (7, timestamp_at(0), timestamp_at(60), 3, 2),
        (8, timestamp_at(0), timestamp_at(0), 1, 3),
        (8, timestamp_at(31), timestamp_at(31), 1, 5),
    ]
    assert_same_rows(changes.get_bursts_table(store).read(), expected)


def test_submissions(spark, store, follow):
    insert_ngrams(
        store,
        5,
        create_df(
            spark, SCHEMAS["articles"], [(7, "A", "a b c d e f"), (8, "B", "b c d e f")]
        ),
    )
    follow(
        submissions.check_submissions,
        "submissions",
        [[(1, 1, timestamp_at(0), None)], [(2, 1, timestamp_at(0), "A b c d e f g")]],
    )
    assert_same_rows(
        submissions.get_report_table(store).read(),
        [(1, 0, 0, None, 0), (2, 2, 2, 7, 2)],
    )


def test_submission_check_requires_ngram_table(spark, store, inbox):
    with pytest.raises(FileNotFoundError):
        submissions.check_submissions(
            store, read_parquet_stream(spark, str(inbox), "submissions", 1)
        )


def test_dump_files(spark, store, inbox, run_with_stops):
    # All pages, including the truncated one, are synthetic.
    pages_per_file = [
        [
            build_page_xml(1, "neu", revision=2),
            build_page_xml(2, "alt", revision=1),
            build_page_xml(4, "alt", revision=1),
        ],
        [
            build_page_xml(1, "alt", revision=1),
            build_page_xml(3)[:30],
            build_page_xml(2, "[[neu]]", revision=2),
        ],
    ]

    def write_batch(index):
        (inbox / f"{index}.xml").write_bytes(
            build_dump_xml(pages_per_file[index]).encode()
        )

    insert_documents(
        store,
        create_df(
            spark,
            f"{SCHEMAS['articles']}, revision_id BIGINT",
            [(4, "Titel", "neu", 2)],
        ),
    )
    run_with_stops(
        dumps.load_dump_files(store, stream_dump(spark, str(inbox), 1)), write_batch
    )
    expected = [(doc_id, "neu", [(0, 0, 3)], 2) for doc_id in (1, 2, 4)]
    assert_same_rows(
        store.documents.read().select("doc_id", "text", "viewindex", "revision_id"),
        expected,
    )
    assert_same_rows(
        dumps.get_quarantine_table(store).read().drop("raw_xml"),
        [("1.xml", "malformed")],
    )
