"""Tests that refreshing from a dump produces the same tables as a full rebuild. All pages are synthetic."""

import pytest

from concordex.operators.ngram_tables import with_size_and_first_position
from concordex.operators.postings import POSTING_COLUMNS
from concordex.plans import changes, hashing, indexing
from concordex.plans.extract import DumpLoad, insert_documents
from concordex.plans.refresh import stale_documents_table, refresh_from_dump
from concordex.sources.inputs import SCHEMAS
from tests.support import brute_force
from tests.support.frames import Stopped, assert_same_rows, create_df, stop_at_commit
from tests.support.odd_tables import timestamp_at, build_dump_xml, build_page_xml

STORED_ARTICLES = {
    1: ("A", "fehlt im Dump"),
    2: ("B", "alter Text"),
    3: ("C", "neu benannt"),
    4: ("", None),
    5: ("E", "a b"),
}
DUMP_ARTICLES = {
    2: ("B", "ganz neuer Text"),
    3: ("Z", "neu benannt"),
    4: (None, ""),
    5: ("E", ""),
    6: ("F", "kommt hinzu"),
}
EXPECTED_ACTIONS = [
    (2, "edited"),
    (3, "renamed"),
    (4, "same"),
    (5, "edited"),
    (6, "added"),
]


@pytest.fixture(autouse=True)
def filled(spark, store):
    insert_documents(
        store,
        create_df(
            spark,
            SCHEMAS["articles"],
            [(doc_id, *row) for doc_id, row in STORED_ARTICLES.items()],
        ),
    )
    indexing.index_documents(store)
    hashing.insert_ngrams(store, 2)


@pytest.fixture
def write_dump(tmp_path):
    def write(filename, articles):
        pages = [
            build_page_xml(doc_id, text, title=title or "")
            for doc_id, (title, text) in articles.items()
        ]
        (tmp_path / filename).write_bytes(
            build_dump_xml([*pages, build_page_xml("keine")]).encode()
        )
        return str(tmp_path / filename)

    return write


def assert_store_matches_articles(store, articles):
    texts = {doc_id: text for doc_id, (_, text) in articles.items()}
    assert_same_rows(
        store.documents.read().select("doc_id", "title", "text", "viewindex"),
        [
            (doc_id, title, text, brute_force.spans(text))
            for doc_id, (title, text) in articles.items()
        ],
    )
    assert_same_rows(
        store.index.read().select(*POSTING_COLUMNS), brute_force.build_postings(texts)
    )
    assert_same_rows(
        with_size_and_first_position(store.ngrams(2).read(), 2),
        brute_force.build_ngram_rows(texts, 2),
    )
    assert not stale_documents_table(store).exists()


def test_refresh_reindexes_only_changed_texts_and_rerun_writes_nothing(
    spark, store, write_dump, tmp_path
):
    dump_path = write_dump("new.xml", DUMP_ARTICLES)
    old_files = set(store.index.read().inputFiles())
    assert_same_rows(refresh_from_dump(store, dump_path), EXPECTED_ACTIONS)
    assert_store_matches_articles(store, STORED_ARTICLES | DUMP_ARTICLES)
    written_df = spark.read.schema("doc_id BIGINT").parquet(
        *set(store.index.read().inputFiles()) - old_files
    )
    assert_same_rows(written_df.distinct(), [(2,), (5,), (6,)])
    assert_same_rows(
        DumpLoad(store, dump_path).quarantine.read().select("reason"), [("bad_id",)]
    )

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(refresh_from_dump(store, dump_path), EXPECTED_ACTIONS)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("n_commits", [2, 3, 4], ids=["documents", "index", "ngrams"])
def test_restart_completes_interrupted_refresh(
    store, write_dump, monkeypatch, n_commits
):
    dump_path = write_dump("new.xml", DUMP_ARTICLES)
    DumpLoad(store, dump_path).articles()
    with stop_at_commit(monkeypatch, n_commits), pytest.raises(Stopped):
        refresh_from_dump(store, dump_path)
    assert (
        sum(
            table.version() > 1
            for table in (store.documents, store.index, store.ngrams(2))
        )
        == n_commits - 2
    )
    assert_same_rows(refresh_from_dump(store, dump_path), EXPECTED_ACTIONS)
    assert_store_matches_articles(store, STORED_ARTICLES | DUMP_ARTICLES)


def test_later_dump_completes_interrupted_refresh(store, write_dump, monkeypatch):
    dump_path = write_dump("new.xml", DUMP_ARTICLES)
    later_articles = {6: ("F", "schon wieder anders")}
    DumpLoad(store, dump_path).articles()
    with stop_at_commit(monkeypatch, 3), pytest.raises(Stopped):
        refresh_from_dump(store, dump_path)
    assert_same_rows(
        refresh_from_dump(store, write_dump("later.xml", later_articles)),
        [(6, "edited")],
    )
    assert_store_matches_articles(
        store, STORED_ARTICLES | DUMP_ARTICLES | later_articles
    )


def test_change_superseded_by_dump_is_not_reapplied_to_rebuilt_index(
    spark, store, write_dump
):
    changes_df = create_df(
        spark,
        SCHEMAS["article_changes"],
        [(1, 2, timestamp_at(0), False, "B", "nur kurz so")],
    )
    changes.merge_into_documents(store, changes_df)
    refresh_from_dump(store, write_dump("new.xml", DUMP_ARTICLES))
    indexing.rebuild_index(store)
    changes.merge_into_store(store, changes_df)
    assert_store_matches_articles(store, STORED_ARTICLES | DUMP_ARTICLES)
