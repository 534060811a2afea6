"""Test that merging the change feed produces the same tables as a full rebuild from the final texts."""

import pytest

from concordex.operators.ngram_tables import with_size_and_first_position
from concordex.operators.postings import POSTING_COLUMNS
from concordex.plans import changes, hashing, indexing
from concordex.plans.extract import insert_documents
from concordex.sources.inputs import SCHEMAS
from tests.support import brute_force
from tests.support.frames import Stopped, assert_same_rows, create_df, stop_at_commit
from tests.support.odd_tables import timestamp_at

ARTICLES = [
    (1, "A", "bleibt wie es ist"),
    (2, "B", "wird bald geändert"),
    (3, "C", "wird bald gelöscht"),
]
NEWER_CHANGES = [
    (1, 2, timestamp_at(9), False, "B", "ist nun geändert"),
    (2, 3, timestamp_at(9), True, None, None),
]
OLDER_CHANGES = [
    (3, 2, timestamp_at(1), True, None, None),
    (4, 3, timestamp_at(1), False, "C", "kommt zu spät"),
    (5, 4, timestamp_at(1), False, "D", "a b"),
]
FINAL_TEXTS = {1: "bleibt wie es ist", 2: "ist nun geändert", 4: "a b"}


@pytest.fixture
def merge(spark, store):
    insert_documents(store, create_df(spark, SCHEMAS["articles"], ARTICLES))
    indexing.index_documents(store)
    hashing.insert_ngrams(store, 2)
    return lambda change_rows: changes.merge_into_store(
        store, create_df(spark, SCHEMAS["article_changes"], change_rows)
    )


def assert_store_has_final_texts(store):
    assert_same_rows(
        store.documents.read().select("doc_id", "text", "viewindex"),
        [
            (doc_id, text, brute_force.spans(text))
            for doc_id, text in FINAL_TEXTS.items()
        ],
    )
    assert_same_rows(
        store.index.read().select(*POSTING_COLUMNS),
        brute_force.build_postings(FINAL_TEXTS),
    )
    assert_same_rows(
        with_size_and_first_position(store.ngrams(2).read(), 2),
        brute_force.build_ngram_rows(FINAL_TEXTS, 2),
    )


def test_merge_handles_out_of_order_changes(store, merge):
    merge(NEWER_CHANGES)
    merge(OLDER_CHANGES + NEWER_CHANGES)
    assert_store_has_final_texts(store)


@pytest.mark.parametrize("n_commits", [1, 4])
def test_restart_completes_interrupted_merge(store, merge, monkeypatch, n_commits):
    with stop_at_commit(monkeypatch, n_commits), pytest.raises(Stopped):
        merge(NEWER_CHANGES + OLDER_CHANGES)
    assert_same_rows(
        store.documents.read().select("doc_id", "text"), FINAL_TEXTS.items()
    )
    merge(NEWER_CHANGES + OLDER_CHANGES)
    assert_store_has_final_texts(store)
