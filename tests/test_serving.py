"""Tests that index entries are served in insertion order, even when they span multiple chunks."""

from concordex.plans import indexing
from concordex.sources.inputs import SCHEMAS
from tests.support.frames import assert_same_rows, create_df
from tests.support.odd_tables import timestamp_at


def test_document_postings_precede_upserted_postings_in_first_request_order(
    spark, store, no_broadcasts
):
    indexing.index_documents(
        store,
        create_df(
            spark, SCHEMAS["articles"], [(9, None, "Haus"), (8, None, "das Haus")]
        ),
    )
    requests = [
        (1, "haus", 9, [0], timestamp_at(0)),
        (2, "Haus", 1, [], timestamp_at(7)),
        (3, "haus", 5, [2, 1], timestamp_at(9)),
        (4, "haus", 6, [3], timestamp_at(5)),
        (5, "HAUS", 5, [2, 1], timestamp_at(5)),
        (6, "hof", 5, None, timestamp_at(5)),
    ]
    indexing.apply_requests(store, create_df(spark, SCHEMAS["index_updates"], requests))
    store.index.compact()
    lookup_words = [
        (1, "Haus"),
        (1, "haus"),
        (1, "DAS"),
        (1, "hof"),
        (1, None),
        (2, "das"),
        (2, " haus"),
        (3, "fehlt"),
    ]
    assert_same_rows(
        indexing.read_entries_for_lists(
            store,
            create_df(spark, SCHEMAS["lookup_words"], lookup_words),
            pairs_per_chunk=2,
        ),
        [
            (1, "haus", 0, [(8, [1]), (9, [0])], 2),
            (1, "haus", 1, [(6, [3]), (5, [2, 1])], 2),
            (1, "haus", 2, [(1, [])], 2),
            (1, "das", 0, [(8, [0])], 2),
            (2, "das", 0, [(8, [0])], 1),
        ],
    )
