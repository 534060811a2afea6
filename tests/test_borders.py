"""Test boundary conditions and tie-breaking against hand-computed results."""

import math
import re

import pytest

from concordex.queries import index, search
from tests.support.frames import assert_same_rows, get_query_plan
from tests.support.odd_tables import timestamp_at, write_tables


def generate_word_sequence(prefix, n_words, start=0):
    return " ".join(f"{prefix}{k}" for k in range(start, start + n_words))


@pytest.fixture
def tables(spark, tmp_path):
    def write_inputs(texts=(), submitted=(), **other_tables):
        articles = [(k, None, text) for k, text in enumerate(texts)]
        submissions = [
            (k, author, timestamp_at(0), text)
            for k, (author, text) in enumerate(submitted)
        ]
        return spark, write_tables(
            tmp_path, articles=articles, submissions=submissions, **other_tables
        )

    return write_inputs


def test_boolean_search_deduplicates_terms_and_matches_whole_words(tables):
    queries = [(1, "HOF haus Haus", "tor"), (2, "haus", "Haus"), (3, "?!", None)]
    result_df = search.boolean_search(
        *tables(
            ["Haus, Hof, Haus", "Haus Hof Tor", "Haushof Hof"], search_queries=queries
        )
    )
    assert_same_rows(result_df, [(1, 0, 3)])


def test_phrase_search_finds_overlaps_and_builds_postings_only_for_query_terms(tables):
    result_df = search.phrase_search(
        *tables(["la, la.\nLa x la la", "la x la"], search_queries=[(1, "la LA", None)])
    )
    assert re.search(
        r"Filter .*= la\).*\n.*Generate posexplode", get_query_plan(result_df)
    )
    assert_same_rows(result_df, [(1, 0, [0, 1, 4])])


def test_proximity_search_returns_first_shortest_window_up_to_twenty_words(tables):
    texts = [
        f"x a {generate_word_sequence('w', 18)} b",
        f"a {generate_word_sequence('w', 19)} b",
        "a x x b x a x b",
    ]
    result_df = search.proximity_search(
        *tables(texts, search_queries=[(1, "b a", None), (2, "a a", None)])
    )
    assert_same_rows(result_df, [(1, 0, 1, 20), (1, 2, 3, 3)])


def test_ranked_search_breaks_ties_by_id_and_returns_top_ten(tables):
    result_df = search.ranked_search(
        *tables(["c d", *["a b"] * 11, None], search_queries=[(1, "a", None)])
    )
    assert_same_rows(
        result_df, [(1, k, k, math.log(1 + 1.5 / 11.5)) for k in range(1, 11)]
    )


def test_snippet_includes_up_to_five_words_on_each_side(tables):
    texts = ["😀 a b c d e f Ziel, g h i j k l Ziel", "(Ziel!) x."]
    result_df = search.hit_snippets(*tables(texts, search_queries=[(1, "ziel", None)]))
    assert_same_rows(
        result_df,
        [(1, 0, 14, 18, "b c d e f Ziel, g h i j k"), (1, 1, 1, 5, "Ziel!) x")],
    )


def test_fuzzy_lookup_allows_one_edit_and_excludes_transpositions(tables):
    result_df = index.fuzzy_word_lookup(
        *tables(
            ["Haus aus Hause Maus Huas", "haus"], lookup_words=[(1, "HAUS"), (2, "")]
        )
    )
    expected = [("haus", 0, 2), ("aus", 1, 1), ("hause", 1, 1), ("maus", 1, 1)]
    assert_same_rows(result_df, [("haus", *row) for row in expected])


def test_index_updates_apply_in_timestamp_then_id_order(tables):
    requests = [
        (1, "Neu", 7, [0], timestamp_at(5)),
        (2, "neu", 7, [0], timestamp_at(0)),
        (3, "NEU", 7, [1], timestamp_at(0)),
        (4, "alt", 7, [1, 0], timestamp_at(0)),
        (5, "alt", 7, [0, 1], timestamp_at(0)),
        (6, "leer", 7, [], timestamp_at(0)),
        (7, "neu", 7, None, timestamp_at(-9)),
    ]
    index_rows = [("alt", 1, [{"doc_id": 7, "positions": [0, 1]}]), ("leer", 1, [])]
    result_df = index.index_update_outcomes(
        *tables(stored_index=index_rows, index_updates=requests * 2)
    )
    expected = "unchanged created appended appended unchanged appended rejected".split()
    assert_same_rows(result_df.drop("word"), enumerate(expected, 1))


def test_staleness_audit_counts_current_stale_and_missing_postings(tables):
    postings = {"a": [(0, [0]), (9, [0])], "b": [(0, [2, 1])]}
    index_rows = [
        (
            word,
            1,
            [
                {"doc_id": doc_id, "positions": positions}
                for doc_id, positions in postings[word]
            ],
        )
        for word in postings
    ]
    result_df = index.index_staleness_audit(
        *tables(["a b b c", None], stored_index=index_rows * 2)
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 2, False), (1, 0, 0, 0, False), (9, 0, 1, 0, True)]
    )
