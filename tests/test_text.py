"""Tests for tokenization, word and n-gram positions, and markup stripping."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from concordex.functions import positions, text
from concordex.functions.ngrams import (
    validate_ngram_size,
    covered_spans,
    ngram_positions,
    ngrams,
)
from concordex.functions.wikitext import strip_markup, extract_link_targets
from tests.support import brute_force
from tests.support.frames import assert_same_rows, create_df
from tests.support.odd_tables import EDGE_CASE_TEXTS, EDGE_CASE_WIKITEXTS, generate_text

# Lowercasing changes the length of İ, and treats Σ differently at the end of a word.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "İSTANBUL İi ISPARTA",
    "ΟΔΟΣ.ΟΔΟΣ Σ ΟΔΟΣ'Α ΣΟΦΟΣ",
    "ǅ Ⅻ Ⓐb",
    generate_text(1, 60_000),
]

MARKUP = [
    *"{{ }} {| |} [[ ]] [ ] { } | '' ''' = == === <!-- --> <ref> </ref> <ref/> < > <b> Datei: [[Bild:".split(),
    *[
        "[http://a.example",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        " ",
        " ",
        "a",
        "Ü",
        "🌿",
        "$1",
        "\\",
    ],
]

spaced_texts = st.lists(st.text("ab𐌰ü  ", max_size=30), max_size=8)


def assert_column_matches_reference(spark, column, reference_fn, texts):
    """Assert that ``column``, an expression over the ``text`` column, matches ``reference_fn`` for each text."""
    result_df = create_df(spark, "id INT, text STRING", enumerate(texts)).select(
        "id", column.alias("result")
    )
    assert_same_rows(
        result_df, [(row_id, reference_fn(doc)) for row_id, doc in enumerate(texts)]
    )


def test_words(spark):
    assert_column_matches_reference(spark, text.words("text"), brute_force.words, TEXTS)


def test_word_count(spark):
    assert_column_matches_reference(
        spark, text.word_count("text"), lambda doc: len(brute_force.words(doc)), TEXTS
    )


def test_view_index(spark):
    assert_column_matches_reference(
        spark, text.view_index("text"), brute_force.spans, TEXTS
    )


@pytest.mark.parametrize("n", [1, 2, 5, 50])
def test_ngrams_and_their_positions(spark, n):
    def get_expected_positions(doc):
        return list(brute_force.collect_positions(brute_force.ngrams(doc, n)).items())

    assert_column_matches_reference(
        spark,
        ngrams(text.words("text"), n),
        lambda doc: brute_force.ngrams(doc, n),
        TEXTS,
    )
    assert_column_matches_reference(
        spark, ngram_positions("text", n), get_expected_positions, TEXTS
    )


@settings(deadline=None, database=None)
@given(spaced_texts, st.integers(1, 6), st.integers(0, 2))
def test_ngram_grouping_never_crosses_text_boundaries(texts, n, offset):
    (batch,) = positions.split_batches([pa.array(texts, pa.large_string())[offset:]])
    result = positions.group_ngrams(batch, n)
    assert [
        [tuple(entry.values()) for entry in entries] for entries in result.to_pylist()
    ] == [
        list(brute_force.collect_positions(brute_force.ngrams(doc, n)).items())
        for doc in texts[offset:]
    ]


@settings(deadline=None, database=None)
@given(spaced_texts, st.integers(0, 2))
def test_token_spans_never_cross_text_boundaries(texts, offset):
    result = positions.locate_tokens(pa.array(texts, pa.string())[offset:])
    assert [
        [tuple(span.values()) for span in spans] for spans in result.to_pylist()
    ] == [brute_force.spans(doc) for doc in texts[offset:]]


@pytest.mark.parametrize("n", [0, -1, 2.0, "5", True, None])
def test_invalid_ngram_sizes_are_rejected(n):
    with pytest.raises(ValueError):
        validate_ngram_size(n)


def test_sentences(spark):
    expected = {
        "Eins zwei.  „Drei“ 🌿 vier!\n\n... Fünf": [
            (0, 9, ["eins", "zwei"]),
            (13, 25, ["drei", "vier"]),
            (32, 36, ["fünf"]),
        ],
        " . ": [],
        None: [],
    }
    assert_column_matches_reference(
        spark, text.sentences("text"), expected.get, list(expected)
    )


def test_quoted_words(spark):
    expected = {
        'a „b c“ d "e""f" »g': [False, True, True, False, True, True, False],
        '""': [],
        None: [],
    }
    assert_column_matches_reference(
        spark, text.quoted_flags("text"), expected.get, list(expected)
    )


def test_adjacent_ngrams_merge_into_one_span(spark):
    starts_df = create_df(spark, "starts ARRAY<INT>", [([11, 0, 5, 0],), ([],)])
    assert_same_rows(
        starts_df.select(covered_spans(col("starts"), 5)),
        [([(0, 9), (11, 15)],), ([],)],
    )


def test_strip_markup_matches_reference_on_random_markup(spark):
    rng = random.Random(0)
    random_wikitexts = [
        "".join(rng.choices(MARKUP, k=rng.randrange(25))) for _ in range(20_000)
    ]
    assert_column_matches_reference(
        spark,
        strip_markup("text"),
        brute_force.display_text,
        [*EDGE_CASE_WIKITEXTS, *random_wikitexts],
    )


def test_strip_markup_handles_long_and_deeply_nested_input(spark):
    filler = "x- " * 200_000
    expected = {
        f"a<!--{filler}-->b": "ab",
        f"a{{|{filler}|}}b": "ab",
        f"a[[Datei:{'[[l]] x' * 50_000}]]b": "ab",
        f"a{'{{t|' * 1000}{'}}' * 1000}b": "ab",
        "<!-- {| " * 50_000: "<!-- {| " * 50_000,
        "[http://a.example b " * 50_000: "[http://a.example b " * 50_000,
        f"==a{' ' * 200_000}b==": f"a{' ' * 200_000}b",
    }
    assert_column_matches_reference(
        spark, strip_markup("text"), expected.get, list(expected)
    )


def test_link_targets(spark):
    expected = {
        "[[über_uns#Team|wir]] <!-- [[Weg]] --> [[datei:x|[[ b ]]]] [[|leer]]": [
            "Über uns",
            "B",
        ],
        None: [],
    }
    assert_column_matches_reference(
        spark, extract_link_targets("text"), expected.get, list(expected)
    )
