"""Test suffix sorting against Python's sort, and deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from concordex.llm import queries, suffix_dedup
from concordex.llm.difference_cover import suffix_array, suffix_ranks
from concordex.llm.suffix_dedup import split_into_fragments, remove_repeated_bytes
from tests.llm.corpus import read_columns, generate_text
from tests.support.frames import assert_same_rows, create_df


def reference_remove_duplicate_spans(texts, length):
    """Yield the original bytes, removed spans and retained bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[k : k + length])
        for text in texts
        for k in range(len(text) - length + 1)
    )
    for text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for k in range(len(text) - length + 1):
            if counts[hash(text[k : k + length])] > 1:
                keep_mask[k : k + length] = bytes(length)
        yield text, [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(text, keep_mask)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80))
def test_suffix_array_is_sorted(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda k: symbols[k:]
    )


def test_suffixes_are_ranked_across_partitions(spark, no_broadcasts):
    strings = [
        [*map(ord, word), 1000 + k]
        for k, word in enumerate(["mississippi", "missing", "", "aaaaaaa", "sip"])
    ]
    rows = [
        (k, pos, symbol)
        for k, string in enumerate(strings)
        for pos, symbol in enumerate(string)
    ]
    sorted_rows = sorted(rows, key=lambda row: strings[row[0]][row[1] :])
    ranks = suffix_ranks(create_df(spark, "string long, pos int, symbol long", rows))
    assert_same_rows(
        ranks, [(k, pos, rank) for rank, (k, pos, _) in enumerate(sorted_rows, 1)]
    )


@settings(deadline=None)
@given(st.text("ab", max_size=120).map(str.encode), st.integers(1, 12))
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(text, length):
    anchor_by_window, offsets = {}, []
    for anchor, start, end in zip(
        *split_into_fragments(text, length, (length + 1) // 2)
    ):
        assert end - start < 2 * length
        for offset in range(start, end - length + 1):
            assert (
                anchor_by_window.setdefault(text[offset : offset + length], anchor)
                == anchor
            )
            offsets.append(offset)
    assert offsets == list(range(len(text) - length + 1))


def test_repeated_byte_report_matches_reference(spark, corpus_dir):
    rows = read_columns(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, _), (text, spans, retained) in zip(
            rows, reference_remove_duplicate_spans([text for _, text in rows], 200)
        )
    ]
    assert_same_rows(queries.repeated_byte_report(spark, corpus_dir), expected)


def assert_dedup_matches_reference(spark, texts, length, **options):
    deduplicated = remove_repeated_bytes(
        create_df(spark, "doc_id long, text string", list(enumerate(texts))),
        length,
        **options,
    )
    expected = [
        (k, spans, retained)
        for k, (_, spans, retained) in enumerate(
            reference_remove_duplicate_spans(texts, length)
        )
    ]
    assert_same_rows(deduplicated.select("doc_id", "removed", "kept"), expected)


def test_oversized_anchor_groups_fall_back_to_distributed_sort(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("a\0ä", k=rng.randint(0, 40))) for _ in range(40)]
    with patch.object(
        suffix_dedup, "suffix_ranks", wraps=suffix_ranks
    ) as suffix_ranks_spy:
        assert_dedup_matches_reference(spark, texts, 9)
        assert not suffix_ranks_spy.called
        assert_dedup_matches_reference(spark, texts, 9, max_task_bytes=25)
        assert suffix_ranks_spy.called


def test_frequent_passage_is_split_by_longer_anchors(spark):
    passage = generate_text(50, "passage")
    texts = [
        f"{generate_text(20, k)} {passage * (k % 3 == 0)} {generate_text(20, -1 - k)}"
        for k in range(3000)
    ]
    with patch.object(
        suffix_dedup,
        "_repeats_by_long_anchors",
        wraps=suffix_dedup._repeats_by_long_anchors,
    ) as long_anchors_spy:
        assert_dedup_matches_reference(spark, texts + texts[:9], 200)
    assert long_anchors_spy.call_count == 1


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    rows = [(1, "xä-same-ö", "s", "k"), (2, "y¤-same-ü", "s", "k"), (3, None, "s", "k")]
    deduplicated = remove_repeated_bytes(
        create_df(spark, "doc_id int, text string, spans string, KEPT string", rows), 6
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "spans",
        "kept",
        "n_bytes",
        "removed",
    ]
    expected = [("x", "s", b"x\xc3\xb6"), ("y", "s", b"y\xc2\xbc"), (None, "s", b"")]
    assert_same_rows(deduplicated.select("text", "spans", "kept"), expected)
