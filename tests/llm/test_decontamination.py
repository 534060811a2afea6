"""Test the positional index against a brute-force sliding-window scan of every document."""

import hashlib
import random
import re
from collections import defaultdict

from concordex.llm import queries
from concordex.llm.decontamination import contamination, drop_contaminated
from concordex.llm.token_index import build_index, find_phrases, indexed_documents
from tests.llm.corpus import read_columns, generate_text
from tests.support.frames import assert_same_rows, create_df

TEXTS_SCHEMA = "doc_id long, text string"
ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_contamination_report_matches_sliding_window_reference(spark, corpus_dir):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_columns(corpus_dir, "benchmark", "item_id", "text"):
        words = reference_tokenize(text)
        for k in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[k : k + 13])].add(item_id)
    expected = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in read_columns(corpus_dir, "documents", "doc_id", "text"):
        words = reference_tokenize(text)
        covered = set()
        item_ids = set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[k : k + n])):
                    covered.update(range(k, k + n))
                    item_ids |= matched_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(covered),
                len(item_ids),
                digest,
                bool(covered) and 20 * len(covered) >= len(words),
            )
        )
    assert_same_rows(queries.contamination_report(spark, corpus_dir), expected)


def test_finds_phrases_of_common_words_across_segments_and_blocks(spark):
    rng = random.Random(4)
    texts = [rng.choices("abc", k=rng.randint(0, 12)) for _ in range(80)]
    phrases = [(f"p{k}", rng.choices("abcd", k=rng.randint(0, 4))) for k in range(30)]
    index = build_index(
        create_df(
            spark, TEXTS_SCHEMA, [(k, " ".join(words)) for k, words in enumerate(texts)]
        ),
        segment_bytes=60,
    )
    matches = find_phrases(
        index,
        create_df(spark, "item_id string, words array<string>", phrases),
        block_bytes=1000,
    )
    expected = [
        (doc_id, item_id, k, k + len(phrase))
        for doc_id, words in enumerate(texts)
        for item_id, phrase in phrases
        for k in range(len(words))
        if phrase and words[k : k + len(phrase)] == phrase
    ]
    doc_matches = matches.join(indexed_documents(index), ["segment", "doc_no"])
    assert_same_rows(doc_matches.select("doc_id", "item_id", "start", "end"), expected)
    assert index.select("segment").distinct().count() > 10


def test_slop_matches_shifted_words_within_one_document(spark):
    texts = ["p q r s", "p q x r s", "q p r s", "p q x x x r s", "x p q", "r s x"]
    docs = create_df(spark, TEXTS_SCHEMA, list(enumerate(texts))).coalesce(1)
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "p q r s")])
    assert_same_rows(
        contamination(docs, benchmark, slop=2).select("doc_id", "spans"),
        [(0, [(0, 4)]), (1, [(0, 5)]), (2, [(0, 4)]), (3, []), (4, []), (5, [])],
    )


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    item = generate_text(13, "item")
    rows = [
        (1, f"{item} {generate_text(247, 1)}"),
        (1, f"{item} {generate_text(248, 1)}"),
        (None, item),
        (None, None),
        (None, None),
    ]
    docs = create_df(
        spark,
        f"{TEXTS_SCHEMA}, contaminated int, text_hash int",
        [(*row, 7, 8) for row in rows],
    )
    clean_docs = drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert_same_rows(clean_docs, [(*rows[k], 7, 8) for k in (1, 3, 4)])
    assert drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [])).count() == len(
        rows
    )
