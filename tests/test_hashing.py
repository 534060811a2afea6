"""Tests for the store's n-gram tables and for n-gram fingerprints."""

from collections import defaultdict

import pytest

from concordex.operators.ngram_tables import (
    build_document_records,
    build_hashed_ngrams,
    with_size_and_first_position,
    lookup_texts,
)
from concordex.plans import hashing
from concordex.plans.changes import merge_into_ngrams
from concordex.queries.ngrams import ngram_fingerprints
from concordex.sources.inputs import SCHEMAS
from tests.support import brute_force
from tests.support.frames import (
    Stopped,
    assert_same_rows,
    collect_dicts,
    create_df,
    get_query_plan,
    stop_at_commit,
)
from tests.support.odd_tables import timestamp_at, generate_text


@pytest.fixture
def documents(spark):
    return lambda texts: create_df(spark, "doc_id BIGINT, text STRING", texts.items())


def test_invalid_ngram_size_is_rejected_before_any_write(store, documents, tmp_path):
    with pytest.raises(ValueError):
        hashing.insert_ngrams(store, 0, documents({1: "a b"}))
    assert not list(tmp_path.iterdir())


def test_each_ngram_size_has_separate_table(store, documents):
    texts = {1: "Das Haus, das HAUS.", 2: "Hof"}
    for n in (1, 2):
        hashing.insert_ngrams(store, n, documents(texts))
    assert store.ngram_sizes() == [1, 2]
    for n in (1, 2):
        assert_same_rows(
            with_size_and_first_position(store.ngrams(n).read(), n),
            brute_force.build_ngram_rows(texts, n),
        )


def test_insert_never_overwrites_or_duplicates_records(store, documents, monkeypatch):
    hashing.insert_ngrams(store, 2, documents({1: "a b", 2: "kurz", 3: "c d"}))
    incoming_df = documents(
        {1: "ganz anders", 2: "nun lang genug", 3: "kurz", 4: "e f"}
    )
    with stop_at_commit(monkeypatch, 1), pytest.raises(Stopped):
        hashing.insert_ngrams(store, 2, incoming_df)
    hashing.insert_ngrams(store, 2, incoming_df)
    assert_same_rows(hashing.rejected_ids_table(store, 2).read(), [(1,)])

    assert hashing.insert_ngrams(store, 2, incoming_df).count() == 0
    expected_texts = {1: "a b", 2: "nun lang genug", 3: "c d", 4: "e f"}
    assert_same_rows(
        with_size_and_first_position(store.ngrams(2).read(), 2),
        brute_force.build_ngram_rows(expected_texts, 2),
    )


def test_ngrams_are_hashed_in_one_pass_without_a_shuffle(documents):
    plan = get_query_plan(build_hashed_ngrams(documents({1: "a b"}), 2))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_fingerprints_detect_every_shared_twelve_word_sequence(spark, data_dir):
    texts = brute_force.read_texts_by_id(data_dir, "articles")
    ngrams = {doc_id: brute_force.ngrams(text, 5) for doc_id, text in texts.items()}
    rows = collect_dicts(ngram_fingerprints(spark, data_dir))
    fingerprint_positions = {(row["doc_id"], row["pos"]) for row in rows}
    assert len(fingerprint_positions) == len(rows)
    assert all(row["ngram"] == ngrams[row["doc_id"]][row["pos"]] for row in rows)
    assert all(row["hash"] == brute_force.md5(row["ngram"]) for row in rows)

    common_offsets = defaultdict(lambda: set(range(8)))
    for doc_id, text in texts.items():
        for start, sequence in enumerate(brute_force.ngrams(text, 12)):
            common_offsets[sequence] &= {
                offset
                for offset in range(8)
                if (doc_id, start + offset) in fingerprint_positions
            }
    assert all(common_offsets.values())
    assert len(rows) < sum(map(len, ngrams.values())) / 3


def test_lookup_reads_only_matching_hash_bucket(spark, store, documents, tmp_path):
    texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(10)}
    stored_df = hashing.insert_ngrams(
        store, 5, documents(texts | {99: "x a b c d e"}), by_hash=True
    )
    matching_file = (
        stored_df.filter("doc_id = 99 and occurs[0] = 1")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if f"/{path.parent.name}/" not in matching_file
    ]
    assert other_bucket_files
    # Corrupt the other buckets so that reading any of them would fail.
    for path in other_bucket_files:
        path.write_bytes(b"not Parquet")
    queries_df = create_df(spark, SCHEMAS["search_queries"], [(1, "A b c d e", None)])
    assert_same_rows(
        lookup_texts({5: store.ngrams(5)}, queries_df), [(1, 0, 99, 5, [1])]
    )


def test_records_and_boilerplate_reflect_latest_writes(spark, store, documents):
    hashing.insert_ngrams(
        store, 1, documents(dict.fromkeys(range(21), "a")), by_hash=True
    )
    boilerplate = hashing.get_boilerplate_hashes(store, 1)
    assert boilerplate.n_rows == 1
    assert (
        hashing.get_boilerplate_hashes(store, 1).rows.inputFiles()
        == boilerplate.rows.inputFiles()
    )

    merge_into_ngrams(
        store,
        1,
        create_df(
            spark,
            SCHEMAS["article_changes"],
            [(1, 0, timestamp_at(0), False, None, "c b c")],
        ),
    )
    assert hashing.get_boilerplate_hashes(store, 1).n_rows == 0
    current_df = documents({0: "c b c", 1: "a"})
    assert_same_rows(
        hashing.read_stored_records(store, 1, current_df),
        build_document_records(current_df, 1),
    )
