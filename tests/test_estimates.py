"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, when

from concordex.operators import prescreen, sketches
from concordex.operators.whole_copies import find_candidate_pairs, find_near_duplicates
from concordex.plans import hashing
from concordex.queries import estimates
from concordex.sources import files
from concordex.sources.inputs import read_texts
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_table_rows,
)
from tests.support.odd_tables import generate_text


def build_ngram_sets(data_dir, table, n):
    return {
        text_id: set(brute_force.ngrams(text, n))
        for text_id, text in brute_force.read_texts_by_id(data_dir, table).items()
    }


def assert_finds_heavy_hitters(result_df, exact_counts):
    total = exact_counts.total()
    rows = collect_dicts(result_df)
    assert {word for word, count in exact_counts.items() if count >= 0.005 * total} <= {
        row["word"] for row in rows
    }
    for row in rows:
        assert row["n_total"] == total
        assert exact_counts[row["word"]] >= 0.004 * total
        assert abs(row["approx_requests"] - exact_counts[row["word"]]) <= 0.001 * total


def test_cardinalities(spark, data_dir):
    texts = brute_force.read_texts_by_id(data_dir, "articles").values()
    rows = collect_dicts(estimates.approx_store_cardinalities(spark, data_dir))
    assert sorted(row["n"] for row in rows) == [1, 5, 7, 10]
    for row in rows:
        exact_counts = Counter(
            ngram for text in texts for ngram in brute_force.ngrams(text, row["n"])
        )
        assert row["n_occurrences"] == exact_counts.total()
        assert row["approx_distinct"] == pytest.approx(len(exact_counts), rel=0.02)


def test_heavy_hitters(spark, data_dir):
    requests = [
        row
        for row in read_table_rows(data_dir, "index_updates")
        if None not in (row["word"], row["positions"])
    ]
    exact_counts = Counter(row["word"].lower() for row in requests)
    assert_finds_heavy_hitters(
        estimates.approx_hot_update_words(spark, data_dir), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    word_col = (
        when(id_col < 1000, "hot")
        .when(id_col < 1799, "warm")
        .otherwise(id_col.cast("string"))
    )
    requests_df = spark.range(200_000).select(
        word_col.alias("word"), array(lit(0)).alias("positions")
    )
    exact_counts = Counter(
        {"hot": 1000, "warm": 799, **dict.fromkeys(map(str, range(1799, 200_000)), 1)}
    )
    assert_finds_heavy_hitters(sketches.find_frequent_words(requests_df), exact_counts)


def test_quantiles(spark, data_dir):
    texts = brute_force.read_texts_by_id(data_dir, "articles")
    postings = brute_force.build_postings(texts)
    values_by_measure = {
        "words_per_article": sorted(
            len(brute_force.words(text)) for text in texts.values()
        ),
        "articles_per_word": sorted(Counter(word for word, _, _ in postings).values()),
        "positions_per_posting": sorted(len(positions) for _, _, positions in postings),
    }
    rows = collect_dicts(estimates.approx_posting_quantiles(spark, data_dir))
    assert len({(row["measure"], row["per_mille"]) for row in rows}) == len(rows) == 12
    for row in rows:
        sorted_values = values_by_measure[row["measure"]]
        rank = len(sorted_values) * row["per_mille"] / 1000
        tolerance = len(sorted_values) / sketches.QUANTILE_ACCURACY + 1
        assert row["n_values"] == len(sorted_values)
        assert (
            row["approx_value"]
            in sorted_values[
                math.ceil(rank - tolerance) - 1 : math.floor(rank + tolerance)
            ]
        )


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    corpus_ngrams = set().union(*build_ngram_sets(data_dir, "articles", 7).values())
    ngrams_by_submission = build_ngram_sets(data_dir, "submissions", 7)
    rows = collect_dicts(estimates.approx_ngram_prescreen(spark, data_dir))
    assert sorted(row["submission_id"] for row in rows) == sorted(ngrams_by_submission)
    n_false_positives = 0
    for row in rows:
        ngrams = ngrams_by_submission[row["submission_id"]]
        assert (
            len(ngrams & corpus_ngrams)
            <= row["n_maybe"]
            <= row["n_ngrams"]
            == len(ngrams)
        )
        n_false_positives += row["n_maybe"] - len(ngrams & corpus_ngrams)
    assert n_false_positives <= 3 + 0.01 * sum(
        len(ngrams - corpus_ngrams) for ngrams in ngrams_by_submission.values()
    )


def test_bloom_filter_is_compact_and_rejects_mismatched_ngram_size(
    spark, store, sample_dir
):
    def get_size_on_disk(df):
        return sum(
            files.get_file_size(spark, path) for path in files.get_input_paths(df)
        )

    articles_df = read_texts(spark, sample_dir, "articles")
    bloom_filter_df = hashing.publish_bloom_filter(store, 7, articles_df)
    assert (
        get_size_on_disk(bloom_filter_df)
        < get_size_on_disk(hashing.insert_ngrams(store, 7, articles_df)) / 5
    )
    with pytest.raises(ValueError):
        prescreen.screen_submissions(
            read_texts(spark, sample_dir, "submissions"), bloom_filter_df, 5
        )


def test_near_duplicates(spark, data_dir):
    ngrams_by_doc = build_ngram_sets(data_dir, "articles", 5)
    expected = [
        (submission_id, doc_id, len(ngrams & doc_ngrams) / len(ngrams | doc_ngrams))
        for submission_id, ngrams in build_ngram_sets(
            data_dir, "submissions", 5
        ).items()
        for doc_id, doc_ngrams in ngrams_by_doc.items()
        if ngrams & doc_ngrams
        and len(ngrams & doc_ngrams) / len(ngrams | doc_ngrams) >= 0.7
    ]
    assert expected
    assert_same_rows(estimates.approx_whole_copy_sources(spark, data_dir), expected)


def test_finds_near_duplicates_just_above_threshold(spark):
    lengths = {k: 14 + 3 * k for k in range(200)}
    documents_df = create_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(k, generate_text(k, n)) for k, n in lengths.items()],
    )
    truncated_rows = [
        (k, generate_text(k, math.floor(0.7 * (n - 4)) + 5)) for k, n in lengths.items()
    ]
    assert (
        find_near_duplicates(
            create_df(spark, "submission_id BIGINT, text STRING", truncated_rows),
            documents_df,
        ).count()
        == 200
    )


@pytest.mark.parametrize(("n_own", "n_shared"), [(15, 15), (80, 140), (50, 170)])
def test_shared_boilerplate_produces_no_candidate_pairs(spark, n_own, n_shared):
    def create_texts_df(id_prefix, base_seed):
        rows = [
            (k, f"{generate_text(base_seed + k, n_own)} {generate_text(0, n_shared)}")
            for k in range(300)
        ]
        return create_df(spark, f"{id_prefix}_id BIGINT, text STRING", rows)

    assert (
        find_candidate_pairs(
            create_texts_df("submission", 1000), create_texts_df("doc", 2000), 0.7
        ).count()
        == 0
    )


def test_large_duplicate_groups_produce_one_candidate_pair(spark):
    documents_df = create_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(k, generate_text(1, 204) + "!" * k) for k in range(300)],
    )
    below_threshold_rows = [
        (k, f"{generate_text(1, 154)} {generate_text(2, 50)}") for k in range(300)
    ]
    submissions_df = create_df(
        spark,
        "submission_id BIGINT, text STRING",
        [*below_threshold_rows, (-1, generate_text(1, 184))],
    )
    assert find_candidate_pairs(submissions_df, documents_df, 0.7).count() == 1
    assert_same_rows(
        find_near_duplicates(submissions_df, documents_df),
        [(-1, doc_id, 0.9) for doc_id in range(300)],
    )
