"""Tests that shuffle volume and per-task row counts stay bounded relative to the input. All texts are synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from concordex.operators import joins
from concordex.operators.documents import BYTES_PER_TASK_SETTING
from concordex.operators.joins import BROADCAST_LIMIT_SETTING, bloom_prefilter
from concordex.operators.ngram_tables import build_hashed_ngrams
from concordex.queries import ngrams, streams
from concordex.sources.inputs import read_table
from concordex.sources.scratch import measure, short_lived_scratch
from tests.support.frames import create_df, settings
from tests.support.odd_tables import timestamp_at, write_tables
from tests.support.volumes import collect_query_metrics

N_TEXTS, WORDS_PER_TEXT = 40, 500
N_WORDS = N_TEXTS * WORDS_PER_TEXT


def create_texts_df(spark, id_prefix, texts):
    return create_df(spark, f"{id_prefix}_id BIGINT, text STRING", enumerate(texts))


@pytest.fixture
def one_copy(spark, tmp_path):
    """Write tables with too many n-grams to broadcast. Submission 99 copies the first twelve words of article 3."""

    def build_text(prefix, n_words=WORDS_PER_TEXT):
        return " ".join(f"{prefix}w{k:03d}" for k in range(n_words))

    articles = [(k, None, build_text(f"a{k}")) for k in range(N_TEXTS)]
    submissions = [
        (99, 1, timestamp_at(0), build_text("a3", 12)),
        *[(k, 1, timestamp_at(0), build_text(f"s{k}")) for k in range(N_TEXTS)],
    ]
    other_tables = {
        "article_changes": [(1, 3, timestamp_at(5), True, None, None)],
        "search_queries": [(1, build_text("a3", 5), None)],
    }
    with settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        yield write_tables(
            tmp_path, articles=articles, submissions=submissions, **other_tables
        )


def assert_shuffles_few_ngrams(spark, query, input_dir, expected_row):
    metrics = collect_query_metrics(spark, lambda: query(spark, input_dir))
    assert expected_row in metrics.rows
    assert metrics.shuffled_rows < N_WORDS / 4


@pytest.mark.parametrize(
    ("limit", "most_kept"), [(20_000, 8000), (2000, 30_000), (0, 50_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    spark, limit, most_kept
):
    lookup_keys = measure(spark.range(0, 50_000, 10).selectExpr("int(id) AS id"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        counts = (
            bloom_prefilter(spark.range(50_000), lookup_keys, "id")
            .selectExpr("count_if(id % 10 = 0)", "count(*)")
            .first()
        )
    assert counts[0] == 5000
    assert counts[1] <= most_kept


def test_stream_shuffles_stored_ngrams_only_to_count_boilerplate(spark, one_copy):
    metrics = collect_query_metrics(
        spark, lambda: streams.stream_submission_check(spark, one_copy)
    )
    assert [row for row in metrics.rows if row[1]] == [(99, 8, 1, 3, 8)]
    assert metrics.shuffled_rows < 1.25 * N_WORDS


def test_ngram_counting_bounds_rows_per_task(spark, tmp_path):
    articles = [
        (k, None, "a b c d e " + " ".join(f"t{k}w{j}" for j in range(50)))
        for k in range(400)
    ]
    input_dir = write_tables(tmp_path, articles=articles)
    with settings(spark, {BYTES_PER_TASK_SETTING: "10000"}):
        metrics = collect_query_metrics(
            spark, lambda: ngrams.common_ngrams(spark, input_dir)
        )
    assert metrics.rows == [("a b c d e", 400, 400, 0)]
    assert metrics.most_rows_per_task < 2000


def test_ngrams_are_stored_for_lookups_without_being_shuffled(spark, one_copy):
    assert_shuffles_few_ngrams(
        spark, ngrams.ngram_hash_lookup, one_copy, (1, 0, 3, 5, [0])
    )


@pytest.mark.parametrize("limit", [2000, 0])
def test_digest_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "KEYS_PER_SLICE", 1000)
    monkeypatch.setattr(joins, "BATCHES_PER_PACK", 2)
    input_df = spark.range(100_000, numPartitions=2).selectExpr("id % 50000 AS id")
    lookup_keys = measure(
        spark.range(0, 5_000_000, 100).selectExpr("int(nullif(id, 60000)) AS id")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        filtered_df = joins.digest_prefilter(input_df, lookup_keys, "id")
        n_matches, n_false_positives = filtered_df.selectExpr(
            "count_if(id % 100 = 0)", "count_if(id % 100 > 0)"
        ).first()
    assert filtered_df.columns == ["id"]
    assert n_matches == 1000
    assert n_false_positives < 4000


def test_bloom_filter_shuffle_volume_does_not_grow_with_partition_count(spark):
    def count_shuffled_rows(n_partitions):
        lookup_keys = measure(spark.range(40_000, numPartitions=n_partitions))
        return collect_query_metrics(
            spark, lambda: bloom_prefilter(spark.range(1), lookup_keys, "id")
        ).shuffled_rows

    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert count_shuffled_rows(40) == count_shuffled_rows(4)


def test_texts_are_repartitioned_once_for_all_ngram_sizes(spark, tmp_path):
    articles = [
        (k, None, " ".join(f"t{k}w{j}" for j in range(10))) for k in range(4000)
    ]
    input_dir = write_tables(
        tmp_path, articles=articles, search_queries=[(1, articles[3][2], None)]
    )
    with settings(spark, {BYTES_PER_TASK_SETTING: "50000"}):
        metrics = collect_query_metrics(
            spark, lambda: ngrams.ngram_hash_lookup(spark, input_dir)
        )
    assert metrics.rows == [(1, 0, 3, 10, [0])]
    # Allow for a second shuffle: a file this small is also repartitioned across the cores when its size is measured.
    assert metrics.shuffled_rows < 2.1 * len(articles)
