"""Test the XML dump queries against a standard XML parser and a pure Python reference implementation."""

from collections import Counter

import pytest

from concordex.queries import dumps, streams
from concordex.sources.dump_pieces import PART_SIZE_SETTING
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    to_multiset,
    settings,
    read_table_rows,
)


@pytest.fixture(autouse=True)
def small_parts(spark):
    """Lower the part size so the larger sample files are split into multiple parts, as in a real dump."""
    with settings(spark, {PART_SIZE_SETTING: "50000"}):
        yield


@pytest.fixture
def files(data_dir):
    return brute_force.read_dump_files(data_dir)


@pytest.fixture
def records(files):
    return brute_force.records(files)


@pytest.fixture
def articles(records):
    return brute_force.select_latest_articles(records)


def test_page_scan(spark, data_dir, records):
    result_df = dumps.dump_page_scan(spark, data_dir)
    expected = [
        [getattr(record, column) for column in result_df.columns]
        for record in records
        if not record.problem
    ]
    assert_same_rows(result_df, expected)


def test_validation_report(spark, data_dir, files, records):
    page_id_counts = Counter(record.page_id for record in records if not record.problem)

    def build_expected_row(file_name):
        file_records = [record for record in records if record.file_name == file_name]
        valid_records = [record for record in file_records if not record.problem]
        problem_counts = Counter(record.problem for record in file_records)
        return (
            file_name,
            len(file_records),
            *[
                problem_counts[problem]
                for problem in ("malformed", "bad_id", "bad_ns", None)
            ],
            sum(page_id_counts[record.page_id] > 1 for record in valid_records),
            sum(
                record.declared_bytes not in (None, len(record.wikitext.encode()))
                for record in valid_records
            ),
            files[file_name].rstrip().endswith("</mediawiki>"),
        )

    assert_same_rows(
        dumps.dump_validation_report(spark, data_dir), map(build_expected_row, files)
    )


def test_extract(spark, data_dir, articles):
    expected = [
        (doc_id, article.title, article.text, brute_force.spans(article.text))
        for doc_id, article in articles.items()
    ]
    assert_same_rows(dumps.extract_articles(spark, data_dir), expected)


def test_streaming_extract(spark, data_dir, articles):
    expected = [
        (
            doc_id,
            article.title,
            article.text,
            article.revision_id,
            len(brute_force.words(article.text)),
        )
        for doc_id, article in articles.items()
    ]
    assert_same_rows(streams.stream_dump_extract(spark, data_dir), expected)


def test_extract_into_existing_store(spark, data_dir, articles):
    expected = {
        doc_id: (doc_id, article.title, article.text, "inserted")
        for doc_id, article in articles.items()
    }
    for row in read_table_rows(data_dir, "articles"):
        expected[row["doc_id"]] = (
            *row.values(),
            "refused" if row["doc_id"] in articles else "untouched",
        )
    assert_same_rows(
        dumps.extract_into_existing_store(spark, data_dir), expected.values()
    )


def test_refresh(spark, data_dir, articles):
    stored_docs = {
        row["doc_id"]: (row["title"], row["text"])
        for row in read_table_rows(data_dir, "articles")
    }
    refreshed_docs = stored_docs | {
        doc_id: (article.title, article.text) for doc_id, article in articles.items()
    }

    def get_ngram_rows(text, n):
        return {
            (ngram, *positions)
            for ngram, positions in brute_force.collect_positions(
                brute_force.ngrams(text, n)
            ).items()
        }

    def build_expected_row(doc_id):
        (old_title, old_text), (title, text) = (
            stored_docs.get(doc_id, (None, None)),
            refreshed_docs[doc_id],
        )
        action_conditions = {
            "added": doc_id not in stored_docs,
            "kept": doc_id not in articles,
            "edited": (old_text or "") != (text or ""),
            "renamed": (old_title or "") != (title or ""),
        }
        action = next(filter(action_conditions.get, action_conditions), "same")
        row_counts, dropped_counts = zip(
            *[
                (
                    len(get_ngram_rows(text, n)),
                    len(get_ngram_rows(old_text, n) - get_ngram_rows(text, n)),
                )
                for n in (1, 7)
            ]
        )
        return doc_id, title, action, *row_counts, *dropped_counts

    assert_same_rows(
        dumps.refresh_stores_from_dump(spark, data_dir),
        map(build_expected_row, refreshed_docs),
    )


def test_rejected_records(spark, data_dir, records, articles):
    expected = [
        (record.file_name, record.problem or "repeated")
        for record in records
        if record.problem or (record.ns == 0 and articles[record.page_id] is not record)
    ]
    assert_same_rows(
        dumps.dump_rejected_records(spark, data_dir).select("file_name", "reason"),
        expected,
    )


def test_rejected_records_include_recoverable_titles(spark, odd_dir):
    rejected_rows = to_multiset(dumps.dump_rejected_records(spark, odd_dir))
    assert ("a.xml", "malformed", "Titel", True) in rejected_rows
    assert ("a.xml", "malformed", None, False) in rejected_rows
    assert ("a.xml", "repeated", "A", False) in rejected_rows


def test_resumed_load_summarizes_every_file(spark, data_dir, files, records, articles):
    def build_expected_row(file_name):
        file_records = [record for record in records if record.file_name == file_name]
        loaded_articles = [
            article for article in articles.values() if article.file_name == file_name
        ]
        n_tokens = sum(
            len(brute_force.words(article.text)) for article in loaded_articles
        )
        return (
            file_name,
            len(file_records),
            sum(bool(record.problem) for record in file_records),
            len(loaded_articles),
            n_tokens,
        )

    assert_same_rows(
        dumps.resume_dump_load(spark, data_dir), map(build_expected_row, files)
    )


def test_ngram_tables(spark, data_dir, articles):
    texts = {doc_id: article.text for doc_id, article in articles.items()}
    expected = [
        row for n in (5, 7, 10) for row in brute_force.build_ngram_rows(texts, n)
    ]
    assert_same_rows(dumps.dump_to_ngram_tables(spark, data_dir), expected)


def test_all_commands_produce_consistent_tables(spark, data_dir, articles):
    def build_expected_row(doc_id):
        words = brute_force.words(articles[doc_id].text)
        ngrams = brute_force.ngrams(articles[doc_id].text, 7)
        return (
            doc_id,
            len(words),
            len(set(words)),
            len(words),
            len(set(ngrams)),
            len(ngrams),
        )

    assert_same_rows(
        dumps.run_all_commands(spark, data_dir), map(build_expected_row, articles)
    )
