"""Test that each stage removes the injected bad data it targets and leaves clean documents unchanged."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from concordex.llm.tables import read_table
from tests.llm.corpus import read_columns, documents, generate_text, write_corpus

CONFLICTING_COLUMNS = "row id text_hash score line_scores removed kept n_bytes place unit copies contaminated _key".split()


def test_removes_injected_spam_duplicates_and_contamination(spark, tmp_path):
    passage = generate_text(60, "passage")
    item = generate_text(25, "item")
    duplicate_text = generate_text(1500, "copied")
    clean = {k: generate_text(120, k) for k in range(10)} | {10: duplicate_text}
    # Synthetic low-quality text, duplicates and benchmark contamination.
    injected = {
        20: "BUY!! NOW!! $$$ ### " * 30,
        21: None,
        22: duplicate_text,
        23: duplicate_text + " Indeed.",
        24: f"{generate_text(45, 24)}\n{passage}",
        25: f"{passage}\n{generate_text(45, 25)}",
        26: passage,
        27: f"{generate_text(45, 27)}\n{item}",
    }
    docs = documents(list((clean | injected).items()), sources=("only",))
    mix = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, benchmark=[(1, item)])
    ).collect()

    expected = clean | {
        24: f"{generate_text(45, 24)}\n",
        25: f"\n{generate_text(45, 25)}",
    }
    assert {row.doc_id: row.text for row in mix} == expected
    assert all(row.n_chars == len(row.text) and row.copy_no in (0, 1) for row in mix)
    n_words = sum(len(text.split()) for text in expected.values())
    assert abs(sum(len(row.text.split()) for row in mix) - 1.5 * n_words) < 1500


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_conflicting_columns(
    spark, odd_corpus_dir, no_broadcasts, name, stage
):
    docs = read_table(spark, odd_corpus_dir, "documents").withColumns(
        {column: lit(column) for column in CONFLICTING_COLUMNS}
    )
    result = stage(spark, docs, odd_corpus_dir).drop("copy_no")
    assert result.dtypes == docs.dtypes
    assert {tuple(row) for row in result.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def test_empty_corpus_returns_empty_mix(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_sample_mix_is_quality_filtered_and_deduplicated(spark, sample_dir):
    mix = corpus_pipeline.run(spark, sample_dir).filter("copy_no = 0").collect()
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_columns(sample_dir, "labels", "doc_id", "quality")
        if not quality
    }
    assert len(low_quality_ids & {row.doc_id for row in mix}) <= 0.05 * len(
        low_quality_ids
    )
    assert len({row.text for row in mix}) == len(mix) > 500
