"""Tests for the toxicity and quality classifiers: held-out accuracy and individual components.

The insults and junk texts are synthetic test data.
"""

import math
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from concordex.llm import queries
from concordex.llm.chain_crf import ChainCrf, ChainLayout
from concordex.llm.labelled import labelled_sample
from concordex.llm.quality import with_quality
from concordex.llm.toxicity import Lexicon, LexiconScorer, learn_lexicon, with_toxicity
from tests.llm.corpus import read_columns, documents, generate_text, write_corpus
from tests.support.frames import assert_same_rows, create_df, get_query_plan

CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 0.3),
    (queries.quality_scores, "quality", 0.7),
]
TEXTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_scores_every_row(spark, corpus_dir, query, label, threshold):
    rows = query(spark, corpus_dir).collect()
    expected = [
        (doc_id, is_held_out(doc_id))
        for (doc_id,) in read_columns(corpus_dir, "documents", "doc_id")
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_predicts_held_out_labels(spark, sample_dir, query, label, threshold):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = read_columns(data_dir, "labels", "doc_id", label, "quality")
    # Low-quality text that repeats a few words of a toxic text is labelled toxic even if none of them is abusive.
    ground_truth = {
        doc_id: value
        for doc_id, value, quality in labels
        if quality or (label, value) != ("toxic", 1)
    }
    rows = [
        row
        for row in query(spark, data_dir).collect()
        if row.held_out and row.doc_id in ground_truth
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in rows
                    if ground_truth[row.doc_id] == value
                ]
            )
            >= 0.95
        )


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_scores_ignore_held_out_labels_and_sources(
    spark, sample_dir, tmp_path, query, label, threshold
):
    labels = read_columns(sample_dir, "labels", "doc_id", "quality", "toxic")
    flipped = [
        (i, 1 - quality, 1 - toxic) if is_held_out(i) else (i, quality, toxic)
        for i, quality, toxic in labels
    ]
    docs = documents(read_columns(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        query(spark, write_corpus(tmp_path, documents=docs, labels=flipped)),
        query(spark, sample_dir),
    )


@pytest.mark.parametrize("scored", [with_toxicity, with_quality])
def test_overwrites_existing_score_column_without_shuffle(spark, scored):
    rows = [(text, "x", 1) for text in (None, "", " \n")]
    result = scored(create_df(spark, "text string, score string, label int", rows))
    assert_same_rows(result.select("score", "label"), [(0.0, 1)] * 3)
    assert "Exchange" not in get_query_plan(result)


def test_labelled_sample_is_bounded_and_skips_ambiguous_labels(spark):
    docs = create_df(spark, TEXTS_SCHEMA, [(i, "text") for i in range(100)] * 2)
    assert (
        labelled_sample(
            docs, create_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(100)]), 20
        ).count()
        == 20
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (500, 1)],
    )
    assert_same_rows(labelled_sample(docs, labels, 20), [(1, b"text", True)])


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ídïôt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "idiot!!",
        "idiot$$$",
    ],
)
def test_obfuscated_terms_score_same_as_plain_terms(disguised):
    scorer = LexiconScorer(Lexicon())
    assert (
        scorer(f"what an {disguised} he is".encode())
        == scorer(b"what an idiot he is")
        > 0.3
    )


def test_terms_match_whole_words_outside_allowlisted_phrases():
    scorer = LexiconScorer(
        Lexicon(
            {"trash": 1.0, "ass": 1.0, "go away": 2.0}, ["trash can", "take the trash"]
        )
    )
    assert scorer(b"A classic: 455 trashy bass, take the TRASH\ncan") == 0
    assert scorer(b"trash can of trash") == scorer(b"one can of trash") > 0
    assert scorer(b"go,  away") > scorer(b"you @$$") > 0
    assert LexiconScorer(Lexicon({}, []))(b"trash") == 0


def test_toxicity_is_normalised_by_document_length():
    scorer = LexiconScorer(Lexicon())
    scores = [
        scorer(f"{generate_text(n_words, 1)} moron".encode())
        for n_words in (10, 1000, 50_000)
    ]
    assert scores[0] > 0.3 > scores[1] > scores[2] > 0


def test_lexicon_learns_insults_and_ignores_words_from_duplicated_text(spark):
    texts = [
        (generate_text(60, i) + " zorgax" * (i < 10), int(i < 10)) for i in range(200)
    ]
    texts += [
        (f"{generate_text(400, 'copied')} zorgax harmful{'x' * i}", 1)
        for i in range(30)
    ]
    docs = create_df(
        spark, TEXTS_SCHEMA, [(i, text) for i, (text, _) in enumerate(texts)]
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [(i, label) for i, (_, label) in enumerate(texts)]
    )
    terms = learn_lexicon(docs, labels, Lexicon({}, [])).terms
    assert [word for word, weight in terms.items() if weight > 0.9] == ["zorgax"]


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(5)
    lengths = np.array([4, 0, 1, 6])
    model = ChainCrf(rng.normal(size=3), 0.8)
    features = rng.normal(size=(11, 3))
    expected = []
    for emissions in np.split(features @ model.weights, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(emissions))))
        potentials = np.array(
            [
                math.exp(emissions @ seq + 0.8 * np.sum(seq[1:] == seq[:-1]))
                for seq in labellings
            ]
        )
        expected += list(potentials @ labellings / potentials.sum())
    assert np.allclose(model.marginals(features, ChainLayout(lengths)), expected)


def test_crf_fit_recovers_markov_chain_coupling():
    rng = np.random.default_rng(6)
    chains = ChainLayout(np.full(2000, 10))
    labels = np.cumsum(rng.random(20_000) < 0.2) % 2 == 1
    model = ChainCrf(np.zeros(1), 0.0).fitted(
        np.ones((20_000, 1)), labels, chains, np.ones(2000), 0.01
    )
    assert model.coupling == pytest.approx(math.log(0.8 / 0.2), abs=0.06)
    assert model.weights[0] == pytest.approx(0, abs=0.03)


def test_quality_score_is_weighted_by_line_length(spark, sample_dir):
    clean_text = generate_text(150, 1)
    junk_text = "\n".join(" | ".join(generate_text(40, i).split()) for i in range(3))
    docs = create_df(
        spark,
        TEXTS_SCHEMA,
        list(enumerate([clean_text, f"{clean_text}\n\n{junk_text}", junk_text])),
    )
    clean, mixed, junk = (
        with_quality(docs, queries.quality_model(spark, sample_dir))
        .orderBy("doc_id")
        .collect()
    )
    assert clean.score > 0.9 > 0.7 > mixed.score > 0.1 > junk.score
    assert mixed.line_scores[0] > 0.9 > 0.1 > mixed.line_scores[-1]
    lengths = [len(line.encode()) for line in mixed.text.splitlines() if line]
    assert mixed.score == pytest.approx(np.average(mixed.line_scores, weights=lengths))
