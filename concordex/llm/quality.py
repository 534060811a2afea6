"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Each line is represented by its own features and those of the previous and next lines. The features are
language-agnostic. A document's score is the length-weighted mean of its lines' probabilities of being good.
"""

from __future__ import annotations

import math
import string
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from concordex.llm.batches import make_row_udf, make_batch_udf
from concordex.llm.chain_crf import ChainCrf, ChainLayout
from concordex.llm.labelled import labelled_sample
from concordex.llm.steps import limit_arrow_batch_size, text_bytes

# Line features and their initial weights before training.
DEFAULT_WEIGHTS = {
    "is_line": 3.0,
    "log_words": 0.0,
    "word_length": 0.0,
    "ends_sentence": 1.0,
    "capital_share": -5.0,
    "digit_share": -3.0,
    "punctuation_share": 0.0,
    "sign_share": -25.0,
    "stutter_share": -8.0,
    "repeat_share": 0.0,
    "equals_previous": -4.0,
}
N_FEATURES = len(DEFAULT_WEIGHTS)
DEFAULT_MODEL = ChainCrf(
    np.array([*DEFAULT_WEIGHTS.values(), *[0.0] * (2 * N_FEATURES)]), coupling=1.0
)
REGULARIZATION = 0.02

# Character classes by UTF-8 leading byte. Characters starting with C2, E2 or F0 are mostly symbols and emoji.
BYTE_CLASSES = {
    "A": string.ascii_uppercase.encode(),
    "0": string.digits.encode(),
    ".": b".,;:?'\"()-",
    "#": b"!#$%&*+/<=>@[\\]^_`{|}~\xc2\xe2\xf0",
}
BYTE_TO_CLASS = bytes(
    next((ord(k) for k, members in BYTE_CLASSES.items() if byte in members), ord("a"))
    for byte in range(256)
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 200
) -> ChainCrf:
    """Train the model on ``docs (doc_id, text)`` and ``labels (doc_id, label)``, where label 1 means good.

    Samples up to ``max_documents`` complete documents with at most ``max_lines`` lines each, and collects only their
    line features to the driver. Returns ``DEFAULT_MODEL`` unless the sample contains both classes.

    Labels are per document, so line labels are inferred first by fitting a per-line model to the document labels.
    Lines of a bad document that this model predicts as good are relabelled as good, provided they make up less than
    half of the document's length.
    """
    features_col = make_row_udf(
        lambda text: _build_feature_matrix(_non_empty_lines(text)).ravel(),
        "array<double>",
    )("text")
    sample = labelled_sample(docs, labels, max_documents).select(
        "doc_id", "label", features_col.alias("lines")
    )
    table = (
        sample.filter(size("lines").between(1, max_lines * (1 + N_FEATURES)))
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = table["label"].to_numpy()
    if is_good.all() or not is_good.any():
        return DEFAULT_MODEL

    doc_features = table["lines"].combine_chunks()
    line_matrix = doc_features.flatten().to_numpy().reshape(-1, 1 + N_FEATURES)
    lengths = line_matrix[:, 0]
    line_features = line_matrix[:, 1:]
    chains = ChainLayout(doc_features.value_lengths().to_numpy() // (1 + N_FEATURES))
    inherited_labels = is_good[chains.chain_of_item]
    singleton_chains = ChainLayout(np.ones(len(line_matrix), np.int64))

    line_model = DEFAULT_MODEL._replace(weights=DEFAULT_MODEL.weights[:N_FEATURES])
    line_model = line_model.fitted(
        line_features,
        inherited_labels,
        singleton_chains,
        lengths / lengths.mean(),
        REGULARIZATION,
    )
    predicted_good = line_model.marginals(line_features, singleton_chains) > 0.5
    is_mostly_bad = _weighted_means(predicted_good, lengths, chains, len(is_good)) < 0.5
    line_labels = inherited_labels | (
        predicted_good & is_mostly_bad[chains.chain_of_item]
    )
    return DEFAULT_MODEL.fitted(
        _with_neighbour_features(line_features, chains),
        line_labels,
        chains,
        np.ones(len(is_good)),
        REGULARIZATION,
    )


def with_quality(docs: DataFrame, model: ChainCrf = DEFAULT_MODEL) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, and ``line_scores`` for the non-blank lines, to ``docs (text, ...)``.

    Existing columns with these names are overwritten. Scores depend only on the full text, so duplicate rows get
    identical scores. Null, empty or blank text has no good lines and scores 0. Empty input returns an empty
    DataFrame. Does not trigger a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scores_col = make_batch_udf(
        partial(_score_texts, model=model), "score double, line_scores array<double>"
    )(text_bytes())
    return docs.withColumn("score", scores_col).withColumns(
        {"line_scores": col("score.line_scores"), "score": col("score.score")}
    )


def _score_texts(texts: list[bytes], model: ChainCrf) -> list[tuple[float, np.ndarray]]:
    matrices = [_build_feature_matrix(_non_empty_lines(text)) for text in texts]
    n_lines = np.array([len(matrix) for matrix in matrices])
    line_matrix = np.concatenate(matrices)
    chains = ChainLayout(n_lines)
    line_scores = model.marginals(
        _with_neighbour_features(line_matrix[:, 1:], chains), chains
    )
    # Round off floating-point noise, which varies with a text's position in the matrix product.
    scores = _weighted_means(line_scores, line_matrix[:, 0], chains, len(texts)).round(
        9
    )
    return list(
        zip(scores.tolist(), np.split(line_scores.round(9), np.cumsum(n_lines)[:-1]))
    )


def _non_empty_lines(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.splitlines())))


def _build_feature_matrix(lines: list[bytes]) -> np.ndarray:
    """Return a matrix with one row per line: its length in bytes, followed by its features."""
    return np.fromiter(
        map(_extract_line_features, lines, [b"", *lines]),
        (np.float64, 1 + N_FEATURES),
        len(lines),
    )


def _extract_line_features(line: bytes, previous: bytes) -> tuple[float, ...]:
    words = line.split()
    byte_classes = line.translate(BYTE_TO_CLASS)
    length = len(line)
    n_words = len(words)
    return (
        length,
        1.0,
        min(math.log(n_words), 6.0) / 4,
        min(length / n_words, 30.0) / 10,
        line.endswith((b".", b"?", b"!", b'."')),
        byte_classes.count(b"A") / length,
        byte_classes.count(b"0") / length,
        byte_classes.count(b".") / length,
        byte_classes.count(b"#") / length,
        sum(map(eq, words, words[1:])) / n_words,
        1 - len(set(words)) / n_words,
        line == previous,
    )


def _with_neighbour_features(
    line_features: np.ndarray, chains: ChainLayout
) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at document boundaries."""
    features = np.zeros((len(line_features), 3, N_FEATURES))
    features[:, 0] = line_features
    features[chains.followers, 1] = line_features[chains.followers - 1]
    features[chains.followers - 1, 2] = line_features[chains.followers]
    return features.reshape(len(line_features), 3 * N_FEATURES)


def _weighted_means(
    values: np.ndarray, lengths: np.ndarray, chains: ChainLayout, n_chains: int
) -> np.ndarray:
    sum_per_chain = partial(np.bincount, chains.chain_of_item, minlength=n_chains)
    return sum_per_chain(values * lengths) / np.maximum(sum_per_chain(lengths), 1)
