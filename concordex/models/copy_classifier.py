"""Classifier, trained on verdicts, that predicts whether a submission was copied from an article.

It uses logistic regression on the n-gram overlap between the two texts. Overlap outside quotation marks is counted
separately, because a marked quotation is not copying.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    regexp_replace,
    size,
    try_divide,
    when,
)

from concordex.functions.ngrams import count_shared_ngrams
from concordex.functions.text import QUOTATION, words
from concordex.operators.groups import with_running_sums
from concordex.operators.reuse import MATCH_SIZE
from concordex.operators.verdicts import with_words

UNQUOTED_NGRAM_SIZES = (3, 5, 10)
N_FEATURES = len(UNQUOTED_NGRAM_SIZES) + 3
SCORE_DECIMALS = 6
REGULARIZATION = 0.01


def with_features(
    pairs: DataFrame, submissions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add the ``evidence`` feature array to each ``(submission_id, doc_id)`` pair for which both texts exist.

    Features are log-scaled counts over the full texts: shared n-grams outside quotations, all shared 5-grams, and the
    length of each text.
    """
    submission = col("submission_words")
    unquoted = col("unquoted_words")
    source = col("doc_words")
    counts = [count_shared_ngrams(unquoted, source, n) for n in UNQUOTED_NGRAM_SIZES]
    counts += [
        count_shared_ngrams(submission, source, MATCH_SIZE),
        size(submission),
        size(source),
    ]
    unquoted_words = words(regexp_replace("text", QUOTATION, " ")).alias(
        "unquoted_words"
    )
    tokenized_pairs = with_words(pairs, submissions, documents, unquoted_words)
    return tokenized_pairs.select(
        *pairs.columns, array(*map(log1p, counts)).alias("evidence")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on rows with ``evidence`` and a ``verdict``.

    A low-weight prior example for each class keeps the fit well defined when one or both classes are missing.
    """
    verdict = col("verdict")
    labelled = examples.filter(verdict.isNotNull()).select(
        "evidence", verdict.cast("long"), lit(1.0)
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * N_FEATURES), "id", lit(0.01)
    )
    train_df = (
        labelled.union(prior)
        .toDF("evidence", "label", "weight")
        .withColumn("features", array_to_vector("evidence"))
    )
    return LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, family="binomial"
    ).fit(train_df)


def score(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Replace the ``evidence`` column with ``score``, the predicted probability of copying."""
    predictions = model.transform(
        pairs.withColumn("features", array_to_vector("evidence"))
    )
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return predictions.select(
        *pairs.drop("evidence").columns, probability.alias("score")
    )


def compute_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts, accuracy and ROC AUC of the scored pairs that have a verdict."""
    n_copied = col("copied")
    n_original = col("original")
    counts_by_score = predictions.groupBy("score").agg(
        count_if("verdict").alias("copied"), count_if(~col("verdict")).alias("original")
    )
    cumulative_counts = with_running_sums(
        counts_by_score, [], ["score"], {"so_far": n_original}
    )
    n_correct = F.sum(when(col("score") >= 0.5, n_copied).otherwise(n_original))
    return cumulative_counts.withColumn("below", col("so_far") - n_original / 2).agg(
        coalesce(F.sum(n_copied), lit(0)).alias("n_copied"),
        coalesce(F.sum(n_original), lit(0)).alias("n_original"),
        try_divide(n_correct, F.sum(n_copied + n_original)).alias("accuracy"),
        try_divide(
            F.sum(n_copied * col("below")),
            F.sum(n_copied).cast("double") * F.sum(n_original),
        ).alias("roc_area"),
    )
