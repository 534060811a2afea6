"""Find submissions that are near-duplicates of a single article.

Prefix filtering on the rarest n-grams yields candidates with no false negatives, which are then compared in full. Texts
with identical words are deduplicated first, so large groups of copies form a single pair. Each text is tokenised once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    try_divide,
)

from concordex.functions.arrays import evaluate_once
from concordex.functions.ngrams import ngram_keys
from concordex.functions.text import words
from concordex.operators.groups import first_per_group
from concordex.operators.joins import lookup_join, broadcast_prefilter
from concordex.operators.reuse import MATCH_SIZE, PAIR
from concordex.operators.similar_sets import (
    find_candidate_set_pairs,
    with_suffix_weights,
)
from concordex.sources.scratch import materialize


def _build_ngram_sets(texts: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return each text's id, its distinct n-grams as ``keys``, and a ``wording`` hash shared by its duplicates."""
    content_hash = md5(concat_ws(" ", "words"))
    keys = array_distinct(ngram_keys(col("words"), n))
    tokenised = texts.select(id_column, evaluate_once(words("text")).alias("words"))
    set_no = monotonically_increasing_id().alias("set_no")
    return materialize(
        tokenised.select(
            id_column, set_no, content_hash.alias("wording"), keys.alias("keys")
        )
    )


def _find_candidates(
    submission_sets: DataFrame, source_sets: DataFrame, threshold: float
) -> DataFrame:
    def explode_unique_sets(ngram_sets: DataFrame) -> DataFrame:
        unique_sets = materialize(
            first_per_group(ngram_sets, ["wording"], ["set_no"])
        ).withColumn("size", size("keys"))
        return unique_sets.select(
            "set_no", "size", explode("keys").alias("key"), lit(1).alias("weight")
        )

    prefix_keys = with_suffix_weights(
        explode_unique_sets(submission_sets), explode_unique_sets(source_sets)
    ).filter(col("reach") + 1 >= threshold * col("size"))
    return find_candidate_set_pairs(
        materialize(prefix_keys), threshold / (1 + threshold)
    )


def find_candidate_pairs(
    submissions: DataFrame, documents: DataFrame, threshold: float, n: int = MATCH_SIZE
) -> DataFrame:
    """Return the pairs of deduplicated texts that :func:`find_near_duplicates` compares in full."""
    return _find_candidates(
        _build_ngram_sets(submissions, "submission_id", n),
        _build_ngram_sets(documents, "doc_id", n),
        threshold,
    )


def find_near_duplicates(
    submissions: DataFrame,
    documents: DataFrame,
    threshold: float = 0.7,
    n: int = MATCH_SIZE,
) -> DataFrame:
    """Return all pairs whose distinct n-grams have a Jaccard ``similarity`` of at least ``threshold``."""
    sets_by_side = {
        "own": _build_ngram_sets(submissions, "submission_id", n),
        "source": _build_ngram_sets(documents, "doc_id", n),
    }
    candidates = pairs = _find_candidates(*sets_by_side.values(), threshold)
    for side, ngram_sets in sets_by_side.items():
        renamed = ngram_sets.select("set_no", "wording", "keys").toDF(
            f"{side}_no", side, f"{side}_keys"
        )
        pairs = lookup_join(
            pairs, broadcast_prefilter(renamed, candidates, f"{side}_no"), f"{side}_no"
        )

    ngram_columns = ["own_keys", "source_keys"]
    similarity = try_divide(
        size(array_intersect(*ngram_columns)), size(array_union(*ngram_columns))
    )
    pairs = pairs.select(
        *sets_by_side, evaluate_once(similarity).alias("similarity")
    ).filter(col("similarity") >= threshold)
    for side, ngram_sets in sets_by_side.items():
        pairs = lookup_join(
            ngram_sets.drop("set_no", "keys").withColumnRenamed("wording", side),
            pairs,
            side,
        )
    return pairs.select(*PAIR, "similarity")
