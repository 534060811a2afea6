"""Document version history and point-in-time text reuse detection.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound is open-ended.
Versions may be heavily skewed towards one document, so they are numbered over range partitions and equi-joined on
those numbers. No step collects a document's versions in one task or cross-joins them with submissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    when,
)

from concordex.operators.groups import with_running_sums
from concordex.operators.joins import lookup_join, bloom_prefilter, digest_prefilter
from concordex.operators.ngram_tables import (
    BOILERPLATE_DOC_THRESHOLD,
    build_hashed_ngrams,
    pack_hashes,
)
from concordex.operators.reuse import MATCH_SIZE, PAIR, join_rare_sifted
from concordex.sources.scratch import materialize, materialize_measured, measure

VERSION_KEY = ["doc_id", "version_no"]
VALIDITY_COLUMNS = ["change_id", "valid_from", "valid_to"]


def document_versions(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(doc_id, version_no, change_id, valid_from, valid_to, text)`` for each article and distinct change.

    The original article is version 0. Changes are numbered from 1 by timestamp, then by id, so of several changes
    with the same timestamp only the last is ever valid. A delete is a version with null text.
    """
    change_times = changes.select(
        "doc_id", col("changed_at").alias("valid_from"), "change_id"
    ).distinct()
    numbered = materialize(
        with_running_sums(
            change_times,
            ["doc_id"],
            ["valid_from", "change_id"],
            {"version_no": lit(1)},
        )
    )
    end_times = numbered.selectExpr(
        "doc_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )

    texts = changes.select(
        "change_id", when(~col("deleted"), col("text")).alias("text")
    ).distinct()
    later_versions = lookup_join(
        texts, numbered.join(end_times, VERSION_KEY, "left"), "change_id"
    )
    originals = articles.select(
        "doc_id", lit(0).cast("long").alias("version_no"), "text"
    )
    initial_versions = lookup_join(
        originals,
        measure(end_times.filter(col("version_no") == 0)),
        VERSION_KEY,
        "left",
    )
    return later_versions.unionByName(
        initial_versions, allowMissingColumns=True
    ).select(*VERSION_KEY, *VALIDITY_COLUMNS, "text")


def ngram_history(versions: DataFrame, n: int = MATCH_SIZE) -> DataFrame:
    """Return one row per version and distinct n-gram, with ``hash``, ``first_pos`` and the validity columns."""
    hashed = build_hashed_ngrams(versions, n, "version_no", *VALIDITY_COLUMNS)
    return hashed.select(
        *VERSION_KEY, *VALIDITY_COLUMNS, "hash", get("occurs", 0).alias("first_pos")
    )


def with_version_as_of(df: DataFrame, versions: DataFrame, time_col: str) -> DataFrame:
    """As-of join: add the ``version_no`` and ``change_id`` valid for each row's ``doc_id`` at ``time_col``.

    Rows with no valid version are dropped. Version start times and query times are merged into one timeline per
    document, where the running count of starts identifies the version. ``df`` is read more than once.
    """
    effective_versions = versions.filter(
        coalesce(col("valid_from") < col("valid_to"), lit(True))
    )
    start_times = effective_versions.select(
        *VERSION_KEY, "change_id", "valid_to", col("valid_from").alias(time_col)
    )
    timeline = start_times.unionByName(
        df.select("doc_id", time_col).distinct(), allowMissingColumns=True
    )
    is_query = col("is_asked")
    timeline = timeline.withColumn("is_asked", col("version_no").isNull())
    numbered = materialize(
        with_running_sums(
            timeline,
            ["doc_id"],
            [time_col, "is_asked"],
            {"n_begun": (~is_query).cast("int")},
        )
    )

    interval_key = ["doc_id", "n_begun"]
    intervals = measure(
        numbered.filter(~is_query).select(
            *interval_key, "version_no", "change_id", "valid_to"
        )
    )
    matches = lookup_join(
        numbered.filter(is_query).select(*interval_key, time_col),
        intervals,
        interval_key,
    )
    valid_matches = matches.filter(
        col("valid_to").isNull() | (col(time_col) < col("valid_to"))
    )
    return lookup_join(
        df,
        valid_matches.select(*VERSION_KEY, "change_id", time_col),
        ["doc_id", time_col],
    )


def sources_as_of(
    submissions: DataFrame,
    history: DataFrame,
    n: int = MATCH_SIZE,
    max_doc_freq: int = BOILERPLATE_DOC_THRESHOLD,
) -> DataFrame:
    """Count, per submission and source, the n-grams shared with the version valid at ``submitted_at``.

    ``history`` is a stored :func:`ngram_history`. ``n_gone`` counts shared n-grams missing from the document's latest
    version. N-grams found in more than ``max_doc_freq`` documents across the whole history are ignored as boilerplate.
    """
    submission_ngrams = pack_hashes(
        build_hashed_ngrams(submissions, n, "submitted_at", id_column="submission_id")
    )
    probes = materialize_measured(
        submission_ngrams.select("submission_id", "submitted_at", "hash")
    )
    join_key = [*VERSION_KEY, "hash"]
    stored = pack_hashes(history).select(
        *join_key, col("valid_to").isNull().alias("is_current")
    )
    prefiltered = materialize(digest_prefilter(stored, probes, "hash"))
    doc_ngrams = prefiltered.groupBy("hash", "doc_id").agg(
        bool_or("is_current").alias("is_current")
    )
    candidates = materialize(join_rare_sifted(probes, doc_ngrams, "hash", max_doc_freq))
    versions = history.filter(col("first_pos") == 0)
    versioned = materialize_measured(
        with_version_as_of(candidates, versions, "submitted_at")
    )

    shared = lookup_join(
        versioned.rows,
        measure(bloom_prefilter(prefiltered.select(*join_key), versioned, *join_key)),
        join_key,
        "left_semi",
    )
    return shared.groupBy(*PAIR, "change_id").agg(
        count("*").alias("n_shared"), count_if(~col("is_current")).alias("n_gone")
    )
