"""Check submitted texts against the store's n-gram table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from concordex.operators.joins import (
    fits_in_filter,
    lookup_join,
    bloom_prefilter,
    prefiltered_join,
    is_bloom_selective,
    filter_by_keys,
)
from concordex.operators.ngram_tables import (
    build_hashed_ngrams,
    pack_hashes,
    unpack_hashes,
)
from concordex.operators.reuse import MATCH_SIZE, main_sources
from concordex.plans.hashing import get_boilerplate_hashes
from concordex.sources.scratch import (
    MeasuredDataFrame,
    materialize,
    materialize_measured,
)
from concordex.sources.store import BucketedTable, Store
from concordex.sources.table import Table
from concordex.streaming.batches import StreamJob, is_batch_committed

REPORT_SCHEMA = "submission_id BIGINT, n_matched BIGINT, n_sources BIGINT, best_doc_id BIGINT, best_shared BIGINT"


def get_report_table(store: Store) -> Table:
    """Return the target table of :func:`check_submissions`."""
    return store.table("submission_report", REPORT_SCHEMA)


def check_submissions(
    store: Store, submissions: DataFrame, n: int = MATCH_SIZE
) -> StreamJob:
    """Append each submission's match counts and main source to the report.

    Boilerplate is computed once, not per batch. A small batch reads only the buckets of its n-grams. A larger batch
    scans the stored table and prefilters it before any shuffle.
    """
    if not store.ngrams(n).exists():
        raise FileNotFoundError(
            f"{store.path} has no n-grams of size {n} to check against"
        )
    report = get_report_table(store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(report, batch_id):
            batch_ngrams = materialize(
                pack_hashes(
                    build_hashed_ngrams(batch, n, id_column="submission_id")
                ).drop("n_hashes"),
                store.spark,
            )
            boilerplate_hashes = get_boilerplate_hashes(store, n)
            packed_boilerplate = boilerplate_hashes.bounding(
                pack_hashes(boilerplate_hashes.rows)
            )
            probes = materialize_measured(
                lookup_join(batch_ngrams, packed_boilerplate, "hash", "left_anti")
            )
            sources = materialize_measured(
                _lookup_candidate_sources(store.ngrams(n), probes, packed_boilerplate)
            )
            matches = prefiltered_join(probes.rows, sources, "hash")
            report.append(main_sources(batch, matches), batch_id=batch_id)

    return StreamJob(store, "submission_check", submissions, process_batch, [report])


def _lookup_candidate_sources(
    table: BucketedTable, probes: MeasuredDataFrame, boilerplate: MeasuredDataFrame
) -> DataFrame:
    """Return packed ``(hash, doc_id)`` rows that match the probes, plus a few non-boilerplate false positives."""
    if fits_in_filter(probes):
        return pack_hashes(
            table.holding(probes.bounding(unpack_hashes(probes.rows)))
        ).select("hash", "doc_id")
    candidates = bloom_prefilter(
        pack_hashes(table.read()).select("hash", "doc_id"), probes, "hash"
    )
    if is_bloom_selective(candidates, probes.n_rows):
        return lookup_join(candidates, boilerplate, "hash", "left_anti")
    return filter_by_keys(candidates, probes, "hash")
