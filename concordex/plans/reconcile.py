"""Check that a store's documents table, index and n-gram table are consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from concordex.operators.joins import lookup_join
from concordex.operators.ngram_tables import compute_record_sizes
from concordex.operators.postings import POSTING_COLUMNS
from concordex.sources.scratch import measure
from concordex.sources.store import Store


def reconcile(store: Store, n: int) -> DataFrame:
    """Return per-document counts from the documents table, the index and the n-gram table.

    In a consistent store, ``n_positions`` equals ``n_tokens`` and ``n_occurrences`` is ``max(n_tokens - n + 1, 0)``.
    """
    index_counts = (
        store.index.read()
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_postings"),
            F.sum(size("positions")).alias("n_positions"),
        )
    )
    return (
        store.documents.read()
        .select("doc_id", size("viewindex").cast("long").alias("n_tokens"))
        .join(index_counts, "doc_id", "left")
        .join(compute_record_sizes(store.ngrams(n).read()), "doc_id", "left")
        .fillna(0, ["n_postings", "n_positions", "n_hashes", "n_occurrences"])
    )


def audit_refresh(
    store: Store,
    n: int,
    actions: DataFrame,
    old_postings: DataFrame,
    old_ngrams: DataFrame,
) -> DataFrame:
    """Return each document's refresh action and its current and dropped row counts in the index and n-gram table.

    ``actions`` is the refresh report; ``old_postings`` and ``old_ngrams`` are snapshots from before the refresh.
    Documents missing from the dump are marked ``kept``. Only edited documents can lose rows, so only they are compared.
    """
    edited_ids = measure(actions.filter(col("action") == "edited").select("doc_id"))

    def find_dropped_rows(
        old_df: DataFrame, new_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        before, after = (
            lookup_join(df.select(*join_keys), edited_ids, "doc_id", "left_semi")
            for df in (old_df, new_df)
        )
        return before.join(after.hint("merge"), join_keys, "left_anti")

    postings = store.index.read()
    ngrams = store.ngrams(n).read()
    rows_by_metric = {
        "n_postings": postings,
        "n_hashes": ngrams,
        "n_postings_dropped": find_dropped_rows(
            old_postings, postings, POSTING_COLUMNS
        ),
        "n_hashes_dropped": find_dropped_rows(
            old_ngrams, ngrams, ["doc_id", "hash", "occurs"]
        ),
    }
    report = (
        store.documents.read().select("doc_id", "title").join(actions, "doc_id", "left")
    )
    for metric, df in rows_by_metric.items():
        report = report.join(
            df.groupBy("doc_id").agg(count("*").alias(metric)), "doc_id", "left"
        )
    return report.fillna({"action": "kept", **dict.fromkeys(rows_by_metric, 0)})
