"""Apply a change feed of article inserts, updates and deletes to the store's tables.

Only rows of changed documents are written. Each table tracks the last change applied to every document, so applying
a feed is idempotent and independent of batching and order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from concordex.operators.documents import latest_change_order, with_view_index
from concordex.operators.groups import filter_superseding_rows
from concordex.operators.joins import broadcast_prefilter
from concordex.operators.ngram_tables import build_hashed_ngrams
from concordex.operators.postings import build_postings
from concordex.sources.inputs import repartition_if_small
from concordex.sources.scratch import materialize
from concordex.sources.store import Store
from concordex.sources.table import Table

APPLIED_CHANGES_SCHEMA = "doc_id BIGINT, change_id BIGINT, changed_at TIMESTAMP"


def merge_into_store(store: Store, changes: DataFrame) -> None:
    """Apply the changes to the documents table, and to the index and n-gram tables if they exist.

    The derived tables receive only the change matching a document's current version, because they may have been
    built after a newer change, or after a dump replaced the document.
    """
    merge_into_documents(store, changes)
    current_changes = broadcast_prefilter(
        applied_changes_table(store.documents).read(), changes, "doc_id"
    )
    dump_doc_ids = broadcast_prefilter(
        store.documents.read().filter(isnull("change_id")).select("doc_id"),
        changes,
        "doc_id",
    )
    changes = changes.join(
        current_changes.join(dump_doc_ids, "doc_id", "left_anti"),
        ["doc_id", "change_id"],
        "left_semi",
    )
    if store.index.exists():
        merge_into_index(store, changes)
    for n in store.ngram_sizes():
        merge_into_ngrams(store, n, changes)


def merge_into_documents(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert or delete the changed documents and return the written rows."""
    return _apply_changes(store.documents, changes, with_view_index)


def merge_into_index(store: Store, changes: DataFrame) -> DataFrame:
    """Replace or delete all postings of the changed documents and return the written rows."""
    return _apply_changes(
        store.index, changes, lambda upserts: build_postings(upserts, "change_id")
    )


def merge_into_ngrams(store: Store, n: int, changes: DataFrame) -> DataFrame:
    """Replace or delete the n-gram records of the changed documents and return the written rows."""
    return _apply_changes(
        store.ngrams(n), changes, lambda upserts: build_hashed_ngrams(upserts, n)
    )


def applied_changes_table(table: Table) -> Table:
    """Return the table tracking each document's last change applied to ``table`` since it was rebuilt or dropped.

    Its path includes the generation of ``table``, so the commit that replaces the rows also resets the tracking.
    """
    return Table(
        table.spark,
        f"{table.path}_applied_changes/{table.generation()}",
        APPLIED_CHANGES_SCHEMA,
    )


def _apply_changes(
    table: Table, changes: DataFrame, build_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    applied = applied_changes_table(table)
    pending = materialize(
        filter_superseding_rows(
            changes, applied.read(), ["doc_id"], latest_change_order()
        )
    )
    # Commit the target table first: if the job fails between the two commits, a retry just reapplies the same changes.
    written = table.replace(
        build_rows(repartition_if_small(pending.filter(~col("deleted")))),
        ["doc_id"],
        withdrawn=pending,
    )
    applied.replace(pending, ["doc_id"])
    return written
