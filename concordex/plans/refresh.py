"""Refresh a store's documents, index and n-gram tables from a newer dump.

Tables commit independently, so a document's id is recorded in the stale documents table before its text changes.
That table is cleared only after every derived table is updated. Postings and n-grams are built from the stored text,
not from the dump, so after an interruption the next refresh restores consistency regardless of which dump it loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from concordex.operators.documents import tokenize_documents, with_view_index
from concordex.operators.joins import filter_by_keys
from concordex.operators.ngram_tables import build_hashed_ngrams
from concordex.operators.pages import clean_articles, compare_with_store
from concordex.operators.postings import build_postings
from concordex.plans.extract import DumpLoad
from concordex.sources.inputs import repartition_if_small
from concordex.sources.scratch import materialize, measure
from concordex.sources.store import Store
from concordex.sources.table import Table

ACTIONS_SCHEMA = "doc_id BIGINT, action STRING"


def stale_documents_table(store: Store) -> Table:
    """Return the table of documents whose postings and n-grams may be stale. It exists only during a refresh."""
    return store.table("outdated_documents", "doc_id BIGINT")


def refresh_from_dump(store: Store, dump_path: str) -> DataFrame:
    """Upsert the dump's new and changed articles into every table in the store.

    Documents missing from the dump are retained, because they may be missing due to corruption rather than deletion.
    Returns the load's report, with an ``action`` for each article in the dump: added, edited, renamed or same. Only
    added and edited articles are reindexed and rehashed. A no-op run writes to no table and returns the previous report.
    """
    load = DumpLoad(store, dump_path)
    articles = materialize(
        clean_articles(repartition_if_small(load.articles())).select(
            "doc_id", "title", "text", "revision_id"
        )
    )
    actions = materialize(_classify_actions(articles, store.documents.read()))
    changed_ids = measure(actions.filter(~col("is_identical")).select("doc_id"))

    report = store.table(f"{load.name}/actions", ACTIONS_SCHEMA)
    if changed_ids.n_rows or not report.exists():
        report.overwrite(actions)
    to_reindex = actions.filter(col("action").isin("added", "edited"))
    if not to_reindex.isEmpty():
        stale_documents_table(store).append(to_reindex)
    if changed_ids.n_rows:
        store.documents.replace(
            with_view_index(filter_by_keys(articles, changed_ids, "doc_id")), ["doc_id"]
        )
    _reindex_stale_documents(store)
    return report.read()


def _classify_actions(articles: DataFrame, stored_docs: DataFrame) -> DataFrame:
    status = col("status")
    in_dump = compare_with_store(articles, stored_docs).filter(status != "absent")
    return in_dump.select(
        "doc_id",
        when(status == "new", "added").otherwise(status).alias("action"),
        "is_identical",
    )


def _reindex_stale_documents(store: Store) -> None:
    """Idempotently replace the postings and n-grams of stale documents, then drop the stale documents table."""
    stale_table = stale_documents_table(store)
    if not stale_table.exists():
        return
    stale_ids = measure(stale_table.read())
    stale_docs = filter_by_keys(
        store.documents.read().select("doc_id", "text"), stale_ids, "doc_id"
    )
    tokenized = repartition_if_small(materialize(tokenize_documents(stale_docs)))
    if store.index.exists():
        store.index.replace(
            build_postings(tokenized), ["doc_id"], withdrawn=stale_ids.rows
        )
    for n in store.ngram_sizes():
        store.ngrams(n).replace(
            build_hashed_ngrams(tokenized, n), ["doc_id"], withdrawn=stale_ids.rows
        )
    stale_table.drop()
