"""Load dump files into the documents table as they land in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from concordex.operators import records
from concordex.operators.documents import with_view_index
from concordex.operators.groups import filter_superseding_rows
from concordex.operators.pages import clean_articles
from concordex.plans.extract import QUARANTINE_SCHEMA
from concordex.sources.dump import with_chunk_numbers
from concordex.sources.inputs import repartition_if_small
from concordex.sources.scratch import materialize
from concordex.sources.store import Store
from concordex.sources.table import Table
from concordex.streaming.batches import StreamJob, is_batch_committed

VERSIONS_SCHEMA = (
    "doc_id BIGINT, revision_id BIGINT, wikitext STRING, title STRING, batch_id BIGINT"
)


def get_quarantine_table(store: Store) -> Table:
    """Return the table of records rejected by :func:`load_dump_files`, with their source file and the reason."""
    return store.table("dump_quarantine", QUARANTINE_SCHEMA)


def load_dump_files(store: Store, chunks: DataFrame) -> StreamJob:
    """Upsert articles from :func:`concordex.sources.dump.stream_dump` chunks, keeping the top-ranked version."""
    quarantine = get_quarantine_table(store)
    versions = store.table("dump_versions", VERSIONS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(records.prune_for_load(with_chunk_numbers(batch)))
        if not is_batch_committed(quarantine, batch_id):
            quarantine.append(records.get_quarantine_records(parsed), batch_id=batch_id)
        if not is_batch_committed(versions, batch_id):
            incoming = records.filter_article_records(parsed).withColumn(
                "batch_id", lit(batch_id)
            )
            # Batch-loaded documents have no row in the versions table, so they are compared by revision only.
            revisions = store.documents.read().select("doc_id", "revision_id").dropna()
            existing = versions.read().unionByName(revisions, allowMissingColumns=True)
            upserts = filter_superseding_rows(
                incoming, existing, ["doc_id"], records.version_order()
            )
            versions.replace(upserts, ["doc_id"], batch_id=batch_id)
        batch_versions = versions.read().filter(col("batch_id") == batch_id)
        store.documents.replace(
            with_view_index(clean_articles(repartition_if_small(batch_versions))),
            ["doc_id"],
        )

    return StreamJob(
        store,
        "dump_files",
        chunks,
        process_batch,
        [quarantine, versions, store.documents],
    )
