"""Load an XML dump into the documents table.

A load has two steps. First, the files are parsed in batches into a per-load staging table. The number of finished
files is committed together with their records, so a restart parses only the remaining files. Then the best version
of each article is selected, cleaned and inserted. The result is the same regardless of where a load was interrupted.
"""

from __future__ import annotations

import hashlib
import json
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from concordex.operators import records
from concordex.operators.documents import with_view_index
from concordex.operators.pages import clean_articles
from concordex.sources import files
from concordex.sources.dump import read_dump
from concordex.sources.inputs import repartition_if_small
from concordex.sources.store import Store
from concordex.sources.table import Table

BYTES_PER_COMMIT = 256 << 30

CHUNKS_SCHEMA = """
    file_name STRING, path STRING, split_start BIGINT, chunk_no BIGINT, problem STRING,
    page_id BIGINT, ns BIGINT, title STRING, revision_id BIGINT, wikitext STRING, raw_xml STRING"""
QUARANTINE_SCHEMA = "file_name STRING, reason STRING, raw_xml STRING"
ORIGIN_SCHEMA = "doc_id BIGINT, title STRING, revision_id BIGINT, file_name STRING, path STRING, chunk_no BIGINT"


class DumpLoad:
    """A resumable load of one dump into a store, with its report tables.

    A load is identified by the paths, sizes and modification times of the dump's files, listed recursively. The same
    files resume the load; different files start a new one.

    - ``quarantine``: invalid records, with their source file and rejection reason.
    - ``repeats``: duplicate records dropped in favour of another version of the page.
    - ``refused``: articles not inserted because their id already existed in the store.
    """

    def __init__(self, store: Store, dump_path: str):
        self.store = store
        if not files.exists(store.spark, dump_path):
            raise FileNotFoundError(dump_path)
        self.files = files.list_leaf_files(store.spark, dump_path)
        digest = hashlib.sha256(json.dumps(self.files).encode()).hexdigest()
        self.name = f"loads/{digest[:16]}"
        self.chunks = store.table(f"{self.name}/chunks", CHUNKS_SCHEMA)
        self.quarantine = store.table(f"{self.name}/quarantine", QUARANTINE_SCHEMA)
        self.repeats = store.table(f"{self.name}/repeats", ORIGIN_SCHEMA)
        self.refused = store.table(f"{self.name}/refused", ORIGIN_SCHEMA)

    def pending_files(self) -> list[files.FileEntry]:
        """Return the files that have not been parsed yet."""
        return self.files[self._n_finished() :]

    def parse(
        self, max_files: int | None = None, bytes_per_commit: int = BYTES_PER_COMMIT
    ) -> None:
        """Parse the pending files in order, up to ``max_files`` if given."""
        pending = self.pending_files()[:max_files]
        offsets = accumulate((entry.size for entry in pending), initial=0)
        for _, batch in groupby(
            zip(offsets, pending),
            lambda offset_and_entry: offset_and_entry[0] // bytes_per_commit,
        ):
            paths = [files.escape_glob(entry.path) for _, entry in batch]
            chunks = records.prune_for_load(read_dump(self.store.spark, *paths))
            self.chunks.append(chunks, n_finished_files=self._n_finished() + len(paths))

    def _n_finished(self) -> int:
        return self.chunks.progress().get("n_finished_files", 0)

    def articles(self) -> DataFrame:
        """Finish parsing, report invalid and duplicate records, and return the best version of each article."""
        self.parse()
        chunks = self.chunks.read()
        versions = records.mark_best_versions(records.filter_article_records(chunks))
        _write_report_if_absent(self.quarantine, records.get_quarantine_records(chunks))
        _write_report_if_absent(self.repeats, versions.filter(~col("is_best")))
        return versions.filter("is_best").select(
            "doc_id", "title", "revision_id", "wikitext", *records.RECORD_KEY_COLUMNS
        )

    def run(self) -> DataFrame:
        """Run the load to completion and return the documents inserted by this call."""
        articles = self.articles()
        _write_report_if_absent(
            self.refused,
            articles.join(self.store.documents.read(), "doc_id", "left_semi"),
        )
        return insert_documents(
            self.store, clean_articles(repartition_if_small(articles))
        )

    def account(self) -> DataFrame:
        """Count the records, invalid records, and inserted articles and tokens per file of a completed load."""
        chunks = self.chunks.read()
        skipped = self.repeats.read().unionByName(self.refused.read())
        inserted = records.filter_article_records(chunks).join(
            skipped, records.RECORD_KEY_COLUMNS, "left_anti"
        )
        token_counts = self.store.documents.read().select(
            "doc_id", size("viewindex").alias("n_tokens")
        )
        one = lit(1)
        return records.sum_counts_by_file(
            chunks.select(
                "file_name", col("problem").isNull().cast("int").alias("n_records")
            ),
            self.quarantine.read().select(
                "file_name", one.alias("n_records"), one.alias("n_invalid")
            ),
            inserted.join(token_counts, "doc_id").select(
                "file_name", one.alias("n_articles"), "n_tokens"
            ),
        )


def insert_documents(store: Store, articles: DataFrame) -> DataFrame:
    """Insert articles ``(doc_id, title, text)`` with their view index, skipping ids that already exist."""
    new_articles = articles.join(store.documents.read(), "doc_id", "left_anti")
    return store.documents.append(with_view_index(new_articles))


def _write_report_if_absent(report: Table, rows: DataFrame) -> None:
    """Write a report unless it exists. Reports are written once, before the documents, so reruns do not change them."""
    if not report.exists():
        report.append(rows)
