"""Build and extend the store's n-gram tables, one per size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
)

from concordex.functions.arrays import evaluate_once
from concordex.functions.ngrams import validate_ngram_size
from concordex.operators import history, ngram_tables, prescreen
from concordex.operators.documents import (
    repartition_by_text_size,
    get_space_delimited_words,
    tokenize_documents,
)
from concordex.operators.joins import filter_by_keys
from concordex.operators.pages import clean_articles
from concordex.plans.extract import DumpLoad
from concordex.sources.inputs import repartition_if_small
from concordex.sources.scratch import (
    MeasuredDataFrame,
    materialize,
    materialize_measured,
)
from concordex.sources.store import Store
from concordex.sources.table import Table

RECORDS_SCHEMA = "doc_id BIGINT, hashes ARRAY<STRUCT<hash: STRING, occurs: ARRAY<INT>>>"
FINGERPRINTS_SCHEMA = "doc_id BIGINT, pos INT, ngram STRING, hash STRING"
BLOOM_FILTER_SCHEMA = "n INT, n_blocks BIGINT, block BIGINT, bits BIGINT"
HISTORY_SCHEMA = """
    doc_id BIGINT, version_no BIGINT, change_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP,
    hash STRING, first_pos INT"""


def rejected_ids_table(store: Store, n: int) -> Table:
    """Return the table of document ids rejected by the latest insert of n-grams of size ``n``."""
    return store.table(f"ngrams_{validate_ngram_size(n)}_refused", "doc_id BIGINT")


def insert_ngrams(
    store: Store, n: int, documents: DataFrame | None = None, by_hash: bool = False
) -> DataFrame:
    """Insert the n-grams of ``documents`` (default: all stored documents) and return the inserted rows.

    Documents that already have a record are skipped and reported as rejected. ``by_hash`` sorts the rows for lookups
    within the task that generates them, so they are never shuffled.
    """
    table = store.ngrams(n, by_hash, gathering=False)
    documents = (
        repartition_if_small(store.documents.read()) if documents is None else documents
    )
    if table.exists():
        existing_ids = materialize(ngram_tables.get_doc_ids(table.read()))
        n_words = regexp_count(get_space_delimited_words(documents), lit("[^ ]+"))
        existing_docs = documents.join(existing_ids, "doc_id", "left_semi").withColumn(
            "n_words", evaluate_once(n_words)
        )
        rejected_ids_table(store, n).overwrite(
            existing_docs.filter(col("n_words") >= n)
        )
        documents = documents.join(existing_ids, "doc_id", "left_anti")
    return table.append(
        ngram_tables.build_hashed_ngrams(
            repartition_by_text_size(documents) if by_hash else documents, n
        )
    )


def insert_for_lookups(
    store: Store,
    documents: DataFrame,
    sizes: Sequence[int] = ngram_tables.STANDARD_SIZES,
) -> None:
    """Run :func:`insert_ngrams` with ``by_hash`` for each size, repartitioning and tokenizing the documents once."""
    sizes = [validate_ngram_size(n) for n in sizes]
    # Partitions that do not fit in memory are recomputed from the shuffle output, which avoids a second write to disk.
    tokenized = tokenize_documents(repartition_by_text_size(documents)).persist(
        StorageLevel.MEMORY_ONLY
    )
    try:
        for n in sizes:
            insert_ngrams(store, n, tokenized, by_hash=True)
    finally:
        tokenized.unpersist()


def load_ngrams_from_dump(
    store: Store, dump_path: str, sizes: Sequence[int] = ngram_tables.STANDARD_SIZES
) -> None:
    """Load n-gram tables directly from a dump, parsing and tokenizing the articles once for all sizes."""
    sizes = [validate_ngram_size(n) for n in sizes]
    articles = repartition_if_small(DumpLoad(store, dump_path).articles())
    tokenized = materialize(tokenize_documents(clean_articles(articles)))
    for n in sizes:
        insert_ngrams(store, n, tokenized)


def get_boilerplate_hashes(store: Store, n: int) -> MeasuredDataFrame:
    """Return the ``hash`` of every boilerplate n-gram in the store, cached until the n-gram table changes."""
    ngrams = store.ngrams(n)
    cache_table = store.table(f"boilerplate_{validate_ngram_size(n)}", "hash STRING")
    version = ngrams.version()
    if cache_table.progress().get("ngrams_version") != version:
        counts = ngram_tables.pack_hashes(ngrams.read()).groupBy("hash").count()
        boilerplate = counts.filter(
            col("count") > ngram_tables.BOILERPLATE_DOC_THRESHOLD
        ).select("hash")
        boilerplate = materialize_measured(ngram_tables.unpack_hashes(boilerplate))
        cache_table.overwrite(
            boilerplate.rows,
            ngrams_version=version,
            n_rows=boilerplate.n_rows,
            n_bytes=boilerplate.n_bytes,
        )
    stats = cache_table.progress()
    return MeasuredDataFrame(cache_table.read(), stats["n_rows"], stats["n_bytes"])


def read_stored_records(store: Store, n: int, doc_ids: DataFrame) -> DataFrame:
    """Read the records for ``doc_ids`` in serving format from the live n-gram table, so they reflect every write."""
    ngrams = filter_by_keys(
        store.ngrams(n).read(), materialize_measured(doc_ids.select("doc_id")), "doc_id"
    )
    sorted_entries = sort_array(collect_list(struct("occurs", "hash")))
    hashes = transform(
        sorted_entries,
        lambda entry: struct(
            entry["hash"].alias("hash"), entry["occurs"].alias("occurs")
        ),
    )
    return ngrams.groupBy("doc_id").agg(hashes.alias("hashes"))


def serve_records(store: Store, n: int, doc_ids: DataFrame) -> DataFrame:
    """Look up each distinct ``doc_id`` in the live table and return a ``found`` flag, the record and its size.

    When ``found`` is false, ``hashes`` is empty and both counts are 0.
    """
    requested_ids = materialize(doc_ids.select("doc_id").distinct())
    results = requested_ids.join(
        read_stored_records(store, n, requested_ids).hint("merge"), "doc_id", "left"
    ).select(
        "doc_id",
        col("hashes").isNotNull().alias("found"),
        coalesce("hashes", array()).alias("hashes"),
    )
    return ngram_tables.with_record_sizes(results).drop("max_occurrences")


def history_table(store: Store, n: int) -> Table:
    """Return the table of n-grams of size ``n`` for every document version, with their validity intervals."""
    return store.table(f"ngram_history_{validate_ngram_size(n)}", HISTORY_SCHEMA)


def publish_history(
    store: Store, n: int, articles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Rebuild the :func:`history_table` from the initial article snapshot and all subsequent changes."""
    return history_table(store, n).overwrite(
        history.ngram_history(history.document_versions(articles, changes), n)
    )


def publish_records(store: Store, n: int, documents: DataFrame) -> DataFrame:
    """Write the n-grams of size ``n`` in serving format: one record per document."""
    return store.table(
        f"ngram_records_{validate_ngram_size(n)}", RECORDS_SCHEMA
    ).overwrite(ngram_tables.build_document_records(documents, n))


def publish_fingerprints(
    store: Store, documents: DataFrame, n: int = 5, passage_words: int = 12
) -> DataFrame:
    """Write the fingerprints table, which has about a fifth as many rows as the full n-gram table."""
    return store.table("fingerprints", FINGERPRINTS_SCHEMA).overwrite(
        ngram_tables.select_fingerprints(documents, n, passage_words)
    )


def publish_bloom_filter(store: Store, n: int, documents: DataFrame) -> DataFrame:
    """Write the Bloom filter for n-grams of size ``n``, which takes about a sixth of the n-gram table's bytes."""
    return store.table(
        f"ngram_summary_{validate_ngram_size(n)}", BLOOM_FILTER_SCHEMA
    ).overwrite(prescreen.build_bloom_filter(documents, n))
