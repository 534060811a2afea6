"""Read, validate and load the XML dump stored in the ``dump_pieces`` table.

Every ``<page>`` opens a record. A record is *valid* if it is closed before the next one opens, is well-formed XML,
and has 64-bit integers as its page id and namespace. *Articles* are the valid records in namespace 0. If a page
appears more than once, its *best version* is the one with the highest revision id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from concordex import cli
from concordex.operators import records
from concordex.operators.ngram_tables import (
    STANDARD_SIZES,
    with_size_and_first_position,
)
from concordex.plans.extract import DumpLoad, insert_documents
from concordex.plans.hashing import insert_ngrams, load_ngrams_from_dump
from concordex.plans.indexing import index_documents
from concordex.plans.reconcile import audit_refresh, reconcile
from concordex.plans.refresh import refresh_from_dump
from concordex.queries.inputs import restore_dump
from concordex.sources.dump import read_dump, filter_valid_pages
from concordex.sources.inputs import read_texts
from concordex.sources.store import Store


def dump_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of all namespaces as typed rows, for exploring a dump.

    Pages are not deduplicated. Entities are decoded and whitespace is preserved. Missing, empty or unparseable fields
    are null, except ``wikitext``, which is an empty string. ``contributor`` is a username or an IP address.
    """
    pages = filter_valid_pages(read_dump(spark, restore_dump(spark, data_dir)))
    return pages.select(
        "file_name",
        "page_id",
        "ns",
        "title",
        "redirect_title",
        "revision_id",
        "saved_at",
        "contributor",
        "wikitext",
    )


def dump_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file before loading, so that corrupt files can be downloaded again.

    Records are classified as malformed, lacking a usable id or namespace, or valid. Among valid records,
    ``n_repeated`` counts those whose id is duplicated anywhere in the dump, and ``n_wrong_size`` those whose declared
    size does not match their text. ``is_complete`` is false if the file was truncated before the closing tag.
    """
    return records.validate_files(read_dump(spark, restore_dump(spark, data_dir)))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the best version of each article in the dump into the documents table, with markup stripped.

    ``viewindex`` holds the character span of every token, used to locate index hits in the text.
    Invalid records go to the load's quarantine table, and superseded versions to its duplicates report (``repeats``).
    """
    store = Store.in_scratch(spark)
    DumpLoad(store, restore_dump(spark, data_dir)).run()
    return store.documents.read().select("doc_id", "title", "text", "viewindex")


def dump_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records rejected by a load, to diagnose missing or stale articles.

    Returns one row per record with its file, ``reason`` (malformed, bad_id, bad_ns or repeated) and title, if
    recoverable. ``is_loaded`` indicates whether an article with that title is still loaded from another record.
    """
    load = DumpLoad(Store.in_scratch(spark), restore_dump(spark, data_dir))
    articles = load.articles()
    return records.explain_rejects(
        load.quarantine.read(), load.repeats.read(), articles
    )


def extract_into_existing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a store that already contains ``articles``, without overwriting existing documents.

    Returns one row per document after the load. ``outcome`` is inserted if the id is only in the dump, refused if it
    is in both (the stored version is kept), and untouched if it is only in the store.
    """
    store = Store.in_scratch(spark)
    insert_documents(store, read_texts(spark, data_dir, "articles"))
    load = DumpLoad(store, restore_dump(spark, data_dir))
    inserted = load.run().select("doc_id", lit("inserted").alias("outcome"))
    outcomes = inserted.union(load.refused.read().select("doc_id", lit("refused")))
    documents = store.documents.read().select("doc_id", "title", "text")
    return documents.join(outcomes, "doc_id", "left").fillna({"outcome": "untouched"})


def refresh_stores_from_dump(
    spark: SparkSession, data_dir: str, n: int = 7
) -> DataFrame:
    """Incrementally refresh the documents, index and n-grams of ``articles`` from the dump.

    Returns one row per document after the refresh. ``action`` is added, kept (not in the dump), edited, renamed or
    same. The counts cover its current postings and n-grams, and the previous ones that were removed or changed position.
    """
    store = Store.in_scratch(spark)
    insert_documents(store, read_texts(spark, data_dir, "articles"))
    old_postings = index_documents(store)
    old_ngrams = insert_ngrams(store, n)
    actions = refresh_from_dump(store, restore_dump(spark, data_dir))
    return audit_refresh(store, n, actions, old_postings, old_ngrams)


def resume_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after half of the files, resume it, and return per-file statistics.

    The resumed load reads only the pending files. Each row counts a file's records, invalid records, and stored
    articles and tokens. The counts match those of an uninterrupted load.
    """
    store = Store.in_scratch(spark)
    dump_path = restore_dump(spark, data_dir)
    interrupted_load = DumpLoad(store, dump_path)
    interrupted_load.parse(max_files=len(interrupted_load.files) // 2)
    resumed_load = DumpLoad(store, dump_path)
    resumed_load.run()
    return resumed_load.account()


def dump_to_ngram_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hashed n-grams of sizes 5, 7 and 10 directly from the dump, with one table per size.

    Returns one row per size, article and distinct n-gram, with its ``hash`` and positions (``occurs``).
    """
    store = Store.in_scratch(spark)
    load_ngrams_from_dump(store, restore_dump(spark, data_dir))
    return reduce(
        DataFrame.union,
        [
            with_size_and_first_position(store.ngrams(n).read(), n)
            for n in STANDARD_SIZES
        ],
    )


def run_all_commands(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Run extract, index and ngrams through the CLI entry point, then reconcile the three tables.

    Returns one row per document with its token, posting, position, n-gram and n-gram occurrence counts, each
    computed from the corresponding table.
    """
    store = Store.in_scratch(spark)
    for command in (
        ["--extract", restore_dump(spark, data_dir)],
        ["--index"],
        ["--ngrams", str(n)],
    ):
        cli.run_command(spark, cli.parse_arguments(["--store", store.path, *command]))
    return reconcile(store, n)
