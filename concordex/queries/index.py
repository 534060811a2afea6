"""Build, update, query and audit the positional inverted index.

A *posting* is a word, a document and the word's positions in it; the index is a set of postings. The *existing index*
is the nested table ``stored_index``, whose pairs count as postings unless their word, id or positions are null. An
*update request* is a row of ``index_updates``; its word is lowercased, and it is rejected if its word or positions
are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from concordex.functions.text import index_key
from concordex.operators import index_reports, lookups
from concordex.operators.postings import (
    POSTING_COLUMNS,
    build_postings,
    extract_distinct_words,
    flatten_index,
)
from concordex.plans import indexing
from concordex.plans.changes import merge_into_index
from concordex.plans.extract import insert_documents
from concordex.queries.inputs import build_article_postings
from concordex.sources.inputs import read_table, read_texts
from concordex.sources.scratch import measure
from concordex.sources.store import Store


def _read_existing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_index")


def _create_store_with_existing_index(spark: SparkSession, data_dir: str) -> Store:
    store = Store.in_scratch(spark)
    indexing.upsert_postings(
        store, flatten_index(_read_existing_index(spark, data_dir))
    )
    return store


def build_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the positional index of all articles.

    Returns one posting per word and article that contains it, with all its zero-based positions in ascending order.
    Words are not filtered by frequency or length. Titles are not indexed.
    """
    store = Store.in_scratch(spark)
    indexing.index_documents(store, read_texts(spark, data_dir, "articles"))
    return store.index.read().select(*POSTING_COLUMNS)


def index_into_existing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the articles into the existing index, inserting only the missing postings.

    Nothing is deleted, so an edited article has both its old and new postings. ``origin`` is ``stored`` if a posting
    is only in the existing index, ``added`` if it comes only from the articles, and ``both`` otherwise.
    """
    store = _create_store_with_existing_index(spark, data_dir)
    articles = read_texts(spark, data_dir, "articles")
    stored_postings = store.index.read().select(*POSTING_COLUMNS)
    added_postings = indexing.index_documents(store, articles).withColumn(
        "origin", lit("added")
    )
    previously_indexed_articles = articles.join(
        stored_postings.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    recomputed_postings = build_postings(previously_indexed_articles).withColumn(
        "origin", lit("both")
    )
    return (
        stored_postings.join(recomputed_postings.hint("merge"), POSTING_COLUMNS, "left")
        .fillna({"origin": "stored"})
        .unionByName(added_postings)
    )


def apply_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert update requests into the existing index, creating missing entries and skipping duplicate postings.

    Position lists are stored unchanged. Rejected requests go to a quarantine table. Returns the full updated index,
    with ``is_new`` marking the postings that the requests added.
    """
    store = _create_store_with_existing_index(spark, data_dir)
    stored_postings = store.index.read().select(
        *POSTING_COLUMNS, lit(False).alias("is_new")
    )
    added_postings = indexing.apply_requests(
        store, read_table(spark, data_dir, "index_updates")
    )
    return stored_postings.unionByName(added_postings.withColumn("is_new", lit(True)))


def rebuild_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from the articles, keeping the existing index readable until the new one is complete.

    Returns one row per word in either index, with its posting count before and after the rebuild.
    """
    store = _create_store_with_existing_index(spark, data_dir)
    previous_index = store.index.read()
    indexing.rebuild_index(store, read_texts(spark, data_dir, "articles"))
    return index_reports.compare_entry_sizes(previous_index, store.index.read())


def reindex_changed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article index after incrementally updating it for new, edited and deleted articles.

    Only changed documents are reindexed, but the result equals a full rebuild from the final texts.
    """
    store = Store.in_scratch(spark)
    indexing.index_documents(store, read_texts(spark, data_dir, "articles"))
    merge_into_index(store, read_table(spark, data_dir, "article_changes"))
    return store.index.read().select(*POSTING_COLUMNS)


def inverted_index_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article index in its serving format: one record per word, listing its documents and positions.

    ``doc_list`` is sorted by document and split into rows of at most 100,000 pairs, numbered by ``chunk_no``.
    """
    return indexing.publish_nested_index(
        Store.in_scratch(spark), build_article_postings(spark, data_dir)
    )


def compact_index_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the existing index into sorted blocks of 128 pairs.

    Drops duplicates and deleted documents, and keeps only the latest segment's pair for each word and document. Each
    block records its first and last document id, so that readers can skip it.
    """
    articles = read_table(spark, data_dir, "articles")
    return indexing.compact_into_blocks(
        Store.in_scratch(spark), _read_existing_index(spark, data_dir), articles
    )


def stored_index_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the existing index to one row per posting, counting its copies and the segments that contain it."""
    return index_reports.count_posting_copies(_read_existing_index(spark, data_dir))


def index_lookup_word(
    spark: SparkSession, data_dir: str, word: str = "Dal"
) -> DataFrame:
    """Look up a word's documents and positions in the existing index.

    ``word`` is case-insensitive. ``title`` is null if the document no longer exists.
    """
    return lookups.lookup_word(
        _read_existing_index(spark, data_dir),
        read_table(spark, data_dir, "articles"),
        word,
    )


def index_lookup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the postings for every saved word list from the existing index in a single pass.

    Words are deduplicated case-insensitively within each list.
    """
    return lookups.lookup_lists(
        _read_existing_index(spark, data_dir),
        read_table(spark, data_dir, "lookup_words"),
    )


def index_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed words of each saved list and report the missing ones, after applying all update requests.

    A word in the existing index counts as found even if its posting list is empty.
    """
    tables = [
        read_table(spark, data_dir, name)
        for name in ("stored_index", "index_updates", "lookup_words")
    ]
    return lookups.count_found_keys(*tables)


def index_entry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the entries for the lookup words by key from the live index, after upserting all update requests.

    Returns one row per word that has postings, with ``doc_list`` sorted by document and positions. Lists of more than
    100,000 pairs are split across rows numbered by ``chunk_no``.
    """
    store = _create_store_with_existing_index(spark, data_dir)
    indexing.apply_requests(store, read_table(spark, data_dir, "index_updates"))
    return indexing.read_index_entries(
        store, read_table(spark, data_dir, "lookup_words")
    )


def served_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and count the article index entries for each saved list, after applying changes and then update requests.

    Returns one row per list and word that has postings; ``n_found`` counts those words per list. ``doc_list`` is in
    insertion order: pairs from article texts by document, then pairs from update requests by first send time. Lists
    of more than 100,000 pairs are split across rows numbered by ``chunk_no``.
    """
    store = Store.in_scratch(spark)
    indexing.index_documents(store, read_texts(spark, data_dir, "articles"))
    merge_into_index(store, read_table(spark, data_dir, "article_changes"))
    indexing.apply_requests(store, read_table(spark, data_dir, "index_updates"))
    return indexing.read_entries_for_lists(
        store, read_table(spark, data_dir, "lookup_words")
    )


def lookup_highlight_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character span of every occurrence of a lookup word, for highlighting.

    The articles are stored and indexed first. As at serving time, spans are then computed from the stored postings
    and view indexes alone, without rereading the texts.
    """
    store = Store.in_scratch(spark)
    insert_documents(store, read_texts(spark, data_dir, "articles"))
    indexing.index_documents(store)
    lookup_keys = measure(
        read_table(spark, data_dir, "lookup_words")
        .select(index_key("word").alias("word"))
        .distinct()
    )
    return lookups.get_highlight_spans(
        store.index.holding(lookup_keys), store.documents.read()
    )


def fuzzy_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the article words within edit distance 1 of a lookup word.

    An edit inserts, deletes or substitutes one character. Returns one row per lookup ``term`` and matching ``word``,
    with their ``distance`` (0 or 1) and the number of articles that contain the word.
    """
    article_words = extract_distinct_words(read_texts(spark, data_dir, "articles"))
    return lookups.lookup_within_one_edit(
        article_words, read_table(spark, data_dir, "lookup_words")
    )


def index_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every entry in the existing index has a key, a posting list and well-formed pairs.

    Returns one row per segment, counting entries with a null word, a null list or an empty list, and pairs that are
    incomplete or have empty or unsorted positions.
    """
    return index_reports.check_format(_read_existing_index(spark, data_dir))


def posting_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each index entry after applying all update requests, to find oversized records.

    Returns one row per word, with its posting, document and position counts and its longest position list's length.
    """
    return index_reports.entry_sizes(
        _read_existing_index(spark, data_dir),
        read_table(spark, data_dir, "index_updates"),
    )


def index_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each update request when all are applied to the existing index in send order.

    ``outcome`` is ``rejected``, ``unchanged`` (the posting already exists), ``created`` (the word had no entry) or
    ``appended``. Duplicate deliveries of a request produce a single row.
    """
    return index_reports.request_outcomes(
        _read_existing_index(spark, data_dir),
        read_table(spark, data_dir, "index_updates"),
    )


def index_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the existing index with the current articles to find documents that need reindexing.

    Returns one row per document on either side, counting its current, stale (stored but outdated) and missing
    postings. ``is_orphan`` marks a document that is indexed but no longer exists.
    """
    return index_reports.staleness(
        _read_existing_index(spark, data_dir), read_texts(spark, data_dir, "articles")
    )
