"""Build, update, query and profile the tables of hashed word n-grams.

An *n-gram* is a sequence of n consecutive words in a text, ignoring separators, and its position is that of its first
word. Equal n-grams have the same ``hash`` across documents and runs. A text with fewer than n words has no n-grams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from concordex.operators import ngram_tables
from concordex.plans import hashing
from concordex.plans.changes import merge_into_ngrams
from concordex.queries.inputs import read_cleaned_articles
from concordex.sources.inputs import read_table, read_texts
from concordex.sources.store import Store


def build_ngram_hashes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Build and store the articles' hashed n-grams of size ``n`` for text reuse detection.

    Returns one row per article and distinct n-gram. ``occurs`` lists its positions in ascending order, starting at
    ``first_pos``.
    """
    store = Store.in_scratch(spark)
    hashing.insert_ngrams(store, n, read_texts(spark, data_dir, "articles"))
    return ngram_tables.with_size_and_first_position(store.ngrams(n).read(), n)


def ngram_document_records(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the n-grams in their serving format: one record per article, listing each hash with its positions.

    ``hashes`` is ordered by first occurrence. Each record also has the hash count, the total occurrence count and
    the occurrence count of its most frequent n-gram.
    """
    records = hashing.publish_records(
        Store.in_scratch(spark), n, read_texts(spark, data_dir, "articles")
    )
    return ngram_tables.with_record_sizes(records)


def served_ngram_records(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Fetch the records of all reviewed or changed documents from the live n-gram table, after merging the changes.

    Returns one row per requested document, with ``hashes`` ordered by first occurrence, plus hash and occurrence
    counts. For a deleted or unknown document, or one with fewer than n words, ``found`` is false and ``hashes`` is
    empty.
    """
    store = Store.in_scratch(spark)
    changes = read_table(spark, data_dir, "article_changes")
    hashing.insert_ngrams(store, n, read_texts(spark, data_dir, "articles"))
    merge_into_ngrams(store, n, changes)
    requested_ids = (
        read_table(spark, data_dir, "reuse_reviews")
        .select("doc_id")
        .union(changes.select("doc_id"))
    )
    return hashing.serve_records(store, n, requested_ids)


def ngram_hash_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each saved search query in the stored n-gram table of the largest size (5, 7 or 10) that fits it.

    Returns one row per query position and article containing the n-gram that starts there. ``occurs`` lists the
    n-gram's positions in the article. Queries with fewer than five words return no rows.
    """
    store = Store.in_scratch(spark)
    tables_by_size = {n: store.ngrams(n) for n in ngram_tables.STANDARD_SIZES}
    hashing.insert_for_lookups(
        store, read_texts(spark, data_dir, "articles"), list(tables_by_size)
    )
    return ngram_tables.lookup_texts(
        tables_by_size, read_table(spark, data_dir, "search_queries")
    )


def ngram_insert_new(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Insert the articles of another dump into the n-gram table of ``articles``, without overwriting records.

    Returns one row per record after the insert, with its size. ``outcome`` is ``inserted`` if only the dump has a
    record for that id, ``refused`` if both have one (the stored record is kept), and ``untouched`` otherwise.
    """
    store = Store.in_scratch(spark)
    hashing.insert_ngrams(store, n, read_texts(spark, data_dir, "articles"))
    inserted_ngrams = hashing.insert_ngrams(
        store, n, read_cleaned_articles(spark, data_dir)
    )
    inserted_ids = ngram_tables.get_doc_ids(inserted_ngrams).withColumn(
        "outcome", lit("inserted")
    )
    rejected_ids = (
        hashing.rejected_ids_table(store, n)
        .read()
        .withColumn("outcome", lit("refused"))
    )
    return (
        ngram_tables.compute_record_sizes(store.ngrams(n).read())
        .join(inserted_ids.union(rejected_ids), "doc_id", "left")
        .fillna({"outcome": "untouched"})
        .select("doc_id", "outcome", "n_hashes", "n_occurrences")
    )


def refresh_ngram_hashes(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Update the n-gram table for the changed articles, and report how much of each record changed.

    Returns one row per document in the change feed, counting the n-grams that its latest change added, removed,
    moved to other positions or left in place.
    """
    store = Store.in_scratch(spark)
    changes = read_table(spark, data_dir, "article_changes")
    previous_ngrams = hashing.insert_ngrams(
        store, n, read_texts(spark, data_dir, "articles")
    )
    return ngram_tables.compare_records(
        previous_ngrams, merge_into_ngrams(store, n, changes), changes
    )


def common_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate 5-grams that are too common to be evidence of copying.

    Returns one row per 5-gram found in more than 20 articles, with its article count, minimum article id and
    occurrence count.
    """
    return ngram_tables.find_boilerplate_ngrams(read_texts(spark, data_dir, "articles"))


def ngram_size_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare n-gram sizes 5, 7 and 10 by table size and selectivity.

    Returns one row per size, with exact counts of articles that are long enough, articles that are too short,
    occurrences, table rows, distinct n-grams and n-grams shared between articles, plus the maximum document frequency.
    """
    return ngram_tables.compute_selectivity(read_texts(spark, data_dir, "articles"))


def ngram_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select about a fifth of the 5-grams as fingerprints that still detect every shared twelve-word passage.

    Returns one row per selected occurrence. Every twelve-word window contains a fingerprint, and identical windows
    select the same one, so two texts that share such a window share a fingerprint.
    """
    return hashing.publish_fingerprints(
        Store.in_scratch(spark), read_texts(spark, data_dir, "articles")
    )
