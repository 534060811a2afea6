"""Queries on stored articles: tokens, vocabulary, export and change feed merges.

A *token* is a sequence of letters and numbers, and a *word* is a lowercased token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.operators import vocabulary
from concordex.operators.documents import token_spans
from concordex.plans.changes import merge_into_documents
from concordex.plans.export import export_json_lines, read_export
from concordex.plans.extract import insert_documents
from concordex.queries.inputs import build_article_postings
from concordex.sources.inputs import read_table, read_texts
from concordex.sources.scratch import scratch_path
from concordex.sources.store import Store


def article_view_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its position, index key and character span, mapping the index back to the text.

    Positions and offsets are zero-based, with offsets in code points. Slicing the text by a span yields the token.
    """
    return token_spans(read_texts(spark, data_dir, "articles"))


def index_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spelling variants that lowercase to the same index key, and flag the one to display.

    Returns one row per spelling of each word with multiple variants, with its occurrence and article counts.
    ``is_usual`` marks the most frequent variant.
    """
    return vocabulary.find_spelling_variants(read_texts(spark, data_dir, "articles"))


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords of each article by TF-IDF.

    ``weight`` is the word's count in the article times the log of its inverse document frequency, ignoring articles
    with no words. ``place`` is the one-based rank, with ties broken by word in ascending order.
    """
    return vocabulary.extract_keywords(build_article_postings(spark, data_dir))


def word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, to choose stop words and measure their share of the index.

    ``running_share`` is the cumulative fraction of all occurrences up to and including this rank (``place``).
    """
    return vocabulary.rank_words(build_article_postings(spark, data_dir))


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all articles as JSON Lines for downstream systems and read them back.

    The round trip is lossless: nulls stay distinct from empty strings, and all characters and 64-bit ids are preserved.
    """
    export_path = scratch_path(spark, "export")
    export_json_lines(read_table(spark, data_dir, "articles"), export_path)
    return read_export(spark, export_path)


def merge_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the resulting documents.

    Only the latest change per document is applied, so feed order and duplicate rows do not matter. ``change_id``
    identifies that change, and is null for documents with no changes.
    """
    store = Store.in_scratch(spark)
    insert_documents(store, read_texts(spark, data_dir, "articles"))
    merge_into_documents(store, read_table(spark, data_dir, "article_changes"))
    return store.documents.read().select("doc_id", "title", "text", "change_id")
