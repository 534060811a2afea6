"""Derived inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.operators import pages
from concordex.operators.postings import build_postings
from concordex.sources.dump_pieces import write_dump
from concordex.sources.inputs import read_table, read_texts
from concordex.sources.scratch import scratch_path


def restore_dump(spark: SparkSession, data_dir: str) -> str:
    """Write the files in ``dump_pieces`` to a scratch directory and return its path."""
    dump_dir = scratch_path(spark, "dump")
    write_dump(read_table(spark, data_dir, "dump_pieces"), dump_dir)
    return dump_dir


def read_cleaned_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, title, text)`` for the articles in ``wiki_pages``, with markup removed."""
    return pages.clean_articles(
        pages.get_article_wikitexts(read_texts(spark, data_dir, "wiki_pages"))
    )


def build_article_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings from the ``articles`` table."""
    return build_postings(read_texts(spark, data_dir, "articles"))
