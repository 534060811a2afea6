"""Run the saved queries in ``search_queries`` against the positional index of the articles.

Queries are tokenised the same way as articles, so case, quotes and punctuation are ignored. A query with no terms
returns no results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.operators import search
from concordex.operators.postings import build_postings_for_lookup
from concordex.queries.inputs import build_article_postings
from concordex.sources.inputs import read_table, read_texts


def _load_postings_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return build_postings_for_lookup(
        read_texts(spark, data_dir, "articles")
    ), read_table(spark, data_dir, "search_queries")


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that contain all of a query's required terms and none of its excluded terms.

    ``n_hits`` counts the occurrences of the required terms in the article.
    """
    return search.match_all_words(*_load_postings_and_queries(spark, data_dir))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exact phrase matches for each query.

    One row per query and article; ``starts`` lists the start positions, including overlapping matches.
    """
    return search.match_phrases(*_load_postings_and_queries(spark, data_dir)).drop(
        "n_words"
    )


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that contain all query terms within a 20-word window, in any order.

    ``first_pos`` and ``n_words`` describe the shortest matching window, with ties broken by earliest position. A query
    needs at least two distinct terms.
    """
    return search.match_nearby(*_load_postings_and_queries(spark, data_dir))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles for each query by BM25 ``score``.

    Articles matching any query term are candidates. ``place`` is the 1-based rank, with ties broken by lowest id.
    """
    return search.rank_by_relevance(
        build_article_postings(spark, data_dir),
        read_table(spark, data_dir, "search_queries"),
    )


def hit_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first phrase match per query and article, mapped back to the text for highlighting.

    ``start_char`` and ``end_char`` are the match offsets. ``snippet`` is the original text of the match with five
    words of context on each side.
    """
    hits = search.match_phrases(*_load_postings_and_queries(spark, data_dir))
    return search.extract_snippets(hits, read_texts(spark, data_dir, "articles"))
