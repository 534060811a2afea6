"""Queries on the articles, markup, links and redirects of the dump stored in ``wiki_pages``.

*Articles* are the pages in namespace 0, including redirects, and an article's ``doc_id`` is its page id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordex.operators import graphs, pages, templates
from concordex.queries.inputs import read_cleaned_articles
from concordex.sources.inputs import read_table, read_texts


def article_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, title and raw wikitext of every article. Null text becomes an empty string."""
    return pages.get_article_wikitexts(read_table(spark, data_dir, "wiki_pages"))


def namespace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each namespace to show what the article filter keeps and drops.

    Returns one row per declared or used namespace, with its page, redirect, empty page and character counts and the
    time of its latest edit.
    """
    return pages.profile_namespaces(
        read_table(spark, data_dir, "wiki_pages"),
        read_table(spark, data_dir, "wiki_namespaces"),
    )


def wikitext_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each article's wikitext to plain display text.

    Comments, footnotes, templates, tables, file and category links and tags are removed. Other links and headings
    are replaced by their labels. Whitespace, entities and unclosed markup are preserved.
    """
    return read_cleaned_articles(spark, data_dir).select("doc_id", "text")


def markup_residue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markup that remains after cleaning and would pollute the index.

    Returns one row per article and leftover ``marker``, such as unmatched double brackets, with the number of matches
    and the offset of the first.
    """
    return pages.find_markup_residue(read_cleaned_articles(spark, data_dir))


def dump_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dump with ``articles`` to show what loading it would change.

    Returns one row per id on either side, with both text lengths. ``status`` is ``new``, ``absent`` (from the dump),
    ``edited``, ``renamed`` (only the title differs) or ``same``.
    """
    diff = pages.compare_with_store(
        read_cleaned_articles(spark, data_dir), read_table(spark, data_dir, "articles")
    )
    return diff.drop("is_identical")


def article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links that cleaning removes and match them to their target pages.

    Returns one row per article and target title, with the link count. ``target_id`` is null if no article has that
    title. Links in comments, to files and to categories are excluded; redirects are not followed.
    """
    return pages.count_links(read_texts(spark, data_dir, "wiki_pages"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target article, so that search hits can link to it.

    Chains of any length are followed. ``outcome`` is ``resolved`` (with ``final_id`` and ``n_hops``), ``broken`` (the
    chain ends at a missing page) or ``loop``.
    """
    return graphs.follow_redirects(read_table(spark, data_dir, "wiki_pages"))


def article_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank, as a prior for ranking search hits and sources.

    ``n_in`` and ``n_out`` count the other articles that link to it and that it links to. The scores average 1, and
    each is within one percent of its exact value.
    """
    return graphs.page_rank(
        article_projection(spark, data_dir), article_links(spark, data_dir)
    )


def expand_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the template calls in each article, so that the words they produce are indexed too.

    Templates come from the dump's own template pages and may call other templates. ``n_expanded`` counts expanded
    calls, and ``n_unresolved`` counts unresolved calls, which produce no text. If expansion exceeds its limits, the
    page's text is returned with all templates removed, and ``problem`` gives the reason.
    """
    expanded_articles = templates.expand_articles(
        read_texts(spark, data_dir, "wiki_pages")
    )
    return pages.clean_articles(expanded_articles).select(
        "doc_id", "title", "text", "n_expanded", "n_unresolved", "problem"
    )
