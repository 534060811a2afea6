"""Transformations and reports for a dump already parsed into one nested row per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    position,
    replace,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from concordex.functions.arrays import bind
from concordex.functions.text import null_to_empty
from concordex.functions.wikitext import strip_markup, extract_link_targets
from concordex.operators.joins import lookup_join

ARTICLE_NAMESPACE = 0
WIKITEXT = "revision.text._value"

# Substrings that indicate leftover markup in cleaned text.
RESIDUE_MARKERS = ("{{", "}}", "[[", "]]", "{|", "|}", "<!--", "&nbsp;")


def is_article() -> Column:
    """Return whether a page is in the main namespace. Redirects in that namespace count as articles."""
    return col("ns") == ARTICLE_NAMESPACE


def get_article_wikitexts(pages: DataFrame) -> DataFrame:
    """Return ``(doc_id, title, wikitext)`` for every article, including redirects and empty articles."""
    return pages.filter(is_article()).select(
        col("id").alias("doc_id"), "title", null_to_empty(WIKITEXT).alias("wikitext")
    )


def clean_articles(articles: DataFrame) -> DataFrame:
    """Replace the ``wikitext`` column with a plain ``text`` column stripped of markup."""
    return articles.withColumn("text", strip_markup("wikitext")).drop("wikitext")


def profile_namespaces(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Compute page statistics for each declared or used namespace."""
    n_chars = length(null_to_empty(WIKITEXT))
    counts = {
        "n_pages": F.count("*"),
        "n_redirects": F.count("redirect"),
        "n_empty": count_if(n_chars == 0),
        "n_chars": F.sum(n_chars),
    }
    namespace_stats = pages.groupBy("ns").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max("revision.saved_at").alias("last_saved_at"),
    )
    return (
        namespaces.select("ns", lit(True).alias("is_declared"), "ns_name")
        .join(namespace_stats, "ns", "full")
        .fillna({"is_declared": False, **dict.fromkeys(counts, 0)})
    )


def find_markup_residue(articles: DataFrame) -> DataFrame:
    """Return the occurrence count and first offset of each markup marker left in each cleaned article."""

    def summarize_marker(text: Column, marker: Column) -> Column:
        n_bytes = octet_length(text) - octet_length(replace(text, marker))
        return struct(
            marker.alias("marker"),
            (n_bytes / octet_length(marker)).cast("long").alias("n_hits"),
            (position(marker, text) - 1).alias("first_char"),
        )

    def summarize_all_markers(text: Column) -> Column:
        found_markers = F.filter(
            lit(list(RESIDUE_MARKERS)), lambda marker: text.contains(marker)
        )
        return transform(found_markers, lambda marker: summarize_marker(text, marker))

    return articles.select("doc_id", inline(bind(col("text"), summarize_all_markers)))


def compare_with_store(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify a dump's cleaned articles as new, edited, renamed or same, and stored ones missing from it as absent.

    ``status`` treats a null title or text as empty, while ``is_identical`` distinguishes the two.
    """

    def summarize_articles(df: DataFrame, output_col: str) -> DataFrame:
        # Compare digests to avoid shuffling the full text.
        text = null_to_empty("text")
        summary = struct(
            null_to_empty("title").alias("title"),
            unhex(sha2(text, 256)).alias("digest"),
            length(text).cast("long").alias("chars"),
            isnull("title").alias("lacks_title"),
            isnull("text").alias("lacks_text"),
        )
        return df.select("doc_id", summary.alias(output_col))

    old, new = col("old"), col("new")
    status = (
        when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(old["digest"] != new["digest"], "edited")
        .when(old["title"] != new["title"], "renamed")
        .otherwise("same")
    )
    joined = summarize_articles(stored, "old").join(
        summarize_articles(articles, "new"), "doc_id", "full"
    )
    return joined.select(
        "doc_id",
        status.alias("status"),
        old["chars"].alias("old_chars"),
        new["chars"].alias("new_chars"),
        old.eqNullSafe(new).alias("is_identical"),
    )


def count_links(pages: DataFrame) -> DataFrame:
    """Count links per article and target title, resolving each title to its lowest article id, if any."""
    articles = get_article_wikitexts(pages)
    links = articles.select(
        "doc_id", explode(extract_link_targets("wikitext")).alias("target_title")
    )
    link_counts = links.groupBy("doc_id", "target_title").agg(
        F.count("*").alias("n_links")
    )
    titles = articles.groupBy(col("title").alias("target_title")).agg(
        F.min("doc_id").alias("target_id")
    )
    return lookup_join(link_counts, titles, "target_title", "left").select(
        *link_counts.columns, "target_id"
    )
