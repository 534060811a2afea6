"""Process the records in a dump's XML files: deduplicate page versions and validate the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    from_xml,
    lit,
    max_by,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    when,
)

from concordex.operators.groups import first_per_group
from concordex.operators.joins import lookup_join
from concordex.operators.pages import is_article
from concordex.sources.dump import (
    PAGE_END,
    PAGE_START,
    XML_OPTIONS,
    filter_invalid_records,
    filter_valid_pages,
)
from concordex.sources.scratch import materialize

REJECT_REASONS = ("malformed", "bad_id", "bad_ns")

# The columns that uniquely identify a record in a dump.
RECORD_KEY_COLUMNS = ["file_name", "path", "chunk_no"]


def version_order() -> list[Column]:
    """Return the sort order for page versions: highest revision id first, then wikitext and title for determinism."""
    return [desc_nulls_last(name) for name in ("revision_id", "wikitext", "title")]


def prune_for_load(chunks: DataFrame) -> DataFrame:
    """Null out values a load does not need: the wikitext of all but valid articles, and the XML of valid records."""
    is_valid = col("problem").isNull()
    return chunks.withColumns(
        {
            "wikitext": when(is_valid & is_article(), col("wikitext")),
            "raw_xml": when(~is_valid, col("raw_xml")),
        }
    )


def filter_article_records(chunks: DataFrame) -> DataFrame:
    """Return the valid records in the article namespace, with ``page_id`` renamed to ``doc_id``."""
    return (
        filter_valid_pages(chunks)
        .filter(is_article())
        .withColumnRenamed("page_id", "doc_id")
    )


def mark_best_versions(articles: DataFrame) -> DataFrame:
    """Add ``is_best``, which is true for the top-ranked record per ``doc_id``. The lowest record key breaks ties.

    Nearly all ids are unique, which can be checked from the id column alone. Only duplicates are ranked, so most
    of the wikitext is not shuffled. ``articles`` is read several times and should be materialized.
    """
    duplicate_ids = (
        articles.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    duplicates = lookup_join(articles, duplicate_ids, "doc_id", "left_semi")
    best_versions = first_per_group(
        duplicates, ["doc_id"], [*version_order(), *RECORD_KEY_COLUMNS]
    )
    joined = lookup_join(
        articles,
        best_versions.select("doc_id", struct(*RECORD_KEY_COLUMNS).alias("winner")),
        "doc_id",
        "left",
    )
    is_best = coalesce(col("winner") == struct(*RECORD_KEY_COLUMNS), lit(True))
    return joined.select(*articles.columns, is_best.alias("is_best"))


def get_quarantine_records(chunks: DataFrame) -> DataFrame:
    """Return the file name, rejection reason and raw XML of each invalid record."""
    return filter_invalid_records(chunks).select(
        "file_name", col("problem").alias("reason"), "raw_xml"
    )


def explain_rejects(
    quarantine: DataFrame, duplicates: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Return ``(file_name, reason, title, is_loaded)`` for a load's quarantined records and dropped duplicates."""
    title_element = regexp_extract("raw_xml", "<title>[^<]*</title>", 0)
    parsed = from_xml(
        concat(lit(PAGE_START), title_element, lit(PAGE_END)),
        "title STRING",
        XML_OPTIONS,
    )
    rejects = quarantine.select(
        "file_name", "reason", nullif(parsed["title"], lit("")).alias("title")
    ).union(duplicates.select("file_name", lit("repeated"), "title"))
    loaded_titles = loaded.select("title", lit(True).alias("is_loaded")).distinct()
    joined = lookup_join(rejects, loaded_titles, "title", "left")
    return joined.select(
        *rejects.columns, col("is_loaded").isNotNull().alias("is_loaded")
    )


def sum_counts_by_file(*counts: DataFrame) -> DataFrame:
    """Union the DataFrames and sum their count columns by ``file_name``. Missing counts default to 0."""
    unioned = counts[0]
    for other in counts[1:]:
        unioned = unioned.unionByName(other, allowMissingColumns=True)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in unioned.columns
        if name != "file_name"
    ]
    return unioned.groupBy("file_name").agg(*sums)


def validate_files(chunks: DataFrame) -> DataFrame:
    """Report each file's record counts by status, duplicate ids, size mismatches, and whether it is complete."""
    wrong_size = (col("declared_bytes") != octet_length("wikitext")).alias("wrong_size")
    position_columns = ["path", "split_start", "chunk_no"]
    chunks = materialize(
        chunks.select(
            "file_name",
            *position_columns,
            "problem",
            "page_id",
            wrong_size,
            "ends_dump",
        )
    )
    valid_pages = filter_valid_pages(chunks)

    reject_flags = [
        (col("problem") == reason).cast("int").alias(f"n_{reason}")
        for reason in REJECT_REASONS
    ]
    # Counting the ids that occur once avoids a join back to the records, which a heavily duplicated id would skew.
    id_counts = valid_pages.groupBy("page_id").agg(
        F.min("file_name").alias("file_name"), count("*").alias("n_single")
    )
    last_ends_dump = (
        max_by("ends_dump", struct(*position_columns)).cast("int").alias("n_ends")
    )
    report = sum_counts_by_file(
        filter_invalid_records(chunks).select("file_name", *reject_flags),
        valid_pages.select(
            "file_name",
            lit(1).alias("n_valid"),
            col("wrong_size").cast("int").alias("n_wrong_size"),
        ),
        id_counts.filter(col("n_single") == 1).drop("page_id"),
        chunks.groupBy("file_name").agg(last_ends_dump),
    )
    count_columns = [*[f"n_{reason}" for reason in REJECT_REASONS], "n_valid"]
    return report.select(
        "file_name",
        sum(map(col, count_columns)).alias("n_records"),
        *count_columns,
        (col("n_valid") - col("n_single")).alias("n_repeated"),
        "n_wrong_size",
        (col("n_ends") == 1).alias("is_complete"),
    )
