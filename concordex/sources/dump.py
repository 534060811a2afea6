"""Read a wiki XML dump, uncompressed or bzip2, as one row per page.

Spark's XML source reads each file in a single task and drops valid pages after a malformed one. This module uses the
text source with ``<page>`` as the record delimiter, so even a single large bzip2 file is split across tasks, and parses
each record independently with ``from_xml``.

A dump is a file or a folder of files. A very large dump file may also be stored as part files, split on page
boundaries, in a folder named ``dump_file=<name>.parts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    from_xml,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)

from concordex.functions.arrays import evaluate_once
from concordex.functions.text import null_to_empty

PAGE_START = "<page>"
PAGE_END = "</page>"
DUMP_END = "</mediawiki>"
PARTS_COLUMN = "dump_file"
PARTS_SUFFIX = ".parts"

# Declare the text as a string: a struct with attributes would drop whitespace-only content.
PAGE_SCHEMA = """
    id STRING, ns STRING, title STRING, redirect STRUCT<_title: STRING>,
    revision STRUCT<id: STRING, timestamp: STRING, contributor: STRUCT<username: STRING, ip: STRING>, text: STRING>,
    unparsed_record STRING"""
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed_record",
    "ignoreSurroundingSpaces": "false",
}
TEXT_OPTIONS = {"lineSep": PAGE_START, "recursiveFileLookup": "true"}
CHUNK_SCHEMA = "value STRING"

DECLARED_BYTES_PATTERN = r"""<text(?:\s++[^\s=>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*?\s++bytes\s*+=\s*+["']([^"']*+)"""
LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
TIME_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def read_dump(spark: SparkSession, *paths: str) -> DataFrame:
    """Read dump files as one row per *chunk*: a record, or the header before a file's first record.

    Split the result with :func:`filter_valid_pages` and :func:`filter_invalid_records`.
    """
    return _parse(
        spark.read.schema(CHUNK_SCHEMA)
        .options(**TEXT_OPTIONS)
        .format("text")
        .load(list(paths))
    )


def stream_dump(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving in a folder, parsed as in :func:`read_dump`. By default, all new files form one batch."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(CHUNK_SCHEMA).options(**rate_limit, **TEXT_OPTIONS)
    return _parse(reader.format("text").load(folder))


def filter_valid_pages(chunks: DataFrame) -> DataFrame:
    """Return complete, well-formed records whose page id and namespace are 64-bit integers."""
    return chunks.filter(col("problem").isNull())


def filter_invalid_records(chunks: DataFrame) -> DataFrame:
    """Return invalid records, with ``problem`` set to malformed, bad_id or bad_ns.

    File headers are excluded. A header never parses as a page, so it is the first invalid chunk in the file's first
    split.
    """
    split_window = Window.partitionBy("path", "split_start").orderBy("chunk_no")
    is_header = (col("split_start") == 0) & (row_number().over(split_window) == 1)
    invalid_chunks = chunks.filter(col("problem").isNotNull())
    return (
        invalid_chunks.withColumn("_is_head", is_header)
        .filter(~col("_is_head"))
        .drop("_is_head")
    )


def _parse(raw_chunks: DataFrame) -> DataFrame:
    chunk = col("value")
    record = concat(lit(PAGE_START), substring_index(chunk, PAGE_END, 1), lit(PAGE_END))
    page = from_xml(when(chunk.contains(PAGE_END), record), PAGE_SCHEMA, XML_OPTIONS)
    parsed = raw_chunks.select(
        chunk,
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        evaluate_once(page).alias("page"),
    )
    page_id = _parse_integer(col("page.id"))
    ns = _parse_integer(col("page.ns"))
    error_code = (
        when(
            col("page").isNull() | col("page.unparsed_record").isNotNull(), "malformed"
        )
        .when(page_id.isNull(), "bad_id")
        .when(ns.isNull(), "bad_ns")
    )
    chunks = parsed.select(
        _extract_file_name(col("path")).alias("file_name"),
        "path",
        "split_start",
        error_code.alias("problem"),
        page_id.alias("page_id"),
        ns.alias("ns"),
        _null_if_empty("page.title").alias("title"),
        _null_if_empty("page.redirect._title").alias("redirect_title"),
        _parse_integer(col("page.revision.id")).alias("revision_id"),
        _parse_timestamp(col("page.revision.timestamp")).alias("saved_at"),
        coalesce(
            *[
                _null_if_empty(f"page.revision.contributor.{name}")
                for name in ("username", "ip")
            ]
        ).alias("contributor"),
        null_to_empty("page.revision.text").alias("wikitext"),
        _parse_integer(
            regexp_extract(chunk, DECLARED_BYTES_PATTERN, 1), "decimal(38,0)"
        ).alias("declared_bytes"),
        btrim(chunk, lit(" \t\r\n")).endswith(DUMP_END).alias("ends_dump"),
        concat(lit(PAGE_START), chunk).alias("raw_xml"),
    )
    return chunks if raw_chunks.isStreaming else with_chunk_numbers(chunks)


def with_chunk_numbers(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_no``, a unique id that increases within each split. Streams are numbered per micro-batch."""
    return chunks.withColumn("chunk_no", monotonically_increasing_id())


def _extract_file_name(uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # A parts folder name is percent-encoded twice: once as a partition value and again in the URI.
    folder = regexp_extract(uri, rf"/{PARTS_COLUMN}=([^/]*)\Q{PARTS_SUFFIX}\E/", 1)
    return when(
        uri.contains(f"/{PARTS_COLUMN}="), percent_decode(percent_decode(folder))
    ).otherwise(percent_decode(substring_index(uri, "/", -1)))


def _null_if_empty(col_name: str) -> Column:
    return when(col(col_name) != "", col(col_name))


def _parse_integer(text: Column, data_type: str = "long") -> Column:
    return when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast(data_type))


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone. A plain cast would also accept a bare year."""
    pattern = rf"^\s*({LOCAL_TIME_PATTERN})({TIME_ZONE_PATTERN}?)\s*$"
    local_time = regexp_extract(text, pattern, 1)
    zone = regexp_extract(text, pattern, 2)
    return concat(local_time, when(zone == "", "Z").otherwise(zone)).try_cast(
        "timestamp"
    )
