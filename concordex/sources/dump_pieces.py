"""Reconstruct dump files from a table of XML pieces: ``(piece_id, file_name, raw_xml)``.

A file is the concatenation of its pieces in ``piece_id`` order, and every ``<page>`` starts a new piece. Each file is
written as a folder of ordered part files, split on page boundaries, so no single task has to write a large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from concordex.operators.groups import with_running_sums
from concordex.operators.joins import lookup_join
from concordex.sources import files
from concordex.sources.dump import PAGE_START, PARTS_COLUMN, PARTS_SUFFIX

PART_SIZE_SETTING = "spark.concordex.dumpPartBytes"
DEFAULT_PART_SIZE = 4 << 20


def write_dump(pieces: DataFrame, path: str) -> None:
    """Write the XML files to a new folder.

    Each task combines its parts of a dump file into one output file, with a newline after each part.
    """
    _write_parts(build_file_parts(pieces), path, PARTS_COLUMN)


def write_dump_batches(
    pieces: DataFrame, path: str, n_batches: int
) -> list[files.FileEntry]:
    """Like :func:`write_dump`, but assign whole files round-robin to up to ``n_batches`` subfolders.

    Return the subfolders.
    """
    numbered_files = with_running_sums(
        pieces.select("file_name").distinct(), [], ["file_name"], {"place": lit(1)}
    )
    batch_ids = numbered_files.select(
        "file_name", (col("place") % n_batches).alias("delivery")
    )
    _write_parts(
        build_file_parts(lookup_join(pieces, batch_ids, "file_name"), "delivery"),
        path,
        "delivery",
        PARTS_COLUMN,
    )
    return files.list_entries(pieces.sparkSession, path)


def build_file_parts(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per part, with the file-level ``extra_cols``, folder name, ``part`` number and ``xml``.

    Each partition holds consecutive parts, and partitions are ordered by part.
    """
    part_size = int(
        pieces.sparkSession.conf.get(PART_SIZE_SETTING, str(DEFAULT_PART_SIZE))
    )
    # Only pieces that start a page add to the running sum, so a page is never split across parts.
    page_bytes = when(
        col("raw_xml").startswith(PAGE_START), octet_length("raw_xml")
    ).otherwise(0)
    sizes = pieces.select("file_name", "piece_id", page_bytes.alias("size"))
    if (
        sizes.groupBy("file_name")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > part_size)
        .isEmpty()
    ):
        numbered = pieces.withColumn("part", lit(0))
    else:
        cumulative_sizes = with_running_sums(
            sizes, ["file_name"], ["piece_id"], {"reach": col("size")}
        )
        part_numbers = cumulative_sizes.select(
            "piece_id", floor(col("reach") / part_size).alias("part")
        )
        numbered = pieces.join(part_numbers, "piece_id").repartitionByRange(
            "file_name", "part"
        )
    sorted_pieces = sort_array(collect_list(struct("piece_id", "raw_xml")))
    parts = numbered.groupBy(*extra_cols, "file_name", "part").agg(
        array_join(sorted_pieces["raw_xml"], "").alias("xml")
    )
    return parts.select(
        *extra_cols,
        concat("file_name", lit(PARTS_SUFFIX)).alias(PARTS_COLUMN),
        "part",
        "xml",
    )


def _write_parts(parts: DataFrame, path: str, *partition_cols: str) -> None:
    parts.sortWithinPartitions(*partition_cols, "part").drop("part").write.partitionBy(
        *partition_cols
    ).text(path)
