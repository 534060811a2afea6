"""Build, query and report on tables of hashed word n-grams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from concordex.functions.arrays import evaluate_once, total
from concordex.functions.ngrams import (
    validate_ngram_size,
    ngram_count,
    ngram_hash,
    ngram_keys,
    ngram_positions,
    ngrams,
    winnow,
)
from concordex.functions.text import ngram_occurrences, word_count, words
from concordex.operators.documents import (
    repartition_by_text_size,
    get_space_delimited_words,
)
from concordex.operators.joins import lookup_join, broadcast_prefilter
from concordex.sources.scratch import materialize_measured
from concordex.sources.store import BucketedTable

STANDARD_SIZES = (5, 7, 10)

# An n-gram found in more documents than this is boilerplate, so a match on it is not evidence of copying.
BOILERPLATE_DOC_THRESHOLD = 20


def _explode_sizes(sizes: Sequence[int]) -> Column:
    return explode(lit([validate_ngram_size(n) for n in sizes])).alias("n")


def create_sizes_df(spark: SparkSession, sizes: Sequence[int]) -> DataFrame:
    """Create one row per n-gram size ``n``, so that reports can include sizes with no data."""
    return spark.range(1, numPartitions=1).select(_explode_sizes(sizes))


def build_hashed_ngrams(
    texts: DataFrame, n: int, *passthrough_cols: str, id_column: str = "doc_id"
) -> DataFrame:
    """Build one row per text and distinct n-gram: ``hash``, start positions ``occurs``, and the text's ``n_hashes``.

    N-grams are grouped within each text's row, without a shuffle. Denormalizing the count onto every row is nearly
    free in Parquet, and saves every overlap metric a potentially skewed join on the document id.
    """
    base_cols = [id_column, *passthrough_cols]
    return (
        texts.select(
            *base_cols,
            evaluate_once(
                ngram_occurrences(
                    get_space_delimited_words(texts), validate_ngram_size(n)
                )
            ).alias("entries"),
        )
        .withColumn("n_hashes", F.size("entries"))
        .select(*base_cols, inline("entries").alias("ngram", "occurs"), "n_hashes")
        .select(*base_cols, ngram_hash("ngram").alias("hash"), "occurs", "n_hashes")
    )


def pack_hashes(table: DataFrame) -> DataFrame:
    """Convert ``hash`` from hex to 16-byte binary, halving its size in shuffles and sorts."""
    # A nullable key would be evaluated a second time before every join on it.
    return table.withColumn("hash", coalesce(unhex("hash"), lit(b"")))


def unpack_hashes(table: DataFrame) -> DataFrame:
    """Convert the binary hashes from :func:`pack_hashes` back to hex strings."""
    return table.withColumn("hash", lower(F.hex("hash")))


def with_size_and_first_position(table: DataFrame, n: int) -> DataFrame:
    """Add the n-gram size and, as a key, each n-gram's first position, for use outside the table's directory."""
    return table.select(
        lit(n).alias("n"),
        "doc_id",
        get("occurs", 0).alias("first_pos"),
        "hash",
        "occurs",
    )


def get_doc_ids(table: DataFrame) -> DataFrame:
    """Return the document ids in an n-gram table. Each document has exactly one row that starts at position 0."""
    return table.filter(get("occurs", 0) == 0).select("doc_id")


def compute_record_sizes(table: DataFrame) -> DataFrame:
    """Count the distinct n-grams and total occurrences per document in an n-gram table."""
    return table.groupBy("doc_id").agg(
        count("*").alias("n_hashes"), F.sum(F.size("occurs")).alias("n_occurrences")
    )


def compare_records(old: DataFrame, new: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the n-grams added, removed, moved or unchanged between two tables for each ``doc_id`` in ``documents``."""
    doc_ids = documents.select("doc_id").distinct()
    old_positions = col("was")
    new_positions = col("now")
    old_ngrams = broadcast_prefilter(old, doc_ids, "doc_id").select(
        "doc_id", "hash", col("occurs").alias("was")
    )
    counts = (
        old_ngrams.join(
            new.select("doc_id", "hash", col("occurs").alias("now")),
            ["doc_id", "hash"],
            "full",
        )
        .groupBy("doc_id")
        .agg(
            count_if(old_positions.isNull()).alias("n_added"),
            count_if(new_positions.isNull()).alias("n_removed"),
            count_if(old_positions != new_positions).alias("n_moved"),
            count_if(old_positions == new_positions).alias("n_kept"),
        )
    )
    return doc_ids.join(counts, "doc_id", "left").fillna(0, counts.columns[1:])


def build_document_records(documents: DataFrame, n: int) -> DataFrame:
    """Build a serving record per document with n-grams: ``hashes`` and their positions, ordered by first occurrence."""

    def hash_entry(entry: Column) -> Column:
        return struct(
            ngram_hash(entry["ngram"]).alias("hash"), entry["positions"].alias("occurs")
        )

    return (
        documents.select(
            "doc_id", evaluate_once(ngram_positions("text", n)).alias("entries")
        )
        .filter(F.size("entries") > 0)
        .select("doc_id", transform("entries", hash_entry).alias("hashes"))
    )


def with_record_sizes(records: DataFrame) -> DataFrame:
    """Add the n-gram count and the total and maximum occurrence counts to :func:`build_document_records` output."""
    occurrence_counts = transform(
        "hashes", lambda entry: F.size(entry["occurs"]).cast("long")
    )
    return records.withColumns(
        {
            "n_hashes": F.size("hashes").cast("long"),
            "n_occurrences": total(occurrence_counts),
            "max_occurrences": array_max(occurrence_counts),
        }
    )


def lookup_texts(tables: Mapping[int, BucketedTable], queries: DataFrame) -> DataFrame:
    """Look up the n-grams of each ``query_text`` in the table with the largest n-gram size that fits the text."""
    n_words = word_count("query_text")
    largest_size = array_max(F.filter(lit(list(tables)), lambda n: n <= n_words))
    sized_queries = queries.withColumn("n", largest_size).filter(col("n").isNotNull())
    probes = sized_queries.select(
        "query_id",
        "n",
        posexplode(ngrams(words("query_text"), col("n"))).alias("query_pos", "ngram"),
    ).select("query_id", "query_pos", "n", ngram_hash("ngram").alias("hash"))
    measured = materialize_measured(probes)
    matches = []
    for n, table in tables.items():
        table_probes = measured.bounding(measured.rows.filter(col("n") == n))
        matches.append(lookup_join(table.holding(table_probes), table_probes, "hash"))
    return reduce(DataFrame.unionByName, matches).select(
        "query_id", "query_pos", "doc_id", "n", "occurs"
    )


def find_boilerplate_ngrams(
    documents: DataFrame, n: int = 5, max_doc_freq: int = BOILERPLATE_DOC_THRESHOLD
) -> DataFrame:
    """Return the n-grams found in more than ``max_doc_freq`` documents."""
    return (
        repartition_by_text_size(documents)
        .select("doc_id", inline(ngram_positions("text", n)))
        .groupBy("ngram")
        .agg(
            count("*").alias("n_docs"),
            F.sum(F.size("positions")).alias("n_occurrences"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(col("n_docs") > max_doc_freq)
    )


def compute_selectivity(
    documents: DataFrame, sizes: Sequence[int] = STANDARD_SIZES
) -> DataFrame:
    """Compute table size and document selectivity statistics for each n-gram size. All counts are exact."""
    n, n_words = col("n"), col("n_words")
    length_histogram = (
        documents.groupBy(word_count("text").alias("n_words"))
        .count()
        .select("*", _explode_sizes(sizes))
    )
    doc_stats = length_histogram.groupBy("n").agg(
        F.sum(when(n_words >= n, col("count"))).alias("n_docs"),
        F.sum(when(n_words < n, col("count"))).alias("n_short_docs"),
        F.sum(ngram_count(n_words, n) * col("count")).alias("n_occurrences"),
    )
    ngram_dfs = [
        documents.select(lit(size).alias("n"), inline(ngram_positions("text", size)))
        for size in sizes
    ]
    # Two 64-bit hashes are as unlikely to collide as the stored hash, and take half the bytes.
    doc_freqs = (
        reduce(DataFrame.union, ngram_dfs)
        .groupBy("n", xxhash64("ngram"), xxhash64("n", "ngram"))
        .count()
    )
    ngram_stats = doc_freqs.groupBy("n").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_distinct"),
        count_if(col("count") > 1).alias("n_shared"),
        F.max("count").alias("max_docs"),
    )
    return (
        create_sizes_df(documents.sparkSession, sizes)
        .join(doc_stats, "n", "left")
        .join(ngram_stats, "n", "left")
        .fillna(0)
    )


def select_fingerprints(
    documents: DataFrame, n: int = 5, passage_words: int = 12
) -> DataFrame:
    """Select n-gram fingerprints by winnowing. Every shared passage of ``passage_words`` words is still detected."""
    if passage_words < validate_ngram_size(n):
        raise ValueError(
            f"a passage of {passage_words} words holds no n-gram of size {n}"
        )

    def get_ngram_at(pos: Column) -> Column:
        return struct(
            pos.alias("pos"),
            array_join(F.slice("words", pos + 1, n), " ").alias("ngram"),
        )

    selected_positions = winnow(ngram_keys(col("words"), n), passage_words - n + 1)
    return (
        documents.select("doc_id", evaluate_once(words("text")).alias("words"))
        .select("doc_id", inline(transform(selected_positions, get_ngram_at)))
        .withColumn("hash", ngram_hash("ngram"))
    )
