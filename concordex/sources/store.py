"""Storage for documents, the inverted index, n-grams and job reports under a single root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod

from concordex.functions.ngrams import validate_ngram_size
from concordex.functions.text import VIEW_INDEX_TYPE, index_key
from concordex.operators.joins import fits_in_filter, filter_by_keys
from concordex.sources import files
from concordex.sources.scratch import MeasuredDataFrame, scratch_path
from concordex.sources.table import COMPRESSION_OPTIONS, Table

DOCUMENTS_SCHEMA = f"""
    doc_id BIGINT, title STRING, text STRING, viewindex {VIEW_INDEX_TYPE}, revision_id BIGINT, change_id BIGINT"""
POSTINGS_SCHEMA = """
    word STRING, doc_id BIGINT, positions ARRAY<INT>,
    first_sent_at TIMESTAMP, first_update_id BIGINT, change_id BIGINT"""
NGRAMS_SCHEMA = "doc_id BIGINT, hash STRING, occurs ARRAY<INT>, n_hashes INT"

MAX_BUCKETS = 1024
MAX_BUCKETS_PER_TASK = 16


class BucketedTable(Table):
    """A table hash-partitioned into buckets by ``key``, with each file sorted by key and document id.

    A lookup reads one bucket per key and segment, and uses Parquet statistics for data skipping. Each segment records
    its bucket count in its partition paths, so the count can scale with the cluster. On write, adaptive query execution
    splits a skewed bucket across as many tasks as needed.

    ``gathering=False`` skips that shuffle: each task writes a sorted file to each of a few buckets. ``sorting=False``
    also skips the sort and writes each segment as a single bucket, which every lookup must scan.
    """

    folder_columns = "segment INT, buckets INT, bucket INT"
    unsorted_subfolder = "/buckets=1/bucket=0"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        optional: Sequence[str] = (),
        sorting: bool = True,
        gathering: bool = True,
    ):
        super().__init__(spark, path, schema, optional)
        self.key = key
        self._sorting = sorting
        self._gathering = gathering

    def holding(self, keys: MeasuredDataFrame) -> DataFrame:
        """Return rows whose key is in ``keys``, using bucket pruning for small key sets and a join for larger ones."""
        if not fits_in_filter(keys):
            return filter_by_keys(self.read(), keys, self.key)
        hash_by_key = dict(
            keys.rows.select(self.key, F.hash(self.key)).dropna().collect()
        )
        buckets_sql = (
            ", ".join(f"pmod({key_hash}, buckets)" for key_hash in hash_by_key.values())
            or "null"
        )
        return self.read(
            expr(f"bucket IN ({buckets_sql})") & col(self.key).isin(set(hash_by_key))
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        options = {**COMPRESSION_OPTIONS, "parquet.enable.dictionary#hash": "false"}
        if not self._sorting:
            df.write.options(**options).parquet(folder + self.unsorted_subfolder)
            return
        max_buckets = MAX_BUCKETS if self._gathering else MAX_BUCKETS_PER_TASK
        n_buckets = min(self.spark.sparkContext.defaultParallelism, max_buckets)
        if self._gathering:
            # Bucket ids match Spark's shuffle partition ids for the key, so each task writes to one folder.
            df = df.hint("rebalance", n_buckets, self.key)
        bucketed_df = df.withColumns(
            {
                "buckets": lit(n_buckets),
                "bucket": pmod(F.hash(self.key), lit(n_buckets)),
            }
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            "buckets", "bucket", self.key, "doc_id"
        )
        sorted_df.write.options(**options).partitionBy("buckets", "bucket").parquet(
            folder
        )


class IndexTable(BucketedTable):
    """Inverted index postings, bucketed by word."""

    def lookup(self, *words: str) -> DataFrame:
        """Return the postings for a small set of words, matched case-insensitively."""
        words_df = self.spark.range(1, numPartitions=1).select(
            explode(lit(list(words)).cast("array<string>"))
        )
        return self.holding(
            MeasuredDataFrame(
                words_df.select(index_key("col").alias("word")), len(words), 0
            )
        )


class Store:
    """The tables under one root path. A job's provenance columns are null in rows written by other jobs."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("the store needs a location")
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(spark, scratch_path(spark, "store"))

    @property
    def documents(self) -> Table:
        """One row per article: its title, its plain text and the character span of every token."""
        return Table(
            self.spark,
            f"{self.path}/documents",
            DOCUMENTS_SCHEMA,
            optional=("revision_id", "change_id"),
        )

    @property
    def index(self) -> IndexTable:
        """The inverted index, one row per posting."""
        provenance_cols = ("first_sent_at", "first_update_id", "change_id")
        return IndexTable(
            self.spark,
            f"{self.path}/index",
            POSTINGS_SCHEMA,
            "word",
            optional=provenance_cols,
        )

    def ngrams(
        self, n: int, by_hash: bool = False, gathering: bool = True
    ) -> BucketedTable:
        """Return the table of n-grams of size ``n``, with one row per document and distinct n-gram.

        N-gram tables are the largest, so they are written unsorted unless ``by_hash`` is set to speed up lookups.
        """
        path = f"{self.path}/ngrams_{validate_ngram_size(n)}"
        return BucketedTable(
            self.spark,
            path,
            NGRAMS_SCHEMA,
            "hash",
            sorting=by_hash,
            gathering=gathering,
        )

    def ngram_sizes(self) -> list[int]:
        """Return the sizes for which the store has an n-gram table."""
        name_parts = [
            entry.name.partition("_")
            for entry in files.list_entries(self.spark, self.path)
        ]
        sizes = sorted(
            int(size)
            for prefix, _, size in name_parts
            if prefix == "ngrams" and size.isdecimal()
        )
        return [n for n in sizes if self.ngrams(n).exists()]

    def table(self, name: str, schema: str) -> Table:
        """Return any other table in the store by name, such as a report."""
        return Table(self.spark, f"{self.path}/{name}", schema)
