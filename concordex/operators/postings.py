"""The positional inverted index.

Operators use a flat layout, one *posting* ``(word, doc_id, positions)`` per row, because a common word's posting list
grows with the corpus. The nested layout ``(word, doc_list)`` is read as input and written in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from concordex.functions.text import index_key, ngram_occurrences, words
from concordex.operators.documents import get_space_delimited_words
from concordex.operators.groups import first_per_group, with_running_sums
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import materialize_measured, measure

POSTING_COLUMNS = ["word", "doc_id", "positions"]
# The request that first added a posting to the index; null for postings built from document text.
FIRST_REQUEST_COLUMNS = ["first_sent_at", "first_update_id"]


def build_postings(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one posting per word and document, with ascending positions and the document's ``extra_columns``.

    Words are grouped within each document's row, which avoids a shuffle.
    """
    entries = inline(ngram_occurrences(get_space_delimited_words(documents))).alias(
        "word", "positions"
    )
    return documents.select("doc_id", *extra_columns, entries).select(
        *POSTING_COLUMNS, *extra_columns
    )


def build_postings_for_lookup(documents: DataFrame) -> DataFrame:
    """Build postings for looking up a few words, so that Spark can push the word filter below the aggregation."""
    tokens = documents.select(
        "doc_id", posexplode(words("text")).alias("pos", "word")
    ).repartition("doc_id")
    return tokens.groupBy("word", "doc_id").agg(
        sort_array(collect_list("pos")).alias("positions")
    )


def extract_distinct_words(texts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per text and distinct word. Cheaper than building postings when positions are not needed."""
    return texts.select(id_column, explode(array_distinct(words("text"))).alias("word"))


def flatten_index(entries: DataFrame) -> DataFrame:
    """Flatten a nested index into postings, dropping those with a null word, id or positions. Keeps duplicates."""
    postings = (
        entries.filter(col("word").isNotNull())
        .select("*", inline("doc_list"))
        .drop("doc_list")
    )
    return postings.filter(col("doc_id").isNotNull() & col("positions").isNotNull())


def get_stored_postings(entries: DataFrame) -> DataFrame:
    """Return the distinct postings of a nested index."""
    return flatten_index(entries).select(*POSTING_COLUMNS).distinct()


def is_accepted() -> Column:
    """Return whether an upsert request is valid. The word and positions may be empty, but not null."""
    return col("word").isNotNull() & col("positions").isNotNull()


def filter_accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the valid upsert requests, with their words normalised to index keys."""
    return requests.filter(is_accepted()).withColumn("word", index_key("word"))


def get_requested_postings(requests: DataFrame) -> DataFrame:
    """Return the distinct postings in the accepted requests, each with the timestamp and id of its first request."""
    first_request = F.min(
        struct(
            col("sent_at").alias("first_sent_at"),
            col("update_id").alias("first_update_id"),
        )
    )
    return (
        filter_accepted_requests(requests)
        .groupBy(*POSTING_COLUMNS)
        .agg(first_request.alias("first"))
        .select(*POSTING_COLUMNS, "first.*")
    )


def filter_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid upsert requests with their rejection reason."""
    reason = when(col("word").isNull(), "no_word").otherwise("no_positions")
    return requests.filter(~is_accepted()).withColumn("reason", reason)


def group_into_blocks(
    postings: DataFrame, block_size: int, leading_sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Nest distinct postings as ``(word, block_no, doc_list)``, sorted by ``doc_id`` and then ``positions``.

    ``leading_sort_columns`` take precedence in the sort order, nulls first. All but the last block of a word are
    full. Only words that need multiple blocks have their postings numbered, using a distributed running count.
    ``postings`` is read more than once.
    """
    if block_size < 1:
        raise ValueError(f"a block holds at least one pair, not {block_size}")
    sort_columns = [*leading_sort_columns, "doc_id", "positions"]
    postings = postings.select("word", *sort_columns)
    multi_block_words = materialize_measured(
        postings.groupBy("word").count().filter(col("count") > block_size).drop("count")
    )
    numbered = postings.withColumn("ordinal", lit(1))
    if multi_block_words.n_rows:
        single_block_postings = lookup_join(
            numbered, multi_block_words, "word", "left_anti"
        )
        multi_block_postings = lookup_join(
            postings, multi_block_words, "word", "left_semi"
        )
        multi_block_numbered = with_running_sums(
            multi_block_postings, ["word"], sort_columns, {"ordinal": lit(1)}
        )
        numbered = single_block_postings.unionByName(multi_block_numbered)
    block_no = floor((col("ordinal") - 1) / block_size).cast("int").alias("block_no")
    pairs = sort_array(collect_list(struct(*sort_columns)))
    doc_list = (
        transform(pairs, lambda pair: pair.dropFields(*leading_sort_columns))
        if leading_sort_columns
        else pairs
    )
    return numbered.groupBy("word", block_no).agg(doc_list.alias("doc_list"))


def get_latest_postings(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the posting from the latest segment of a nested index for each word and document that still exists."""
    latest = first_per_group(
        flatten_index(entries),
        ["doc_id", "word"],
        [desc("segment_id"), desc("positions")],
    )
    existing_ids = measure(documents.select("doc_id"))
    return lookup_join(
        latest.select(*POSTING_COLUMNS), existing_ids, "doc_id", "left_semi"
    ).select(*POSTING_COLUMNS)
