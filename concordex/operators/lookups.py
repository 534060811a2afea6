"""Single-word, batch and fuzzy lookups in the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    left,
    length,
    levenshtein,
    lit,
    right,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from concordex.functions.text import index_key
from concordex.operators.joins import lookup_join, broadcast_prefilter, filter_by_keys
from concordex.operators.postings import (
    POSTING_COLUMNS,
    filter_accepted_requests,
    flatten_index,
)
from concordex.sources.scratch import measure


def lookup_word(entries: DataFrame, documents: DataFrame, word: str) -> DataFrame:
    """Return a word's postings in a nested index, with document titles. The filter is pushed down to Parquet."""
    postings = flatten_index(
        entries.filter(col("word") == index_key(lit(word)))
    ).select(*POSTING_COLUMNS)
    titles = broadcast_prefilter(
        documents.select("doc_id", "title"), postings, "doc_id"
    )
    return (
        postings.distinct()
        .join(titles, "doc_id", "left")
        .select(*POSTING_COLUMNS, "title")
    )


def get_list_keys(word_lists: DataFrame) -> DataFrame:
    """Return the distinct ``(list_id, word)`` pairs, with words normalized to index keys."""
    return word_lists.select("list_id", index_key("word").alias("word")).distinct()


def lookup_lists(entries: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Return the postings in a nested index for every word of every list."""
    keys = measure(word_lists).bounding(get_list_keys(word_lists))
    matched_entries = lookup_join(
        filter_by_keys(entries.select("word", "doc_list"), keys, "word"), keys, "word"
    )
    return flatten_index(matched_entries).select("list_id", *POSTING_COLUMNS).distinct()


def count_found_keys(
    entries: DataFrame, requests: DataFrame, word_lists: DataFrame
) -> DataFrame:
    """Count each list's keys that have an entry after the requests are applied, and collect the missing ones."""
    keys = get_list_keys(word_lists)
    indexed_words = entries.select("word").unionByName(
        filter_accepted_requests(requests).select("word")
    )
    found_words = (
        filter_by_keys(indexed_words, measure(word_lists).bounding(keys), "word")
        .distinct()
        .withColumn("found", lit(True))
    )
    missing_word = when(col("found").isNull(), col("word"))
    return (
        keys.join(found_words, "word", "left")
        .groupBy("list_id")
        .agg(
            count("word").alias("n_keys"),
            count("found").alias("n_found"),
            sort_array(collect_list(missing_word)).alias("missing_words"),
        )
    )


def get_highlight_spans(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the character span of each position in ``postings``, read from its document's stored ``viewindex``.

    Hits are aggregated by document first, so each view index is joined once instead of once per word.
    """
    hits = transform("positions", lambda pos: struct("word", pos.alias("pos")))
    hits_by_doc = postings.groupBy("doc_id").agg(
        flatten(collect_list(hits)).alias("hits")
    )
    hits_with_spans = transform(
        "hits", lambda hit: hit.withField("span", get("viewindex", hit["pos"]))
    )
    return (
        lookup_join(documents.select("doc_id", "viewindex"), hits_by_doc, "doc_id")
        .select("doc_id", inline(hits_with_spans))
        .select("word", "doc_id", "pos", "span.start_char", "span.end_char")
    )


def lookup_within_one_edit(postings: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Return the index keys within Levenshtein distance 1 of a listed word.

    A single edit leaves the first or second half of a term intact. Terms and index keys are therefore joined on a
    blocking key of the term's length and one half, and only those candidate pairs are compared.
    """

    def build_blocking_keys(text: Column, term_length: Column) -> Column:
        prefix_length = floor(term_length / 2).cast("int")
        return array(
            xxhash64(lit("front"), term_length, left(text, prefix_length)),
            xxhash64(
                lit("back"), term_length, right(text, term_length - prefix_length)
            ),
        )

    term, word = col("term"), col("word")
    terms = (
        word_lists.select(index_key("word").alias("term")).filter(term != "").distinct()
    )
    term_keys = terms.select(
        "term", explode(build_blocking_keys(term, length(term))).alias("half")
    )
    vocabulary = postings.groupBy("word").agg(count("*").alias("n_docs"))
    word_keys = vocabulary.withColumn(
        "half",
        explode(
            concat(
                *[
                    build_blocking_keys(word, length(word) + delta)
                    for delta in (-1, 0, 1)
                ]
            )
        ),
    )
    return (
        lookup_join(word_keys, term_keys, "half")
        .select("term", "word", levenshtein(term, word, 1).alias("distance"), "n_docs")
        .filter(col("distance") >= 0)
        .distinct()
    )
