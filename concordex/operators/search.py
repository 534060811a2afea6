"""Run a table of queries against a positional index that holds one posting per word and document.

All queries run as one batch: the postings of the query terms are collected into one row per document, and each query
is evaluated within that row. A common word is therefore shuffled once, however many queries contain it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from concordex.functions.arrays import bind, evaluate_once, total
from concordex.functions.text import slice_text, view_index, words
from concordex.operators.groups import top_per_group
from concordex.operators.joins import lookup_join, shuffle_partitions, filter_by_keys
from concordex.operators.vocabulary import RANKING_DECIMALS
from concordex.sources.scratch import materialize, measure

# BM25's term frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75


def _word_positions(word: Column) -> Column:
    """Return the positions of a query term in the candidate document, or null if it does not occur."""
    return get("found_positions", array_position("found_words", word).cast("int") - 1)


def _find_candidates(
    postings: DataFrame, queries: DataFrame, excluded_words: Column | None = None
) -> DataFrame:
    """Return one row per query and document that contains every word of ``phrase`` and no excluded word."""
    excluded_words = (
        array().cast("array<string>") if excluded_words is None else excluded_words
    )
    parsed_queries = queries.select(
        "query_id",
        words("query_text").alias("phrase"),
        excluded_words.alias("unwanted"),
    )
    query_words = measure(
        parsed_queries.select(explode(concat("phrase", "unwanted")).alias("word"))
    )

    doc_postings = (
        filter_by_keys(postings, query_words, "word")
        .groupBy("doc_id")
        .agg(collect_list(struct("word", "positions")).alias("found"))
        .select(
            "doc_id",
            col("found.word").alias("found_words"),
            col("found.positions").alias("found_positions"),
        )
    )
    # Use each query's longest word as the join key, since it tends to be the most selective.
    longest_word = array_max(
        transform("phrase", lambda word: struct(length(word), word.alias("word")))
    )["word"]
    keyed_queries = query_words.bounding(
        parsed_queries.withColumn("word", longest_word)
    )
    candidates = lookup_join(
        doc_postings.withColumn("word", explode("found_words")), keyed_queries, "word"
    )
    has_all_words = size(array_except("phrase", "found_words")) == 0
    return candidates.filter(has_all_words & ~arrays_overlap("unwanted", "found_words"))


def match_all_words(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Find documents with every word of ``query_text`` and none of ``excluded_text``, and count the term hits."""
    n_hits = total(
        transform(array_distinct("phrase"), lambda word: size(_word_positions(word)))
    )
    return _find_candidates(postings, queries, words("excluded_text")).select(
        "query_id", "doc_id", n_hits.alias("n_hits")
    )


def match_phrases(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the start positions of all exact phrase matches of ``query_text``, and the phrase's ``n_words``."""
    implied_starts = transform(
        "phrase", lambda word, i: transform(_word_positions(word), lambda pos: pos - i)
    )
    starts = bind(
        implied_starts,
        lambda arrays: aggregate(
            arrays, arrays[0], lambda acc, x: array_intersect(acc, x)
        ),
    )
    return (
        _find_candidates(postings, queries)
        .select(
            "query_id",
            "doc_id",
            evaluate_once(starts).alias("starts"),
            size("phrase").alias("n_words"),
        )
        .filter(size("starts") > 0)
    )


def match_nearby(
    postings: DataFrame, queries: DataFrame, max_words: int = 20
) -> DataFrame:
    """Find the first shortest window of at most ``max_words`` words that contains all terms of a multi-term query."""
    terms = col("terms")

    def find_windows(hits: Column) -> Column:
        """Return the shortest window starting at each hit. A qualifying window spans at most ``max_words`` hits."""

        def find_window_at(pos: Column, i: Column) -> Column:
            lookahead = F.slice(hits["term"], i + 1, max_words)
            last_term = get(array_distinct(lookahead), size(terms) - 1)
            end = get(
                hits["pos"], i + array_position(lookahead, last_term).cast("int") - 1
            )
            return struct((end - pos + 1).alias("n_words"), pos.alias("first_pos"))

        return transform(hits["pos"], find_window_at)

    hits_per_term = transform(
        terms,
        lambda word, k: transform(
            _word_positions(word), lambda pos: struct(pos.alias("pos"), k.alias("term"))
        ),
    )
    hits = bind(
        sort_array(flatten(hits_per_term)),
        lambda h: struct(h["pos"].alias("pos"), h["term"].alias("term")),
    )
    shortest_window = array_min(
        F.filter(
            bind(hits, find_windows), lambda window: window["n_words"] <= max_words
        )
    )
    multi_term_queries = queries.filter(size(array_distinct(words("query_text"))) > 1)
    return (
        _find_candidates(postings, multi_term_queries)
        .withColumn("terms", array_distinct("phrase"))
        .select("query_id", "doc_id", evaluate_once(shortest_window).alias("shortest"))
        .filter(col("shortest").isNotNull())
        .select("query_id", "doc_id", "shortest.first_pos", "shortest.n_words")
    )


def rank_by_relevance(
    postings: DataFrame, queries: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` documents for each query by BM25 score."""
    terms = measure(
        queries.select(
            "query_id", explode(array_distinct(words("query_text"))).alias("word")
        )
    )
    query_words = terms.bounding(
        terms.rows.select("word", lit(True).alias("searched")).distinct()
    )
    term_frequencies = postings.select("doc_id", "word", size("positions").alias("tf"))
    hit = when(col("searched"), struct("word", "tf"))
    doc_stats = materialize(
        lookup_join(term_frequencies, query_words, "word", "left")
        .groupBy("doc_id")
        .agg(F.sum("tf").alias("length"), collect_list(hit).alias("hit"))
    )
    n_documents, mean_length = doc_stats.agg(count("*"), avg("length")).first()

    doc_freq, tf = col("count"), col("tf")
    idf = log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    weights = (
        doc_stats.select(explode("hit.word").alias("word"))
        .groupBy("word")
        .count()
        .select("word", idf)
    )
    length_norm = 1 - BM25_B + BM25_B * col("length") / (mean_length or 1)
    # Repartition by document first so the far more numerous partial scores can be summed without a shuffle.
    hits = doc_stats.repartition(shuffle_partitions(doc_stats), "doc_id").select(
        "doc_id", "length", inline("hit")
    )
    scores = (
        lookup_join(hits, terms.bounding(terms.rows.join(weights, "word")), "word")
        .groupBy("query_id", "doc_id")
        .agg(
            F.sum(col("idf") * (BM25_K1 + 1) * tf / (tf + BM25_K1 * length_norm)).alias(
                "score"
            )
        )
    )
    top_documents = top_per_group(
        scores,
        ["query_id"],
        [F.round("score", RANKING_DECIMALS).desc(), "doc_id"],
        top_k,
    )
    return top_documents.select("query_id", "doc_id", "place", "score")


def extract_snippets(
    phrase_hits: DataFrame, documents: DataFrame, context_words: int = 5
) -> DataFrame:
    """Return the character span and surrounding text of the first hit in each :func:`match_phrases` result.

    Hits are grouped by document, at most one per query, so character offsets are computed only once per text.
    """
    first_pos = col("starts")[0]
    first_hit = struct(
        "query_id",
        first_pos.alias("first"),
        (first_pos + col("n_words") - 1).alias("last"),
    )
    hits = phrase_hits.groupBy("doc_id").agg(collect_list(first_hit).alias("hits"))

    def build_snippet(hit: Column) -> Column:
        spans = col("spans")
        start_span = spans[greatest(hit["first"] - context_words, lit(0))]
        end_span = spans[least(hit["last"] + context_words, size(spans) - 1)]
        return struct(
            hit["query_id"].alias("query_id"),
            spans[hit["first"]]["start_char"].alias("start_char"),
            spans[hit["last"]]["end_char"].alias("end_char"),
            slice_text(
                col("text"), start_span["start_char"], end_span["end_char"]
            ).alias("snippet"),
        )

    return (
        lookup_join(documents.select("doc_id", "text"), hits, "doc_id")
        .withColumn("spans", evaluate_once(view_index("text")))
        .select("doc_id", inline(transform("hits", build_snippet)))
        .select("query_id", "doc_id", "start_char", "end_char", "snippet")
    )
