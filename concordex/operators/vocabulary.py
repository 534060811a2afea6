"""Word statistics for a corpus. ``postings`` inputs must have one row per word and document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lead,
    lit,
    log,
    row_number,
    size,
)

from concordex.functions.text import (
    index_key,
    ngram_occurrences,
    space_delimited_tokens,
)
from concordex.operators.groups import top_per_group, with_running_sums
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import (
    MeasuredDataFrame,
    materialize,
    materialize_measured,
)

# Scores are rounded to this many decimals for ranking, so floating-point summation order cannot break a tie.
RANKING_DECIMALS = 9


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Return spellings that share an index key after lowercasing, flagging the most frequent as ``is_usual``."""
    spelling_counts = (
        documents.select(
            inline(ngram_occurrences(space_delimited_tokens("text"))).alias(
                "spelling", "positions"
            )
        )
        .groupBy("spelling")
        .agg(
            F.sum(size("positions")).alias("n_occurrences"), count("*").alias("n_docs")
        )
        .select(index_key("spelling").alias("word"), "*")
    )
    word_window = Window.partitionBy("word").orderBy(desc("n_occurrences"), "spelling")
    return (
        spelling_counts.withColumns(
            {
                "is_usual": row_number().over(word_window) == 1,
                "next": lead("spelling").over(word_window),
            }
        )
        .filter(~col("is_usual") | col("next").isNotNull())
        .drop("next")
    )


def rank_words(postings: DataFrame) -> DataFrame:
    """Rank all words by frequency and add their cumulative share of all occurrences."""
    counts = materialize(
        postings.groupBy("word").agg(
            F.sum(size("positions")).alias("n_occurrences"), count("*").alias("n_docs")
        )
    )
    total_occurrences = counts.agg(F.sum("n_occurrences")).scalar()
    sums = {"place": lit(1), "so_far": col("n_occurrences")}
    ranked = with_running_sums(counts, [], [desc("n_occurrences"), "word"], sums)
    return ranked.select(
        *counts.columns,
        "place",
        (col("so_far") / total_occurrences).alias("running_share"),
    )


def compute_document_frequencies(postings: DataFrame) -> tuple[MeasuredDataFrame, int]:
    """Return a materialized ``(word, n_docs)`` table and the number of documents with at least one word.

    Each such document has exactly one posting that begins at position 0, so they are counted in the same pass.
    """
    is_first_word = get("positions", 0) == 0
    counts = materialize_measured(
        postings.groupBy("word").agg(
            count("*").alias("n_docs"), count_if(is_first_word).alias("n_opened")
        )
    )
    n_documents = counts.rows.agg(F.sum("n_opened")).first()[0] or 0
    return counts.bounding(counts.rows.drop("n_opened")), n_documents


def extract_keywords(postings: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` words for each document by TF-IDF weight. ``postings`` is read once."""
    first_position = F.slice("positions", 1, 1).alias("positions")
    term_frequencies = materialize(
        postings.select("doc_id", "word", size("positions").alias("tf"), first_position)
    )
    doc_frequencies, n_documents = compute_document_frequencies(term_frequencies)
    tf_idf = col("tf") * log(n_documents / col("n_docs"))
    weighted = lookup_join(term_frequencies, doc_frequencies, "word").select(
        "doc_id", "word", tf_idf.alias("weight")
    )
    top_words = top_per_group(
        weighted,
        ["doc_id"],
        [F.round("weight", RANKING_DECIMALS).desc(), "word"],
        top_k,
    )
    return top_words.select("doc_id", "word", "place", "weight")
