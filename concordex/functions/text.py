"""Tokeniser shared by the view index, the inverted index and the n-grams, which keeps their positions consistent.

A *token* is a maximal sequence of Unicode letters and numbers. A *word* is a lowercased token. Null text is
treated as empty. Positions are zero-based token indices, and character offsets are zero-based code point indices.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    collate,
    concat,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    translate,
    zip_with,
)

from concordex.functions import positions

TOKEN_CHARACTERS = r"\p{L}\p{N}"
SENTENCE_TERMINATORS = ".!?\n"
# Opening and closing quote pairs: German, English, guillemets in both directions, and straight quotes.
QUOTATION_MARKS = ("„“", "“”", "»«", "«»", '""')
# An opening quote cannot directly follow a token (as an inch mark does), and a straight one cannot precede whitespace.
# A quotation must close within its paragraph, so an unmatched quote cannot invert the quoting of the remaining text.
QUOTATION = "|".join(
    rf'{opener}(?<![{TOKEN_CHARACTERS}].)(?!(?<=")\s)(?:[^{opener}{closer}\n]++|\n(?![ \t\r]*+\n))*+{closer}'
    for opener, closer in QUOTATION_MARKS
)

VIEW_INDEX_TYPE = "ARRAY<STRUCT<pos: INT, start_char: INT, end_char: INT>>"
OCCURRENCES_TYPE = "ARRAY<STRUCT<ngram: STRING, positions: ARRAY<INT>>>"

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(positions)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def index_key(word: Column | str) -> Column:
    """Return the index key for a word: lowercased, but not trimmed or normalised.

    The root collation makes this independent of the JVM locale. A Turkish locale would lowercase I to a dotless i.
    """
    return lower(collate(word, "UNICODE")).cast("string")


def space_delimited_tokens(text: Column | str) -> Column:
    """Replace every non-token character with a space."""
    return regexp_replace(null_to_empty(text), f"[^ {TOKEN_CHARACTERS}]", " ")


def space_delimited_words(text: Column | str) -> Column:
    """Lowercase the space-delimited tokens. Tokenisation runs first because lowercasing can add a combining mark."""
    return index_key(space_delimited_tokens(text))


def tokens(text: Column | str) -> Column:
    """Return the tokens in a text, preserving case."""
    return regexp_extract_all(null_to_empty(text), lit(f"[{TOKEN_CHARACTERS}]+"), 0)


def words(text: Column | str) -> Column:
    """Return the lowercased tokens in a text, in order."""
    return _split_on_spaces(space_delimited_words(text))


def word_count(text: Column | str) -> Column:
    return size(tokens(text)).cast("long")


def ngram_occurrences(delimited_text: Column, n: int = 1) -> Column:
    """Return ``(ngram, positions)`` for each distinct n-gram in a space-delimited text.

    Expects the output of :func:`space_delimited_words` or :func:`space_delimited_tokens`. N-grams are ordered by
    first occurrence, and their start positions are ascending.
    """

    @arrow_udf(OCCURRENCES_TYPE)
    def group_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            positions.group_ngrams(texts, n)
            for texts in positions.split_batches(batches)
        )

    return group_ngrams(delimited_text)


def view_index(text: Column | str) -> Column:
    """Return ``(pos, start_char, end_char)`` for every token, mapping index positions to character offsets."""
    return _token_offsets(space_delimited_tokens(text))


def sentences(text: Column | str) -> Column:
    """Return ``(start_char, end_char, words)`` per sentence, from its first token up to its terminator or line end."""
    delimited_sentences = translate(
        null_to_empty(text),
        f" {SENTENCE_TERMINATORS}",
        "_" + " " * len(SENTENCE_TERMINATORS),
    )

    def build_sentence(span: Column, sentence_text: Column) -> Column:
        prefix_length = length(
            regexp_extract(sentence_text, f"^[^{TOKEN_CHARACTERS}]*", 0)
        )
        return struct(
            (span["start_char"] + prefix_length).alias("start_char"),
            span["end_char"].alias("end_char"),
            words(sentence_text).alias("words"),
        )

    candidates = zip_with(
        _token_offsets(delimited_sentences),
        _split_on_spaces(delimited_sentences),
        build_sentence,
    )
    return F.filter(candidates, lambda sentence: size(sentence["words"]) > 0)


def quoted_flags(text: Column | str) -> Column:
    """Return a boolean for each word indicating whether it is inside a quotation."""

    def flag_tokens(segment: Column, is_quoted: bool) -> Column:
        return array_repeat(lit(is_quoted), size(tokens(segment)))

    unquoted = split(null_to_empty(text), QUOTATION)
    quoted = regexp_extract_all(null_to_empty(text), lit(QUOTATION), 0)
    return flatten(
        zip_with(
            unquoted,
            quoted,
            lambda plain, quote: concat(
                flag_tokens(plain, False), flag_tokens(quote, True)
            ),
        )
    )


def slice_text(text: Column, start_char: Column, end_char: Column) -> Column:
    """Return the substring from ``start_char`` (inclusive) to ``end_char`` (exclusive)."""
    return substring(text, start_char + 1, end_char - start_char)


def _split_on_spaces(delimited_text: Column) -> Column:
    return array_remove(split(delimited_text, " "), "")


def _token_offsets(delimited_text: Column) -> Column:
    @arrow_udf(VIEW_INDEX_TYPE)
    def locate_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(positions.locate_tokens, positions.split_batches(batches))

    return locate_tokens(delimited_text)
