"""Word n-grams of one text, and their hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    get,
    greatest,
    lit,
    md5,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from concordex.functions.arrays import bind
from concordex.functions.text import (
    ngram_occurrences,
    null_to_empty,
    space_delimited_words,
)


def validate_ngram_size(n: int) -> int:
    """Return ``n`` if it can be the size of an n-gram, and raise ``ValueError`` otherwise."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"an n-gram size is a whole number of at least 1, not {n!r}")
    return n


def ngram_positions(text: Column | str, n: int) -> Column:
    """``(ngram, positions)`` for each distinct n-gram of a text, in order of first occurrence."""
    return ngram_occurrences(space_delimited_words(text), validate_ngram_size(n))


def distinct_ngrams(text: Column | str, n: int) -> Column:
    """Each n-gram of a text once."""
    return ngram_positions(text, n)["ngram"]


def ngrams(words: Column, n: int | Column) -> Column:
    """Every run of ``n`` words, joined by single spaces; the element at index i starts at word i."""
    size = n if isinstance(n, Column) else lit(validate_ngram_size(n))
    return bind(
        words,
        lambda w: transform(
            F.slice(w, size, F.size(w)),
            lambda _, i: array_join(F.slice(w, i + 1, size), " "),
        ),
    )


def ngram_count(n_words: Column, n: int | Column) -> Column:
    """How many n-grams a text of ``n_words`` words has."""
    return greatest(n_words - n + 1, lit(0)).cast("long")


def ngram_hash(ngram: Column | str) -> Column:
    """32 hex digits of MD5. 128 bits keep trillions of n-grams apart, and any other system can compute them."""
    # A hash that could be null would be computed a second time, to test that, ahead of every join on it.
    return md5(null_to_empty(ngram))


def ngram_keys(words: Column, n: int) -> Column:
    """A cheap 64-bit number for the n-gram at each position, wide enough for one or two texts or an estimate."""

    def keys(word_keys: Column) -> Column:
        last_words = F.slice(word_keys, validate_ngram_size(n), F.size(word_keys))
        return transform(
            last_words,
            lambda last, i: xxhash64(*[word_keys[i + k] for k in range(n - 1)], last),
        )

    return bind(transform(words, lambda word: xxhash64(word)), keys)


def count_shared_ngrams(words_a: Column, words_b: Column, n: int) -> Column:
    """The number of distinct n-grams that two word arrays have in common."""
    return F.size(array_intersect(ngram_keys(words_a, n), ngram_keys(words_b, n)))


def covered_spans(starts: Column, n: int) -> Column:
    """The maximal runs ``(first_pos, last_pos)`` of positions inside n-grams that begin at ``starts``, in order."""

    def runs(ordered: Column) -> Column:
        def has_gap(pos: Column, neighbour: Column) -> Column:
            return neighbour.isNull() | (F.abs(pos - neighbour) > n)

        firsts = F.filter(ordered, lambda pos, i: has_gap(pos, get(ordered, i - 1)))
        lasts = F.filter(ordered, lambda pos, i: has_gap(pos, get(ordered, i + 1)))
        return zip_with(
            firsts,
            lasts,
            lambda a, b: struct(a.alias("first_pos"), (b + n - 1).alias("last_pos")),
        )

    return bind(sort_array(starts), runs)


def winnow(values: Column, window: int) -> Column:
    """The indexes that hold the leftmost minimum of some run of ``window`` values.

    This is the fingerprint selection of Schleimer, Wilkerson and Aiken (2003). Equal runs choose the same offset,
    and about 2 / (window + 1) of all indexes are chosen.
    """

    def offset_of_minimum(run: Column) -> Column:
        return array_position(run, array_min(run)).cast("int") - 1

    def choose(bound: Column) -> Column:
        run_ends = F.slice(bound, window, F.size(bound))
        return transform(
            run_ends,
            lambda _, i: i + bind(F.slice(bound, i + 1, window), offset_of_minimum),
        )

    return array_distinct(bind(values, choose))
