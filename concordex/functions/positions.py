"""Compute n-gram positions and token offsets on Arrow batches within a task.

Spark can only group array elements by exploding and shuffling them, or with interpreted lambdas that take two to
three times as long as these vectorised operations. Input texts must already be tokenised by Spark: they are
space-delimited and non-null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing about this much text at a time keeps the hash tables in the CPU cache and bounds memory usage.
BYTES_PER_SLICE = 1 << 17


def split_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slices of about ``BYTES_PER_SLICE`` bytes, keeping each text intact."""
    for texts in batches:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_PER_SLICE
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        ):
            yield texts[start:end].cast(pa.string())


def group_ngrams(texts: pa.Array, n: int) -> pa.Array:
    """Return each text's distinct n-grams and their start positions, in order of first occurrence."""
    split_texts = pc.split_pattern(texts, " ")
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = split_texts.flatten().filter(is_word)
    word_text_ids = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
    word_offsets = _group_offsets(word_text_ids, len(texts))

    starts = np.flatnonzero(
        np.arange(len(words)) + n <= word_offsets[word_text_ids + 1]
    )
    ngram_text_ids = word_text_ids[starts]
    n_ngrams = max(len(words) - n + 1, 0)
    ngrams = (
        pc.binary_join_element_wise(*[words[k : k + n_ngrams] for k in range(n)], " ")
        if n > 1
        else words
    )

    entry_ids = _factorize(
        pa.array(_factorize(ngrams)[starts] * len(texts) + ngram_text_ids)
    )
    sort_order = np.argsort(entry_ids, kind="stable")
    entry_offsets = _group_offsets(entry_ids)
    first_indices = sort_order[entry_offsets[:-1]]
    positions = (starts - word_offsets[ngram_text_ids])[sort_order].astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [
            ngrams.take(starts[first_indices]),
            pa.ListArray.from_arrays(entry_offsets, positions),
        ],
        ["ngram", "positions"],
    )
    return pa.ListArray.from_arrays(
        _group_offsets(ngram_text_ids[first_indices], len(texts)), entries
    )


def locate_tokens(texts: pa.Array) -> pa.Array:
    """Return the position, start offset and exclusive end offset of each text's tokens. Offsets are in code points."""
    joined_text = " ".join(texts.to_pylist())
    in_token = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32) != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_token, prepend=False, append=False)).reshape(-1, 2).T
    )

    text_starts = np.r_[0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1)]
    token_offsets = np.searchsorted(starts, text_starts).astype(np.int32)
    token_text_ids = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
    fields = {
        "pos": np.arange(len(starts)) - token_offsets[token_text_ids],
        "start_char": starts - text_starts[token_text_ids],
        "end_char": ends - text_starts[token_text_ids],
    }
    spans = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(token_offsets, spans)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _group_offsets(group_ids: np.ndarray, n_groups: int = 0) -> np.ndarray:
    """Return each group's start offset when items are sorted by group, followed by the last group's end offset."""
    return np.r_[0, np.cumsum(np.bincount(group_ids, minlength=n_groups))].astype(
        np.int32
    )
