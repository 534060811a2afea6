"""Substring deduplication: keep the first occurrence of each word window (n-gram) and remove later occurrences.

A count-min sketch over all windows filters out most of them as unique. Only the remaining candidates are grouped, by
a 128-bit digest of their words. The sketch never underestimates, so no duplicates are missed.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from xxhash import xxh3_128_digest

from concordex.llm.batches import make_row_udf, group_start_indices, iter_text_chunks
from concordex.llm.count_min import estimate_num_slices, find_candidate_texts
from concordex.llm.records import (
    BLOCK_SCHEMA,
    Batches,
    partition_by_hash,
    map_texts_to_blocks,
    aggregate_bitmaps,
    bitmap_positions,
    hash_document_keys,
    apply_per_shard,
    received,
)
from concordex.llm.steps import (
    checkpointed,
    join_results,
    with_document_key,
    unpack_rows,
)

DOCUMENT_KEY_COLUMNS = ["id", "text_hash"]
WINDOW_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("is_later", "?"),
        ("id", "i8"),
        ("text_hash", "i8"),
        ("place", "i4"),
    ]
)
DUPLICATE_WINDOW_DTYPE = np.dtype([("id", "i8"), ("text_hash", "i8"), ("place", "i4")])
WORD_WITH_SPACING = re.compile(rb"\S+\s*")


def remove_repeated_windows(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove from ``docs (doc_id, text, ...)`` every word covered by a window that duplicates an earlier one.

    Words are split on ASCII whitespace and compared without normalization. A window is earlier if it is in a document
    with a smaller id, or at a lower position in the same document. Duplicates are detected on the original input, not
    on the text left after removal.

    Returns every row with the deduplicated ``text``, the original word count ``n_words`` and ``n_removed``,
    overwriting columns with these names. Retained words keep their trailing whitespace. Text that is null, empty or
    shorter than a window is unchanged. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and different texts that share an id are ordered by hash. Empty input returns an empty
    DataFrame.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    remove_windows_udf = make_row_udf(
        partial(_remove_marked_windows, window_words=window_words),
        "kept binary, n_words long, n_removed long",
    )
    docs_with_bitmaps = join_results(
        with_document_key(docs),
        _find_duplicate_windows(docs, window_words),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return unpack_rows(
        docs_with_bitmaps.select(
            "row",
            remove_windows_udf(col("row.text").cast("binary"), "marks").alias("cut"),
        ),
        text=coalesce(col("cut.kept").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
    )


@checkpointed
def _find_duplicate_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """Return ``(id, text_hash, marks)``, where ``marks`` is a bitmap of the windows that duplicate an earlier one."""
    n_shards = estimate_num_slices(docs)
    candidate_texts = find_candidate_texts(
        docs, lambda text: _window_digests(text.split(), window_words)[:, 0], n_shards
    )

    def map_partition(batches: Batches) -> Batches:
        """Shard windows by digest, routing duplicates within a chunk by document key to avoid hot-key skew."""
        for chunk in iter_text_chunks(batches):
            windows = _candidate_windows(chunk, window_words)
            windows["is_later"] = is_later = _is_later_occurrence(windows)
            windows["high"][is_later] = windows["low"][is_later] = 0
            yield partition_by_hash(
                windows,
                np.where(
                    is_later,
                    hash_document_keys(windows, DOCUMENT_KEY_COLUMNS),
                    windows["high"],
                ),
                n_shards,
            )

    def reduce_shard(batches: Batches) -> Batches:
        first_occurrences = np.empty(0, WINDOW_DTYPE)
        for windows in received(batches, WINDOW_DTYPE):
            candidates = np.concatenate(
                [first_occurrences, windows[~windows["is_later"]]]
            )
            is_later = _is_later_occurrence(candidates)
            first_occurrences = candidates[~is_later]
            duplicates = np.concatenate(
                [candidates[is_later], windows[windows["is_later"]]]
            )
            yield partition_by_hash(
                duplicates[list(DUPLICATE_WINDOW_DTYPE.names)].astype(
                    DUPLICATE_WINDOW_DTYPE
                ),
                hash_document_keys(duplicates, DOCUMENT_KEY_COLUMNS),
                n_shards,
            )

    duplicate_blocks = apply_per_shard(
        map_texts_to_blocks(candidate_texts, map_partition),
        n_shards,
        reduce_shard,
        BLOCK_SCHEMA,
    )
    return aggregate_bitmaps(duplicate_blocks, n_shards, DUPLICATE_WINDOW_DTYPE)


def _window_digests(
    words: list[bytes], window_words: int, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the digests, as pairs of 64-bit halves, of the windows starting at ``positions`` (default: all)."""
    if positions is None:
        positions = np.arange(len(words) - window_words + 1)
    joined = b" ".join(words)
    offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    spans = map(
        slice,
        offsets[positions].tolist(),
        (offsets[positions + window_words] - 1).tolist(),
    )
    return np.frombuffer(
        b"".join(map(xxh3_128_digest, map(joined.__getitem__, spans))), np.uint64
    ).reshape(-1, 2)


def _candidate_windows(chunk: pa.RecordBatch, window_words: int) -> np.ndarray:
    positions, digests = [], []
    for text, marks in zip(chunk["text"].to_pylist(), chunk["marks"].to_pylist()):
        words = text.split()
        positions.append(bitmap_positions(marks, max(len(words) - window_words + 1, 0)))
        digests.append(_window_digests(words, window_words, positions[-1]))
    window_counts = [len(doc_positions) for doc_positions in positions]
    windows = np.zeros(sum(window_counts), WINDOW_DTYPE)
    windows["high"], windows["low"] = np.concatenate(digests).T
    windows["place"] = np.concatenate(positions)
    for field in DOCUMENT_KEY_COLUMNS:
        windows[field] = np.repeat(chunk[field].to_numpy(), window_counts)
    return windows


def _is_later_occurrence(windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the windows that start strictly after another window with the same digest."""
    order = np.argsort(windows["high"])
    starts = group_start_indices(windows["high"][order], windows["low"][order])
    if len(starts) > len(group_start_indices(windows["high"][order])):
        order = np.lexsort([windows["low"], windows["high"]])
        starts = group_start_indices(windows["high"][order], windows["low"][order])
    group_sizes = np.diff(starts, append=len(order))
    is_later_sorted = np.zeros(len(order), bool)
    for field in [*DOCUMENT_KEY_COLUMNS, "place"]:
        values = windows[field][order]
        group_mins = np.minimum.reduceat(
            np.where(is_later_sorted, np.iinfo(values.dtype).max, values), starts
        )
        is_later_sorted |= values > np.repeat(group_mins, group_sizes)
    is_later = np.empty_like(is_later_sorted)
    is_later[order] = is_later_sorted
    return is_later


def _remove_marked_windows(
    text: bytes | None, marks: bytes | None, window_words: int
) -> tuple[bytes | None, int, int]:
    """Return the text with marked windows removed (None if there are none) and the original and removed word counts."""
    if marks is None:
        return None, len((text or b"").split()), 0
    words = WORD_WITH_SPACING.findall(text)
    starts = bitmap_positions(marks, len(words))
    window_ends = np.zeros(len(words), np.int64)
    window_ends[starts] = starts + window_words
    keep_mask = np.maximum.accumulate(window_ends) <= np.arange(len(words))
    return (
        b"".join(compress(words, keep_mask.tolist())),
        len(words),
        len(words) - int(keep_mask.sum()),
    )
