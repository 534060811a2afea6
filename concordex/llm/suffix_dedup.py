"""Suffix-array deduplication: remove all occurrences of long substrings that appear more than once in the corpus.

Suffixes with a common prefix are adjacent in a suffix array, so comparing adjacent prefixes finds all repeats. The
array is built in independent partitions. The first ``length`` bytes of a suffix form its window, and the window's
anchor (minimizer) is the minimum hash over its substrings of half that length. Identical windows have the same anchor,
so suffixes with different anchors never need to be compared. Consecutive suffixes usually share an anchor and are
shuffled together as one text fragment (the ``piece`` column).

1. Fragments whose anchor occurs only once in the corpus cannot have a match and are filtered out before the shuffle.
2. Identical fragments are deduplicated and sorted once, with a flag recording that they have copies.
3. Fragments from many anchors are sorted together within a task using the difference-cover algorithm.
4. An anchor in a passage shared by many texts is a hot key, with a distinct fragment for each surrounding context.
   These fragments are split again using anchors nearly as long as the window, which leaves few bytes in which they
   can differ. Groups still too large for one task are sorted across the cluster with the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substr,
    when,
)
from xxhash import xxh3_128_digest

from concordex.llm.batches import (
    make_row_udf,
    positions_within_groups,
    group_start_indices,
    splitmix64,
    iter_text_chunks,
)
from concordex.llm.count_min import estimate_num_slices, find_candidate_texts
from concordex.llm.difference_cover import MAX_SYMBOLS, suffix_array, suffix_ranks
from concordex.llm.records import Batches, bitmap_positions
from concordex.llm.steps import (
    checkpointed,
    join_results,
    with_document_key,
    unpack_rows,
)
from concordex.operators.joins import lookup_join, shuffle_partitions
from concordex.sources.inputs import repartition_if_small
from concordex.sources.scratch import materialize, materialize_measured

# Keep each sort small enough to fit in the CPU cache.
BYTES_PER_SORT = 1 << 16
RESPLIT_THRESHOLD_BYTES = 1 << 17
LONG_ANCHOR_MARGIN_BYTES = 3
MAX_TASK_BYTES = 1 << 21
COMPARISON_BATCH_BYTES = 1 << 22

FRAGMENT_SCHEMA = "anchor long, digest binary, piece binary, n_bytes int, id long, text_hash long, offset int"
REPEAT_SCHEMA = "digest binary, start int, end int"
BYTE_HASHES = splitmix64(np.arange(256))


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_task_bytes: int = MAX_TASK_BYTES
) -> DataFrame:
    """Remove from ``docs (doc_id, text, ...)`` every byte covered by a repeated substring of ``length`` bytes.

    Texts are compared as UTF-8 bytes. Occurrences may be in any row, including the same one, and may overlap, but
    never cross a document boundary. All occurrences are removed, so duplicate rows lose their entire text unless it is
    shorter than ``length``. ``max_task_bytes`` limits how much one task sorts and does not affect the result.

    Returns every row with ``n_bytes`` (the original size), ``removed`` (maximal byte spans, end exclusive), ``kept``
    (the exact remaining bytes) and ``text`` (those bytes decoded, dropping characters split by a span boundary),
    overwriting columns with these names. Null text stays null and counts as zero bytes. Ids may be null or
    duplicated. Empty input returns an empty DataFrame.
    """
    if length < 1 or max_task_bytes > MAX_SYMBOLS - BYTES_PER_SORT:
        raise ValueError(
            "length must be positive, and max_task_bytes within what a task can sort"
        )
    remove_spans_udf = make_row_udf(
        _cut, "removed array<struct<start: int, end: int>>, kept binary, text string"
    )
    original_bytes = col("row.text").cast("binary")
    spans = _find_repeated_spans(docs, length, (length + 1) // 2, max_task_bytes)
    docs_with_spans = join_results(
        with_document_key(docs), spans, ["id", "text_hash"], "left"
    )
    return unpack_rows(
        docs_with_spans.select(
            "row",
            remove_spans_udf(
                when(col("spans").isNotNull(), original_bytes), "spans"
            ).alias("cut"),
        ),
        text=coalesce("cut.text", "row.text"),
        n_bytes=coalesce(octet_length("row.text"), lit(0)).cast("long"),
        removed=col("cut.removed"),
        kept=coalesce("cut.kept", original_bytes, lit(b"")),
    )


@checkpointed
def _find_repeated_spans(
    docs: DataFrame, length: int, anchor_bytes: int, max_task_bytes: int
) -> DataFrame:
    """Return ``(id, text_hash, spans)``, with possibly overlapping byte spans covering each document's repeats."""
    candidate_texts = find_candidate_texts(
        docs,
        lambda text: split_into_fragments(text, length, anchor_bytes)[0],
        estimate_num_slices(docs),
    )
    pieces = materialize(
        candidate_texts.mapInArrow(
            partial(_candidate_fragments, length=length, anchor_bytes=anchor_bytes),
            FRAGMENT_SCHEMA,
        )
    )
    span = struct(
        *[(col("offset") + col(bound)).alias(bound) for bound in ("start", "end")]
    )
    fragment_spans = join_results(
        pieces,
        _find_fragment_repeats(pieces, length, anchor_bytes, max_task_bytes),
        "digest",
    )
    return fragment_spans.groupBy("id", "text_hash").agg(
        collect_set(span).alias("spans")
    )


def split_into_fragments(
    text: bytes, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors, starts and ends of fragments that together contain each window of ``text`` exactly once.

    A fragment has at most ``length`` windows, so its repeated windows always form one contiguous span. Windows can
    also repeat within a fragment, so anchors that occur more than once in the text are appended to the anchors again.
    """
    n_windows = len(text) - length + 1
    if n_windows < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = BYTE_HASHES.take(np.frombuffer(text, np.uint8))
    for multiplier, shift in zip(BYTE_HASHES, _doubling_shifts(anchor_bytes)):
        hashes = hashes[:-shift] * (multiplier | 1) + hashes[shift:]
    min_hashes = hashes
    for shift in _doubling_shifts(length - anchor_bytes + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
    run_boundaries = np.append(group_start_indices(min_hashes), n_windows)
    n_fragments = -((run_boundaries[:-1] - run_boundaries[1:]) // length)
    starts = np.repeat(
        run_boundaries[:-1], n_fragments
    ) + length * positions_within_groups(n_fragments)
    anchors = min_hashes[starts]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    repeated_anchors = anchors[
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    ]
    return (
        splitmix64(np.append(anchors, repeated_anchors)),
        starts,
        np.append(starts[1:], n_windows) + length - 1,
    )


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts for a rolling aggregate over ``width`` elements, built by combining an array with itself."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _candidate_fragments(batches: Batches, length: int, anchor_bytes: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        anchors, offsets, pieces = [], [], []
        for text, marks in zip(chunk["text"].to_pylist(), chunk["marks"].to_pylist()):
            doc_anchors, starts, ends = split_into_fragments(text, length, anchor_bytes)
            candidate_indices = bitmap_positions(marks, len(starts))
            anchors.append(doc_anchors[candidate_indices])
            offsets.append(starts[candidate_indices])
            pieces += [
                text[start:end]
                for start, end in zip(
                    starts[candidate_indices].tolist(), ends[candidate_indices].tolist()
                )
            ]
        doc_indices = np.repeat(
            np.arange(len(chunk)), [len(doc_offsets) for doc_offsets in offsets]
        )
        yield pa.record_batch(
            {
                "anchor": np.concatenate(anchors).view(np.int64),
                "digest": pa.array(map(xxh3_128_digest, pieces), pa.binary()),
                "piece": pa.array(pieces, pa.binary()),
                "n_bytes": pa.array(map(len, pieces), pa.int32()),
                "id": chunk["id"].take(doc_indices),
                "text_hash": chunk["text_hash"].take(doc_indices),
                "offset": np.concatenate(offsets, dtype=np.int32),
            }
        )


@checkpointed
def _find_fragment_repeats(
    pieces: DataFrame, length: int, anchor_bytes: int, max_task_bytes: int
) -> DataFrame:
    """Return ``(digest, start, end)``, the span covered by repeated windows in each distinct fragment that has any."""
    can_resplit = anchor_bytes < length - LONG_ANCHOR_MARGIN_BYTES
    hot_anchors = materialize_measured(
        pieces.select("anchor", "digest", "n_bytes")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum(col("n_bytes") + 1).alias("n_symbols"))
        .filter(
            col("n_symbols")
            > (
                min(RESPLIT_THRESHOLD_BYTES, max_task_bytes)
                if can_resplit
                else max_task_bytes
            )
        )
    )
    local_repeats = (
        _deduplicate_fragments(lookup_join(pieces, hot_anchors, "anchor", "left_anti"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_sort_within_task, length=length), REPEAT_SCHEMA)
    )
    if not hot_anchors.n_rows:
        return local_repeats
    hot_fragments = _deduplicate_fragments(
        lookup_join(pieces, hot_anchors, "anchor", "left_semi")
    )
    hot_fragments = materialize(
        hot_fragments.withColumn("string", monotonically_increasing_id())
    )
    if can_resplit:
        return local_repeats.union(
            _repeats_by_long_anchors(hot_fragments, length, max_task_bytes)
        )
    return local_repeats.union(_sort_across_tasks(hot_fragments, length))


def _deduplicate_fragments(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("anchor", "digest", "piece").agg(
        (count("*") > 1).alias("has_copies")
    )


def _repeats_by_long_anchors(
    crowd: DataFrame, length: int, max_task_bytes: int
) -> DataFrame:
    """Find repeats with longer anchors, treating the fragments as a corpus in which those with copies appear twice."""
    texts = (
        crowd.union(crowd.filter("has_copies"))
        .select("string", "piece")
        .toDF("doc_id", "text")
    )
    spans = _find_repeated_spans(
        repartition_if_small(texts),
        length,
        length - LONG_ANCHOR_MARGIN_BYTES,
        max_task_bytes,
    )
    fragment_spans = join_results(
        crowd, spans.withColumnRenamed("id", "string"), "string"
    )
    return fragment_spans.select(
        "digest",
        array_min("spans.start").alias("start"),
        array_max("spans.end").alias("end"),
    )


def _sort_within_task(batches: Batches, length: int) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, buffered_bytes = [], 0
    for _, anchor_group in groupby(rows, itemgetter(0)):
        for _, digest, piece, has_copies in anchor_group:
            buffer.append((digest, piece, has_copies))
            buffered_bytes += len(piece) + 1
        if buffered_bytes >= BYTES_PER_SORT:
            yield _find_repeats_in_batch(*zip(*buffer), length)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_repeats_in_batch(*zip(*buffer), length)


def _find_repeats_in_batch(
    digests: tuple, pieces: tuple, has_copies: tuple, length: int
) -> pa.RecordBatch:
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    ends = np.cumsum(sizes)
    symbols = data.astype(np.int32) + 2
    symbols[ends - 1] = 1

    is_window_start = np.arange(len(data)) + length < np.repeat(ends, sizes)
    suffixes = suffix_array(symbols)
    suffixes = suffixes[is_window_start[suffixes]]
    is_repeated = is_window_start & np.repeat(has_copies, sizes)
    windows = sliding_window_view(data, length)
    batch_size = max(COMPARISON_BATCH_BYTES // length, 1)
    for batch_start in range(0, len(suffixes), batch_size):
        adjacent = suffixes[batch_start : batch_start + batch_size + 1]
        prefixes = windows[adjacent]
        is_match = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[adjacent[1:][is_match]] = is_repeated[adjacent[:-1][is_match]] = (
            True
        )

    repeat_positions = np.flatnonzero(is_repeated)
    lower, upper = np.searchsorted(repeat_positions, [ends - sizes, ends])
    matched_indices = np.flatnonzero(upper > lower)
    fragment_starts = (ends - sizes)[matched_indices]
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()).take(matched_indices),
            "start": (
                repeat_positions[lower[matched_indices]] - fragment_starts
            ).astype(np.int32),
            "end": (
                repeat_positions[upper[matched_indices] - 1] - fragment_starts + length
            ).astype(np.int32),
        }
    )


def _sort_across_tasks(crowd: DataFrame, length: int) -> DataFrame:
    pos, size = col("pos"), F.length("piece")
    strings = crowd.repartition(shuffle_partitions(crowd), "string")
    suffixes = strings.withColumn("pos", explode(sequence(lit(0), size)))
    byte = conv(F.hex(substr("piece", pos + 1, lit(1))), 16, 10).cast("long")
    symbol = when(pos < size, byte + 1).otherwise(col("string") + 257)
    ranks = suffix_ranks(suffixes.select("string", "pos", symbol.alias("symbol")))

    prefix = substr("piece", pos + 1, lit(length)).alias("prefix")
    windows = suffixes.filter(pos + length <= size).select(
        "string", "pos", "digest", "has_copies", prefix
    )
    # Emit each suffix under rank - 1 and rank so adjacent suffixes share a gap key. If their prefixes match, both repeat.
    gaps = windows.join(ranks, ["string", "pos"]).withColumn(
        "gap", explode(array(col("rank") - 1, "rank"))
    )
    repeated_windows = (
        gaps.groupBy("gap", "prefix")
        .agg(
            collect_list(struct("digest", "pos")).alias("sides"),
            bool_or("has_copies").alias("has_copies"),
        )
        .filter((F.size("sides") > 1) | col("has_copies"))
        .select(inline("sides"))
    )
    return repeated_windows.groupBy("digest").agg(
        F.min(pos).alias("start"), F.max(pos + length).alias("end")
    )


def _cut(
    text: bytes | None, spans: list[dict] | None
) -> tuple[list, bytes | None, str | None]:
    """Return the merged spans and the remaining content as bytes and as text (both None if nothing is removed)."""
    if spans is None:
        return [], None, None
    merged_spans: list[dict] = []
    for span in sorted(spans, key=itemgetter("start")):
        if merged_spans and span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(span)
    boundaries = [
        0,
        *(span[bound] for span in merged_spans for bound in ("start", "end")),
        len(text),
    ]
    remaining_parts = [
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return (
        merged_spans,
        b"".join(remaining_parts),
        "".join(part.decode(errors="ignore") for part in remaining_parts),
    )
