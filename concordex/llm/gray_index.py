"""A hierarchical index that links 64-bit fingerprints within a small Hamming distance (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node stores the bits common to a range of
consecutive fingerprints, so a search can prune the subtree once those bits exceed the distance limit. The upper levels
of the tree are DataFrames. Each of their leaves is a segment: a subtree that is searched within a single task.

Fingerprints within distance d match on at least one of d + 1 bit bands. Each band has its own tree, built over
fingerprints rotated to start with that band, and any mismatch in the band prunes the search. A segment is therefore
compared only with segments that share a band value, and no edges are missed. With 16-bit bands, those are just the
adjacent segments up to about a billion distinct fingerprints; beyond that their number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
)

from concordex.operators.groups import with_running_sums
from concordex.operators.joins import shuffle_partitions
from concordex.sources.scratch import MeasuredDataFrame, materialize

SEGMENT_SIZE = 1 << 14
UPPER_FAN_OUT = 16
LOWER_FAN_OUT = 4
MAX_VISITS_PER_BATCH = 1 << 16


class TreeLevel(NamedTuple):
    """The nodes of one tree level: masks of the bits each node fixes beyond its parent's, and those bits' values."""

    masks: np.ndarray
    patterns: np.ndarray


def find_spanning_edges(
    fingerprints: MeasuredDataFrame, max_distance: int, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprints (fingerprint)`` within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs. Each task emits a spanning forest
    of the pairs it finds, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    band_bits = 64 // (max_distance + 1)
    segments = materialize(
        _build_segments(
            fingerprints.rows,
            [k * band_bits for k in range(max_distance + 1)],
            segment_size,
        )
    )
    pairs = _candidate_segment_pairs(
        segments, -(-fingerprints.n_rows // segment_size), max_distance, band_bits
    )
    for side in "ab":
        members = segments.select(
            "rotation", col("node").alias(side), col("members").alias(f"members_{side}")
        )
        pairs = pairs.join(members.hint("merge"), ["rotation", side])
    search = partial(_search_pairs, max_distance=max_distance, band_bits=band_bits)
    return pairs.repartition(
        shuffle_partitions(pairs), "rotation", "a", "b"
    ).mapInArrow(search, "a long, b long")


def _build_segments(
    fingerprints: DataFrame, rotations: list[int], segment_size: int
) -> DataFrame:
    """Split the rotated fingerprints into segments in Gray code order.

    Returns ``(rotation, node, in_all, in_any, members)``, where ``in_all`` and ``in_any`` are the bitwise AND and OR
    of the members.
    """
    rotated = expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    )
    entries = fingerprints.withColumn("rotation", explode(lit(rotations))).select(
        "rotation", rotated.alias("code")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("code" if shift == 1 else "gray_rank")
        entries = entries.withColumn(
            "gray_rank", prefix_xor.bitwiseXOR(shiftrightunsigned(prefix_xor, shift))
        )
    ranked = with_running_sums(entries, ["rotation"], ["gray_rank"], {"place": lit(1)})
    return ranked.groupBy(
        "rotation", floor((col("place") - 1) / segment_size).alias("node")
    ).agg(
        bit_and("code").alias("in_all"),
        bit_or("code").alias("in_any"),
        sort_array(collect_list(struct("gray_rank", "code")))["code"].alias("members"),
    )


def _candidate_segment_pairs(
    segments: DataFrame, n_segments: int, max_distance: int, band_bits: int
) -> DataFrame:
    """Return segment pairs ``(rotation, a, b)``, with ``a <= b``, whose common bits do not rule out a match."""
    levels = [segments.drop("members")]
    while UPPER_FAN_OUT ** len(levels) < n_segments:
        parents = levels[-1].groupBy(
            "rotation", floor(col("node") / UPPER_FAN_OUT).alias("node")
        )
        levels.append(
            parents.agg(
                bit_and("in_all").alias("in_all"), bit_or("in_any").alias("in_any")
            )
        )

    def explode_children(side: str) -> Column:
        return explode(
            sequence(col(side) * UPPER_FAN_OUT, (col(side) + 1) * UPPER_FAN_OUT - 1)
        )

    diff_bits = expr("(in_all_a & ~in_any_b) | (in_all_b & ~in_any_a)")
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        shiftrightunsigned(diff_bits, 64 - band_bits) == 0
    )
    pairs = segments.filter(col("node") == 0).select(
        "rotation", col("node").alias("a"), col("node").alias("b")
    )
    for nodes in reversed(levels):
        for side in "ab":
            side_nodes = nodes.toDF(
                "rotation", side, f"in_all_{side}", f"in_any_{side}"
            )
            pairs = pairs.withColumn(side, explode_children(side)).join(
                side_nodes, ["rotation", side]
            )
        pairs = pairs.filter((col("a") <= col("b")) & is_candidate).select(
            "rotation", "a", "b"
        )
    return pairs


def build_tree(codes: np.ndarray) -> list[TreeLevel]:
    """Build a tree over codes sorted in Gray code order and return its levels from root to leaves."""
    levels, and_bits, or_bits = [], codes, codes
    while len(and_bits) > 1:
        group_starts = np.arange(0, len(and_bits), LOWER_FAN_OUT)
        shared_mask = ~(and_bits ^ or_bits)
        patterns = and_bits
        and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
        levels.append(
            TreeLevel(
                shared_mask
                & np.repeat(and_bits ^ or_bits, LOWER_FAN_OUT)[: len(shared_mask)],
                patterns,
            )
        )
    return [TreeLevel(~(and_bits ^ or_bits), and_bits), *reversed(levels)]


def search_tree(
    tree: list[TreeLevel], queries: np.ndarray, max_distance: int, band_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, code) indices that match on the leading band and are within ``max_distance``."""
    stack = [
        (
            0,
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
            np.zeros(len(queries), np.uint8),
        )
    ]
    while stack:
        depth, query_idx, node_idx, distance = stack.pop()
        diff_bits = (queries[query_idx] ^ tree[depth].patterns[node_idx]) & tree[
            depth
        ].masks[node_idx]
        distance = distance + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distance <= max_distance) & (diff_bits >> (64 - band_bits) == 0)
        )
        if depth + 1 == len(tree):
            yield query_idx[candidates], node_idx[candidates]
            continue
        for start in range(0, len(candidates), MAX_VISITS_PER_BATCH):
            expanded = np.repeat(
                candidates[start : start + MAX_VISITS_PER_BATCH], LOWER_FAN_OUT
            )
            child_idx = (
                node_idx[expanded] * LOWER_FAN_OUT
                + np.arange(len(expanded)) % LOWER_FAN_OUT
            )
            exists = child_idx < len(tree[depth + 1].masks)
            stack.append(
                (
                    depth + 1,
                    query_idx[expanded[exists]],
                    child_idx[exists],
                    distance[expanded[exists]],
                )
            )


def _search_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int, band_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *sides in zip(
            batch["rotation"].to_pylist(), batch["members_a"], batch["members_b"]
        ):
            queries, members = (
                side.values.to_numpy().view(np.uint64) for side in sides
            )
            codes, node_ids = np.unique(
                np.concatenate([queries, members]), return_inverse=True
            )
            roots = np.arange(len(codes))
            for query_idx, member_idx in search_tree(
                build_tree(members), queries, max_distance, band_bits
            ):
                roots = _union_sets(
                    roots, node_ids[query_idx], node_ids[len(queries) + member_idx]
                )
            fingerprints = (codes >> rotation | codes << (64 - rotation) % 64).view(
                np.int64
            )
            has_parent = roots != np.arange(len(codes))
            yield pa.record_batch(
                {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair with vectorized union-find and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
