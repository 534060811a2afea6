"""Test SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from concordex.llm import queries
from concordex.llm.gray_index import build_tree, search_tree, find_spanning_edges
from concordex.llm.simhash import drop_near_duplicates
from concordex.sources.scratch import measure
from tests.llm.corpus import read_columns, generate_text
from tests.support.frames import assert_same_rows, create_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_all_pairs_reference(spark, corpus_dir):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_columns(corpus_dir, "documents", "doc_id", "text")
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    i
                    for i, other in rows
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("distance", "segment_size"), [(3, 4), (3, 100), (5, 30), (0, 10)]
)
def test_index_preserves_connectivity_of_chains_and_dense_cluster(
    spark, distance, segment_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    unsigned = [0, 2**64 - 1, 2**63, 2**63 - 1]
    unsigned += [flip_random_bits(centre, rng.randint(1, 4)) for _ in range(400)]
    for _ in range(800):
        unsigned.append(
            flip_random_bits(unsigned[-1], rng.choice([1, 2, 3, 4, 5, 6, 30]))
        )
    values = set(np.array(unsigned, np.uint64).view(np.int64).tolist())

    table = measure(
        create_df(spark, "fingerprint long", [(value,) for value in values])
    )
    edges = find_spanning_edges(table, distance, segment_size).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    table = measure(
        create_df(spark, "fingerprint long", [(value,) for value in range(1024)])
    )
    assert find_spanning_edges(table, 3).count() < 4 * 1024


def test_tree_stores_each_bit_once_per_root_to_leaf_path():
    codes = np.array([rank ^ rank >> 1 for rank in range(64)], np.uint64)
    tree = build_tree(codes)
    assert [int(level.masks[0]).bit_count() for level in tree] == [58, 2, 2, 2]
    assert not list(search_tree(tree, np.array([0xF00], np.uint64), 3, 16))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, no_broadcasts):
    text = generate_text(900, 1)
    other_text = generate_text(50, 2)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (5, other_text),
        (None, None),
        (None, ""),
    ]
    schema = "doc_id long, text string, id int, row string, fingerprint map<int, int>, place int"
    deduplicated = drop_near_duplicates(
        create_df(spark, schema, [(*row, 1, "r", {1: 2}, 9) for row in rows])
    ).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in deduplicated) == [
        (0, ""),
        (3, text + " more"),
        (5, other_text),
    ]
    assert all(row[2:] == (1, "r", {1: 2}, 9) for row in deduplicated)
