"""Test tiled top-k search against a full sort of all scores."""

import math
import random

import pytest

from concordex.llm import queries
from concordex.llm.top_k import top_inner_products
from tests.llm.corpus import read_columns
from tests.support.frames import assert_same_rows, create_df, get_query_plan


def reference_top_k(query_vectors, candidates, k):
    rows = []
    for query_id, query in {
        (query_id, tuple(query)) for query_id, query in query_vectors
    }:
        scores = [
            (sum(map(math.prod, zip(query, vector))), i)
            for i, vector in candidates
            if i != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )[:k]
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)
        ]
    return rows


def test_nearest_neighbours_match_full_sort(spark, corpus_dir):
    candidates = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in read_columns(
            corpus_dir, "embeddings", "vec_id", "embedding"
        )
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = reference_top_k(
        [row for row in candidates if row[0] % 20 == 0], candidates, 20
    )
    assert_same_rows(queries.nearest_vectors(spark, corpus_dir), expected)


def test_handles_many_tiles_and_heavily_duplicated_vector(spark):
    rng = random.Random(1)
    candidates = [
        (k, [3, 3, 3] if k % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for k in range(400)
    ]
    vectors = create_df(
        spark,
        "vec_id long, vector array<int>, shard int, row_no int",
        [(*row, 0, 0) for row in candidates],
    )
    neighbours = top_inner_products(
        vectors.filter("vec_id < 30"), vectors, 7, tile_side_bytes=1500
    )
    assert_same_rows(neighbours, reference_top_k(candidates[:30], candidates, 7))
    assert "Cartesian" not in get_query_plan(
        neighbours
    ) and "Broadcast" not in get_query_plan(neighbours)


@pytest.mark.parametrize("magnitude", [2**13, 2**30, 2**40])
def test_large_components_are_multiplied_exactly(spark, magnitude):
    candidates = [(k, [magnitude + k, (-1) ** k * (magnitude - k)]) for k in range(6)]
    vectors = create_df(spark, "vec_id long, vector array<long>", candidates)
    assert_same_rows(
        top_inner_products(vectors, vectors, 20),
        reference_top_k(candidates, candidates, 20),
    )
