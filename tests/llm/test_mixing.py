"""Test source targets against iterative redistribution, and check pivotal sampling invariants."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from concordex.llm import queries
from concordex.llm.mixing import cyclic_weights, mix_sources, pivotal_sample, plan_mix
from tests.llm.corpus import read_columns
from tests.support.frames import assert_same_rows, to_multiset, create_df


def compute_capped_targets(sizes, weights, budget_ratio=1.5):
    targets, budget, uncapped = {}, budget_ratio * sum(sizes.values()), set(sizes)
    while True:
        allocations = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_sizes_and_targets_match_reference(spark, corpus_dir):
    rows = read_columns(corpus_dir, "documents", "doc_id", "text", "source")
    rows = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {source: (5, 2, 1)[k % 3] for k, source in enumerate(sorted_sources)}
    )

    plan = queries.source_mix(spark, corpus_dir).collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, round(row.target, 4)) for row in plan],
        [
            (doc_id, size, sizes[source], round(targets[source], 4))
            for doc_id, size, source in rows
        ],
    )
    assert_near_targets(plan)


@pytest.fixture
def skewed(spark):
    rows = [
        (k, "w " * (1 + k % 17), "hot" if k % 3 else f"s{k % 4}", "u", 0, 0)
        for k in range(600)
    ]
    rows += [(None, "one row many times", "hot", "u", 0, 0)] * 301 + [
        (1, None, "wordless", "u", 0, 0)
    ]
    return create_df(
        spark,
        "doc_id long, text string, source string, unit string, copies int, copy_no int",
        rows,
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, skewed):
    weights = cyclic_weights(skewed, (5, 2, 1))
    plan = plan_mix(skewed, weights, fan_in=8).collect()
    assert_near_targets(plan)
    assert_same_rows(plan_mix(skewed.repartition(7), weights, fan_in=8), plan)
    assert to_multiset(plan_mix(skewed, weights, fan_in=8, seed=1)) != to_multiset(plan)


def test_mix_contains_planned_copies(spark, skewed):
    weights = create_df(
        spark,
        "source string, weight double",
        [("hot", 30.0), ("s1", 1.0), ("s2", None), ("gone", 9.0)],
    )
    planned_copies = Counter()
    for row in plan_mix(skewed, weights, share=1.0).collect():
        assert row.source in ("hot", "s1") or row.copies == 0
        planned_copies[row.doc_id] += row.copies
    mixed = mix_sources(skewed, weights, share=1.0)
    assert mixed.columns == skewed.columns
    expected = [
        (doc_id, "u", copy_no)
        for doc_id, copies in planned_copies.items()
        for copy_no in range(copies)
    ]
    assert_same_rows(mixed.select("doc_id", "unit", "copy_no"), expected)


def test_pivotal_sampling_preserves_totals_and_expected_values():
    n_trials = 20_000
    sizes = np.array([1, 2, 5, 40, 7])
    probabilities = np.array([0.3, 0.9, 0.5, 0.2, 0.6])
    node_ids = np.repeat(np.arange(n_trials), 5)
    sample_keys = np.arange(5 * n_trials)
    mass = pivotal_sample(
        node_ids,
        sample_keys,
        np.tile(sizes, n_trials),
        np.tile(sizes * probabilities, n_trials),
    ).reshape(-1, 5)
    assert np.allclose(mass.sum(axis=1), sizes @ probabilities)
    assert ((mass > 0) & (mass < sizes)).sum(axis=1).max() == 1
    assert np.allclose(mass.mean(axis=0) / sizes, probabilities, atol=0.015)
