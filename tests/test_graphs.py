"""Tests for connected components, redirect resolution and PageRank."""

import random

import numpy as np
import pytest

from concordex.operators.graphs import connected_components, follow_redirects, page_rank
from concordex.queries import pages
from concordex.sources.inputs import SCHEMAS
from tests.support.frames import assert_same_rows, collect_dicts, create_df
from tests.support.odd_tables import build_wiki_page


def assert_is_page_rank(result_df, nodes, edges):
    """Assert that degrees match the graph and scores are within 1% of the exact PageRank solution."""
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        if target is not None and target != source:
            adjacency[node_index[target], node_index[source]] = 1
    in_degree = adjacency.sum(axis=1)
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(nodes)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
    )

    assert sorted(
        collect_dicts(result_df), key=lambda row: node_index[row["doc_id"]]
    ) == [
        {
            "doc_id": node,
            "n_in": in_degree[k],
            "n_out": out_degree[k],
            "score": pytest.approx(exact_scores[k], rel=0.01),
        }
        for node, k in node_index.items()
    ]


def test_link_rank(spark, data_dir):
    nodes = [
        row["doc_id"]
        for row in collect_dicts(pages.article_projection(spark, data_dir))
    ]
    edges = [
        (row["doc_id"], row["target_id"])
        for row in collect_dicts(pages.article_links(spark, data_dir))
    ]
    assert_is_page_rank(pages.article_link_rank(spark, data_dir), nodes, edges)


def test_page_rank_converges_with_rank_sink(spark):
    edges = [
        (0, 1),
        (1, 0),
        (1, 0),
        (5, 5),
        (6, None),
        *[(k, 0) for k in range(10, 300)],
    ]
    nodes_df = spark.range(310).toDF("doc_id")
    assert_is_page_rank(
        page_rank(nodes_df, create_df(spark, "doc_id BIGINT, target_id BIGINT", edges)),
        range(310),
        edges,
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(-100, 400), 500)
    edges = [*zip(chain, chain[1:]), *[(2000, leaf) for leaf in range(1000, 1200)]]
    expected = [(node, -100, 500) for node in chain] + [
        (node, 1000, 201) for node in (*range(1000, 1200), 2000)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges)), expected
    )


def test_long_redirect_chains_and_loops(spark):
    chain = [
        build_wiki_page(k, f"P{k}", redirect={"_title": f"P{k - 1}"})
        for k in range(1, 150)
    ]
    cycle = [
        build_wiki_page(1000 + k, f"R{k}", redirect={"_title": f"R{(k + 1) % 37}"})
        for k in range(37)
    ]
    result_df = follow_redirects(
        create_df(
            spark, SCHEMAS["wiki_pages"], [build_wiki_page(0, "P0"), *chain, *cycle]
        )
    )
    expected = [(k, "resolved", 0, k) for k in range(1, 150)] + [
        (1000 + k, "loop", None, None) for k in range(37)
    ]
    assert_same_rows(result_df, expected)
