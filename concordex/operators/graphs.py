"""Iterative algorithms on the graphs of links, redirects and shared passages.

Each pass is materialized to scratch space, which keeps query plans short and limits recomputation after an executor
failure to one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from concordex.operators.joins import lookup_join
from concordex.operators.pages import is_article
from concordex.sources.scratch import (
    MeasuredDataFrame,
    materialize,
    materialize_measured,
)

DAMPING = 0.85
STEPS_PER_PASS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for undirected ``links (a, b)``. A component's ID is its lowest node ID.

    Each pass contracts every node into the minimum of itself and its neighbours. Odd passes order nodes by a freshly
    seeded hash, which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020), so even a long chain
    takes O(log n) passes. Even passes order by ID, which collapses a star centred on its lowest node in one pass.
    """

    def normalize_edges(edges: DataFrame) -> MeasuredDataFrame:
        non_loops = edges.filter(col("a") != col("b"))
        return materialize_measured(
            non_loops.select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    def find_merge_targets(edges: DataFrame, pass_no: int) -> MeasuredDataFrame:
        def sort_key(endpoint: str) -> Column:
            order = xxhash64(lit(pass_no), endpoint) if pass_no % 2 else lit(0)
            return struct(order.alias("order"), col(endpoint).alias("node"))

        endpoints = explode(array("a", "b")).alias("node")
        candidates = edges.select(
            endpoints, least(sort_key("a"), sort_key("b")).alias("offer")
        )
        return materialize_measured(
            candidates.groupBy("node").agg(F.min("offer")["node"].alias("root"))
        )

    def relabel(df: DataFrame, column: str, mapping: MeasuredDataFrame) -> DataFrame:
        joined = lookup_join(
            df, mapping.bounding(mapping.rows.toDF(column, "_into")), column, "left"
        )
        return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)

    edges, mappings = normalize_edges(links), []
    while edges.n_rows or not mappings:
        mappings.append(find_merge_targets(edges.rows, len(mappings)))
        edges = normalize_edges(
            relabel(relabel(edges.rows, "a", mappings[-1]), "b", mappings[-1])
        )

    # Compose the mappings in reverse, starting from the last and smallest, so that each is read only once.
    roots = mappings.pop()
    while mappings:
        roots = materialize_measured(relabel(mappings.pop().rows, "root", roots))
    components = roots.rows.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots.rows, roots.bounding(components), "root").select(
        "node", "component", "size"
    )


def follow_redirects(pages: DataFrame) -> DataFrame:
    """Resolve each article redirect to its final target, or mark it as broken or as a loop.

    Uses pointer jumping: each pass advances a redirect to its target's current target, doubling the hops covered. If
    a pass completes no redirects, the rest are loops, since a longer chain would have had one completed in that pass.
    """
    articles = pages.filter(is_article())
    is_redirect = col("redirect").isNotNull()
    titles = articles.groupBy("title").agg(
        F.min("id").alias("at"), min_by(is_redirect, "id").alias("goes_on")
    )
    redirects = articles.filter(is_redirect).select(
        col("id").alias("doc_id"), col("redirect._title").alias("title")
    )
    outcome = when(col("at").isNull(), "broken").when(~col("goes_on"), "resolved")
    next_state = lookup_join(redirects, titles, "title", "left").select(
        "doc_id", outcome.alias("outcome"), "at", lit(1).cast("long").alias("n_hops")
    )

    is_pending = col("outcome").isNull()
    n_pending = None
    while True:
        observation = Observation()
        measured = materialize_measured(
            next_state.observe(observation, count_if(is_pending).alias("n_open"))
        )
        state = measured.rows
        if observation.get["n_open"] in (0, n_pending):
            break
        n_pending = observation.get["n_open"]
        targets = measured.bounding(
            state.toDF("at", "next_outcome", "next_at", "next_hops")
        )
        advanced = lookup_join(state.filter(is_pending), targets, "at")
        hops = col("n_hops") + col("next_hops")
        next_state = state.filter(~is_pending).union(
            advanced.select("doc_id", "next_outcome", "next_at", hops)
        )

    is_resolved = col("outcome") == "resolved"
    return state.select(
        "doc_id",
        coalesce("outcome", lit("loop")).alias("outcome"),
        when(is_resolved, col("at")).alias("final_id"),
        when(is_resolved, col("n_hops").cast("int")).alias("n_hops"),
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, tolerance: float = 0.009
) -> DataFrame:
    """Compute PageRank for ``nodes (doc_id)`` over ``links (doc_id, target_id)``, normalized to a mean of 1.

    Dangling nodes distribute their rank uniformly, which only scales the solution, so the iteration reduces to
    ``rank = 1 + received`` with one normalization at the end. Once no rank increases by more than ``tolerance`` in a
    step, the relative error of every score is at most ``tolerance``.
    """
    edges = links.filter(col("target_id") != col("doc_id")).select(
        "doc_id", "target_id"
    )
    graph, n_nodes, _ = materialize_measured(
        nodes.select("doc_id")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_set("target_id").alias("targets"))
    )
    out_degree = size("targets").cast("long")
    rank = 1 + coalesce("received", lit(0.0))
    messages = [
        (DAMPING * rank / out_degree).alias("received"),
        (DAMPING * col("gain") / out_degree).alias("gain"),
    ]
    sums = [
        count("*").alias("n_in"),
        F.sum("received").alias("received"),
        F.sum("gain").alias("gain"),
    ]

    def propagate(state: DataFrame) -> DataFrame:
        """Sum incoming contributions per node. Partial aggregation before the shuffle handles high in-degree nodes."""
        return (
            state.select(explode("targets").alias("doc_id"), *messages)
            .groupBy("doc_id")
            .agg(*sums)
        )

    def join_graph(contribs: DataFrame) -> DataFrame:
        return graph.join(contribs.hint("merge"), "doc_id", "left")

    contribs = propagate(graph.withColumns({"received": lit(0.0), "gain": lit(1.0)}))
    while True:
        # All steps in a pass reuse a single shuffle of the graph.
        for _ in range(STEPS_PER_PASS):
            contribs = propagate(join_graph(contribs))
        observation = Observation()
        contribs = materialize(
            contribs.observe(
                observation,
                F.max("gain").alias("gain"),
                F.sum("received").alias("received"),
            )
        )
        if (observation.get["gain"] or 0) <= tolerance:
            break

    mean_rank = 1 + (observation.get["received"] or 0) / max(n_nodes, 1)
    in_degree = coalesce("n_in", lit(0)).alias("n_in")
    return join_graph(contribs).select(
        "doc_id",
        in_degree,
        out_degree.alias("n_out"),
        (rank / mean_rank).alias("score"),
    )
