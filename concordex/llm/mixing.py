"""Mix sources to target weights by sampling each document an integer number of times.

All documents in a source have the same fractional expected number of copies. Rounding each independently would add
random error to the source's total. Pivotal sampling (Deville and Tillé, 1998) pairs two unresolved documents and
randomly transfers mass, measured in words, until one is rounded up or down. This preserves each document's expected
value and the pair's total. Unresolved documents are paired again at the next level of a reduction tree. The last one
in each source is rounded to the nearest integer, which is that source's only rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from concordex.llm.batches import (
    positions_within_groups,
    group_start_indices,
    splitmix64,
)
from concordex.llm.steps import checkpointed, join_results, row_hash, unpack_rows
from concordex.operators.groups import first_per_group, with_running_sums
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import materialize, materialize_measured

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN = 1024
ROWS_PER_GROUP = 1 << 17
MAX_REPEATS_PER_ARRAY = 4096


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = with_running_sums(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"place": lit(1)},
    )
    cycle_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row of ``docs (doc_id, text, source, …)`` to include in the mix.

    A budget of ``share`` times the total word count is allocated by ``weights (source, weight)``. Each source is capped
    at ``max_repeats`` times its size, and the excess is redistributed to the others by weight. A source's sampled word
    count is within half a document of its target. The result depends on the rows and ``seed``, not on partitioning.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target``, ``taken`` (size
    times copies), ``copies`` and ``source``. Null is treated as a regular source, and sources without a weight are not
    sampled. Texts that are null or have no words have size zero and are never sampled. Duplicate rows are counted
    individually and split their copies evenly. Ids may be null. Empty input gives an empty result.
    """
    sampled = _sample_units(docs, weights, share, max_repeats, seed, fan_in)
    rows = _replicate_rows(
        sampled.select(
            "*", "unit.doc_id", "origin.source", col("n_rows").alias("repeat_no")
        ),
        "repeat_no",
    )
    copies = expr("copies div n_rows + int(repeat_no < copies % n_rows)")
    sampled_words = (copies * col("size")).alias("taken")
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`, with one row per copy and a 0-based ``copy_no``.

    ``copy_no`` replaces any existing column of that name and is numbered consecutively across exact duplicate rows.
    """
    sampled = _sample_units(docs, weights, share, max_repeats, seed, FAN_IN).select(
        "unit", "copies"
    )
    deduplicated = first_per_group(_with_sampling_unit(docs), ["unit"], ["unit"])
    return _replicate_rows(
        unpack_rows(join_results(deduplicated, sampled, "unit"), copy_no=col("copies")),
        "copy_no",
    )


def _with_sampling_unit(docs: DataFrame) -> DataFrame:
    """Return ``(row, unit)``. Exact duplicate rows share one unit, which is sampled once."""
    unit = struct(
        col("row.doc_id").cast("long").alias("doc_id"), row_hash().alias("row_hash")
    )
    return docs.select(struct("*").alias("row")).withColumn("unit", unit)


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("origin")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 0-based repeat index.

    Rows are exploded in chunks so that large counts do not create large arrays.
    """
    last_idx = col(count_col) - 1
    bounds = col(count_col)
    starts = sequence(lit(0), last_idx, lit(MAX_REPEATS_PER_ARRAY))
    ranges = transform(
        starts,
        lambda start: array(start, least(start + MAX_REPEATS_PER_ARRAY - 1, last_idx)),
    )
    chunks = df.filter(last_idx >= 0).withColumn(count_col, explode(ranges))
    return chunks.withColumn(count_col, explode(sequence(bounds[0], bounds[1])))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by water-filling and return ``(origin, n_units, source_size, target)``.

    Sources reach their caps in ascending order of cap / weight. Capping a prefix of that order raises the rate (words
    per unit of weight) for the remaining sources only while those caps are binding, so the maximum rate over all
    prefixes is the solution.
    """
    source_sizes = units.groupBy("origin").agg(
        count("*").alias("n_units"),
        F.sum(col("size") * col("n_rows")).alias("source_size"),
    )
    source_weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_repeats)
    totals = Observation()
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").observe(
            totals, F.sum("source_size").alias("n"), F.sum(weight).alias("w")
        )
    )
    budget = share * (totals.get["n"] or 0)
    total_weight = totals.get["w"] or 0.0
    cumulative = with_running_sums(
        sources.filter(weight > 0),
        [],
        [cap / weight],
        {"limits": cap, "weights": weight},
    )
    candidate_rate = try_divide(
        budget - (col("limits") - cap), total_weight - (col("weights") - weight)
    )
    rate = cumulative.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.select(
        "origin", "n_units", "source_size", least(cap, weight * rate).alias("target")
    )


@checkpointed
def _sample_units(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per sampling unit, with the total ``copies`` across its ``n_rows`` input rows."""
    size = (
        coalesce(regexp_count("row.text", lit(WORD)), lit(0)).cast("long").alias("size")
    )
    units = materialize_measured(
        _with_sampling_unit(docs)
        .groupBy("unit", _null_safe_source_key("row.source"), size)
        .agg(count("*").alias("n_rows"))
    )
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size") * col("n_rows")
    ).otherwise(0.0)
    unit_hash = xxhash64(lit(seed), "unit")
    n_leaves = ceil(col("n_units") / fan_in)
    unresolved = lookup_join(
        units.rows,
        _compute_source_targets(units.rows, weights, share, max_repeats),
        "origin",
    ).withColumns(
        {
            "copies": floor(expected_copies),
            "mass": (expected_copies - floor(expected_copies)) * col("size"),
            "lot": unit_hash,
            "node": pmod(unit_hash, n_leaves),
            "n_nodes": n_leaves,
        }
    )

    is_unresolved = (col("mass") > 0) & (col("mass") < col("size"))
    resolved = []
    n_unresolved = units.n_rows
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    while n_unresolved or not resolved:
        nodes = unresolved.withColumn(
            "node_key", xxhash64("origin", isnull("origin.source"), "node")
        )
        nodes = nodes.withColumn(
            "group",
            pmod(
                "node_key", lit(max(math.ceil(n_unresolved / ROWS_PER_GROUP), n_cores))
            ),
        )
        observation = Observation()
        schema = nodes.schema.toNullable()
        level = nodes.groupBy("group").applyInArrow(_reduce_nodes, schema)
        level = materialize(
            level.observe(observation, count_if(is_unresolved).alias("n_open"))
        )
        n_unresolved = observation.get["n_open"]
        resolved.append(level.filter(~is_unresolved))
        unresolved = level.filter(is_unresolved).withColumns(
            {
                "node": floor(col("node") / fan_in),
                "n_nodes": ceil(col("n_nodes") / fan_in),
            }
        )
    copies = (col("copies") + (col("mass") > 0).cast("long")).alias("copies")
    return reduce(DataFrame.union, resolved).select(
        "unit", "origin", "size", "n_rows", "source_size", "target", copies
    )


def _reduce_nodes(units: pa.Table) -> pa.Table:
    """Run pivotal sampling within each tree node, leaving at most one unresolved unit per node and none in a root."""
    units = units.sort_by([("node_key", "ascending"), ("lot", "ascending")])
    node, unit_hash, size = (
        units[name].to_numpy() for name in ("node_key", "lot", "size")
    )
    mass = pivotal_sample(node, unit_hash, size, units["mass"].to_numpy())
    in_root = units["n_nodes"].to_numpy() == 1
    mass = np.where(in_root, np.where(2 * mass >= size, size, 0.0), mass)
    return units.set_column(
        units.schema.get_field_index("mass"), "mass", pa.array(mass)
    )


def pivotal_sample(
    node: np.ndarray, unit_hash: np.ndarray, size: np.ndarray, mass: np.ndarray
) -> np.ndarray:
    """Pair adjacent units within each ``node`` until at most one has a ``mass`` strictly between 0 and its ``size``.

    ``unit_hash`` supplies each unit's pseudorandom value. Returns the updated masses.
    """
    mass, unresolved = mass.copy(), np.arange(len(mass))
    while True:
        unresolved = unresolved[
            (mass[unresolved] > 0) & (mass[unresolved] < size[unresolved])
        ]
        pair_ends = np.flatnonzero(
            positions_within_groups(
                np.diff(group_start_indices(node[unresolved]), append=len(unresolved))
            )
            % 2
        )
        if not len(pair_ends):
            return mass
        a = unresolved[pair_ends - 1]
        b = unresolved[pair_ends]
        gain_a = np.minimum(size[a] - mass[a], mass[b])
        gain_b = np.minimum(size[b] - mass[b], mass[a])
        transfer_to_a = (
            _hash_to_uniform(splitmix64(unit_hash[a]) ^ unit_hash[b].astype(np.uint64))
            * (gain_a + gain_b)
            < gain_b
        )
        recipient = np.where(transfer_to_a, a, b)
        donor = np.where(transfer_to_a, b, a)
        total = mass[a] + mass[b]
        mass[recipient] = np.minimum(size[recipient], total)
        mass[donor] = total - mass[recipient]


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (splitmix64(hashes) >> 11) / 2.0**53
