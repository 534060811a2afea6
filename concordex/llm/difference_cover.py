"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

Sort the triples that start at positions 1 and 2 modulo 3 and replace each with its rank. Recursively sorting the
suffixes of this reduced string orders the sampled suffixes. Every other suffix is one or two symbols away from a
sampled one, which is enough to merge it in.

There are two implementations: NumPy for inputs that fit in a single task, and DataFrames for larger inputs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from concordex.llm.steps import checkpointed
from concordex.operators.groups import with_running_sums
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import materialize, materialize_measured

# Three symbols or ranks of this bit width pack into one int64 sort key.
SYMBOL_BITS = 21
MAX_SYMBOLS = (3 << SYMBOL_BITS) // 2 - 3


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Expects 1 to ``MAX_SYMBOLS`` symbols, each in the range ``[1, 2**SYMBOL_BITS)``.
    """
    n = len(symbols)
    if not 0 < n <= MAX_SYMBOLS:
        raise ValueError(f"cannot sort {n} symbols in one piece")
    padded = np.concatenate([symbols, [0, 0, 0]], dtype=np.int32)
    # The mod-1 half must end in a padded triple, or its suffixes would extend into the mod-2 half.
    sample = np.concatenate(
        [np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)], dtype=np.int32
    )
    order, triple_ranks = _rank_triples(
        _sort_key(padded[sample], padded[1:][sample], padded[2:][sample])
    )
    sample = sample[
        order if triple_ranks[order[-1]] == len(sample) else suffix_array(triple_ranks)
    ]

    rank = np.zeros(n + 3, np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]

    def mod1_sort_key(starts: np.ndarray) -> np.ndarray:
        return _sort_key(padded[starts], rank[1:][starts])

    def mod2_sort_key(starts: np.ndarray) -> np.ndarray:
        return _sort_key(padded[starts], padded[1:][starts], rank[2:][starts])

    unsampled = 3 * np.argsort(mod1_sort_key(np.arange(0, n, 3)))
    is_mod1 = sample % 3 == 1
    n_sampled_before = np.searchsorted(
        mod1_sort_key(sample[is_mod1]), mod1_sort_key(unsampled)
    )
    n_sampled_before += np.searchsorted(
        mod2_sort_key(sample[~is_mod1]), mod2_sort_key(unsampled)
    )
    return np.insert(sample, n_sampled_before, unsampled)


def _sort_key(*parts: np.ndarray) -> np.ndarray:
    key = parts[0].astype(np.int64)
    for part in parts[1:]:
        key <<= SYMBOL_BITS
        key |= part
    return key


def _rank_triples(triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the triples and the 1-based dense rank of each triple."""
    order = np.argsort(triples)
    ranks = np.empty(len(triples), np.int32)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    return order, ranks


@checkpointed
def suffix_ranks(symbols: DataFrame, stride: int = 1) -> DataFrame:
    """Return ``(string, pos, rank)`` with the 1-based rank of every suffix of ``symbols (string, pos, symbol)``.

    Symbols must be positive, and each string must end in a unique sentinel. Each string must fit in a single task;
    sorts across strings are range-partitioned over the cluster. Recursive calls preserve the original positions, so
    consecutive symbols are ``stride`` positions apart.
    """
    window = Window.partitionBy("string", col("pos") % stride).orderBy("pos")
    position_cols = ["string", "pos"]
    triple_cols = ["symbol", "second", "third"]
    residue = col("residue")

    def lead(column: str, offset: int) -> Column:
        return F.lead(column, offset, 0).over(window)

    residue_expr = floor(col("pos") / stride) % 3
    triples = materialize(
        symbols.withColumns(
            {
                "second": lead("symbol", 1),
                "third": lead("symbol", 2),
                "residue": residue_expr,
            }
        )
    )
    sample = triples.filter(residue != 0)
    triple_ranks = materialize_measured(
        with_running_sums(
            sample.select(triple_cols).distinct(), [], triple_cols, {"name": lit(1)}
        )
    )
    reduced = lookup_join(sample, triple_ranks, triple_cols).select(
        *position_cols, col("name").alias("symbol")
    )
    all_distinct = triple_ranks.n_rows == sample.count()
    sample_ranks = (
        reduced.toDF(*position_cols, "rank")
        if all_distinct
        else suffix_ranks(reduced, 3 * stride)
    )

    ranked = materialize(
        triples.join(sample_ranks, position_cols, "left").withColumns(
            {"next": lead("rank", 1), "after": lead("rank", 2)}
        )
    )
    suffix_cols = [*position_cols, "residue", "rank"]
    sort_cols = ["symbol", "second", "next"]
    mod1_merge_input = ranked.filter(residue != 2).select(
        *suffix_cols, lit(1), "symbol", lit(0), "next"
    )
    mod2_merge_input = ranked.filter(residue != 1).select(
        *suffix_cols, lit(2), "symbol", "second", "after"
    )
    merged = with_running_sums(
        mod1_merge_input.union(mod2_merge_input).toDF(*suffix_cols, "half", *sort_cols),
        ["half"],
        sort_cols,
        {
            "n_sampled": (residue != 0).cast("long"),
            "n_rest": (residue == 0).cast("long"),
        },
    )
    partial_rank = (
        when(residue != 0, col("rank") + col("n_rest"))
        .when(col("half") == 1, col("n_sampled") + col("n_rest"))
        .otherwise(col("n_sampled"))
    )
    return merged.groupBy(position_cols).agg(F.sum(partial_rank).alias("rank"))
