"""Generate set similarity join candidates by prefix filtering, with no all-pairs comparison and no false negatives.

Two weighted sets are similar if their intersection weighs at least ``min_overlap_ratio`` times the sum of their sizes.
That ratio is t / (1 + t) for a Jaccard similarity of t, and t / 2 for a Dice coefficient. With elements sorted rarest
first, the overlap of two sets is bounded by the suffix starting at their rarest shared element. Sets are therefore
joined only on elements with enough suffix weight, and boilerplate, which sorts last, yields no candidates by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, desc, explode, lit

from concordex.operators.joins import lookup_join, broadcast_prefilter
from concordex.sources.scratch import materialize

ROUNDING_TOLERANCE = 1e-9


def with_suffix_weights(
    query_elements: DataFrame, source_elements: DataFrame
) -> DataFrame:
    """Return the ``(set_no, size, key, weight)`` elements whose key is in both inputs, with an ``is_source`` flag.

    ``reach`` is the weight of an element plus all more frequent ones in its set. Both inputs should be cheap to read.
    """
    is_source = col("is_source")
    elements = query_elements.withColumn("is_source", lit(False)).unionByName(
        broadcast_prefilter(source_elements, query_elements, "key").withColumn(
            "is_source", lit(True)
        )
    )
    n_pairs = (count_if(is_source).cast("double") * count_if(~is_source)).alias(
        "n_pairs"
    )
    shared_elements = lookup_join(
        elements, elements.groupBy("key").agg(n_pairs).filter(col("n_pairs") > 0), "key"
    )
    frequency_window = Window.partitionBy("is_source", "set_no").orderBy(
        desc("n_pairs"), "key"
    )
    return shared_elements.withColumn(
        "reach", F.sum("weight").over(frequency_window)
    ).drop("n_pairs")


def find_candidate_set_pairs(keys: DataFrame, min_overlap_ratio: float) -> DataFrame:
    """Return ``(own_no, source_no)`` for sets that share a key with enough suffix weight (``reach``) in both.

    ``keys (is_source, set_no, size, key, reach)`` is read several times. A key is probed only for the source sizes at
    which it can meet the required overlap, so the join does not produce pairs just to discard them.
    """
    suffix_weight = col("reach") + ROUNDING_TOLERANCE
    size = col("size")
    prefix_keys = keys.filter(
        suffix_weight >= min_overlap_ratio / (1 - min_overlap_ratio) * size
    )
    sources = prefix_keys.filter("is_source").withColumn("source_size", size)
    source_sizes = sources.groupBy("key").agg(collect_set("size").alias("source_size"))
    probes = (
        lookup_join(prefix_keys.filter(~col("is_source")), source_sizes, "key")
        .withColumn("source_size", explode("source_size"))
        .withColumn("needed", min_overlap_ratio * (size + col("source_size")))
        .filter(
            (suffix_weight >= col("needed"))
            & (col("source_size") + ROUNDING_TOLERANCE >= col("needed"))
        )
        .select(col("set_no").alias("own_no"), "key", "source_size", "needed")
    )
    candidates = lookup_join(sources, probes, ["key", "source_size"]).filter(
        suffix_weight >= col("needed")
    )
    return materialize(
        candidates.select("own_no", col("set_no").alias("source_no")).distinct()
    )
