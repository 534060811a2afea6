"""Skew-safe joins and join prefilters.

Spark estimates the size of a join input from its files, which is unreliable once texts are exploded into words or
n-grams. An input is therefore broadcast only after its size has been measured, and is shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from concordex.sources.scratch import (
    MeasuredDataFrame,
    materialize,
    materialize_measured,
)

BROADCAST_LIMIT_SETTING = "spark.concordex.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
BYTES_PER_KEY_HASH = 32
MAX_IN_FILTER_KEYS = 1000
MAX_HOT_KEYS = 2000
# A hot key is split into salt buckets this many times smaller than an average task.
SALT_BUCKETS_PER_TASK = 4
# This many bits per key gives the Bloom filter a false positive rate of about 2%.
FILTER_BITS_PER_KEY = 10
LONGS_PER_BLOCK = 16
BYTES_PER_BLOCK = 8 * LONGS_PER_BLOCK + 64
# A digest is a slice number plus 32 bits. This many keys per slice gives a false positive rate of 1 in 65,536.
KEYS_PER_SLICE = 1 << 16
SLICES_PER_TASK = 32
BATCHES_PER_PACK = 100


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MeasuredDataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. An unmeasured lookup is materialized to scratch space and measured
    during the write. A small lookup is broadcast. A large one is shuffled, with each hot key salted in proportion to
    its share of ``rows``. Detecting hot keys takes an extra pass over ``rows``, so materialize expensive inputs first.
    """
    key = [on] if isinstance(on, str) else list(on)
    measured = (
        lookup
        if isinstance(lookup, MeasuredDataFrame)
        else materialize_measured(lookup)
    )
    if fits_broadcast(rows, measured.n_bytes):
        return rows.join(broadcast(measured.rows), key, how)
    return _salted_join(rows, measured.rows, key, how)


def filter_by_keys(
    rows: DataFrame, wanted_keys: MeasuredDataFrame, key: str
) -> DataFrame:
    """Return exactly the ``rows`` whose key is in ``wanted_keys``.

    Up to ``MAX_IN_FILTER_KEYS`` keys become an IN filter, which enables Parquet predicate pushdown on a stored
    table. Larger key sets use a semi join.
    """
    keys = wanted_keys.rows.select(key)
    if fits_in_filter(wanted_keys):
        return rows.filter(col(key).isin({row[key] for row in keys.dropna().collect()}))
    return lookup_join(rows, wanted_keys.bounding(keys.distinct()), key, "left_semi")


def fits_in_filter(wanted_keys: MeasuredDataFrame) -> bool:
    """Return whether the key set is small enough to collect into an IN filter."""
    return wanted_keys.n_rows <= MAX_IN_FILTER_KEYS and fits_broadcast(
        wanted_keys.rows, wanted_keys.n_bytes
    )


def broadcast_prefilter(
    rows: DataFrame, wanted_keys: DataFrame, *key: str, n_wanted: int | None = None
) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi join on the key hash, if ``wanted_keys`` is small.

    This is only an optimization ahead of an exact join: false positives may remain, and nothing is filtered when
    ``wanted_keys`` is large. It lets a small batch scan a large table once instead of shuffling it. Pass
    ``n_wanted``, an upper bound on the row count of ``wanted_keys``, to avoid a count.
    """
    if not can_broadcast_prefilter(
        rows, wanted_keys.count() if n_wanted is None else n_wanted
    ):
        return rows
    hashes = broadcast(wanted_keys.select(_key_hash(rows, key)))
    return (
        rows.select("*", _key_hash(rows, key))
        .join(hashes, "_key", "left_semi")
        .drop("_key")
    )


def can_broadcast_prefilter(rows: DataFrame, n_wanted: int) -> bool:
    """Return whether :func:`broadcast_prefilter` takes effect for ``n_wanted`` keys."""
    return fits_broadcast(rows, n_wanted * BYTES_PER_KEY_HASH)


def bloom_prefilter(
    rows: DataFrame, wanted_keys: MeasuredDataFrame, *key: str
) -> DataFrame:
    """Prefilter like :func:`broadcast_prefilter`, using a Bloom filter if there are too many keys to broadcast.

    The filter never exceeds the broadcast limit. As it saturates, the false positive rate rises until all rows pass.
    """
    if can_broadcast_prefilter(rows, wanted_keys.n_rows):
        return broadcast_prefilter(
            rows, wanted_keys.rows, *key, n_wanted=wanted_keys.n_rows
        )
    n_blocks, bits_per_key = _bloom_filter_size(rows, wanted_keys.n_rows)
    if bits_per_key < 1:
        return rows
    # The low 24 bits of the key hash select up to four bits within a long; the remaining bits select the long.
    bits = [
        expr(f"shiftleft(1L, int(shiftright(_key, {6 * k}) & 63))")
        for k in range(4)
        if 2 * k < bits_per_key
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    long_index = shiftrightunsigned("_key", 24)
    block_index = floor(long_index / LONGS_PER_BLOCK) % n_blocks
    offset = (long_index % LONGS_PER_BLOCK).cast("int")
    longs = [
        bit_or(when(col("place") == k, col("mask")).otherwise(0))
        for k in range(LONGS_PER_BLOCK)
    ]
    # Each task shuffles its own partial filter, so coalesce to keep the task count from growing with the key count.
    blocks = materialize(
        wanted_keys.rows.select(_key_hash(rows, key))
        .coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        .select(block_index.alias("_block"), offset.alias("place"), mask.alias("mask"))
        .groupBy("_block")
        .agg(array(*longs).alias("_bits"))
    )
    might_contain = (block_index == col("_block")) & (
        get("_bits", offset).bitwiseAND(mask) == mask
    )
    return (
        rows.select("*", _key_hash(rows, key))
        .join(broadcast(blocks), might_contain, "left_semi")
        .drop("_key")
    )


def is_bloom_selective(rows: DataFrame, n_wanted: int) -> bool:
    """Return whether :func:`bloom_prefilter` has a low false positive rate for ``n_wanted`` keys."""
    return (
        can_broadcast_prefilter(rows, n_wanted)
        or _bloom_filter_size(rows, n_wanted)[1] >= FILTER_BITS_PER_KEY / 2
    )


def digest_prefilter(
    rows: DataFrame, wanted_keys: MeasuredDataFrame, *key: str
) -> DataFrame:
    """Prefilter like :func:`bloom_prefilter`, but with a low false positive rate for any number of keys.

    If the keys would saturate the Bloom filter, the key digests of both sides are intersected first, which shuffles
    about four bytes per key and takes an extra pass over ``rows``. The filter is then built from the intersection.
    If that is still too large, a semi join on the digests follows.
    """
    if is_bloom_selective(rows, wanted_keys.n_rows):
        return bloom_prefilter(rows, wanted_keys, *key)
    n_slices = wanted_keys.n_rows // KEYS_PER_SLICE + 1
    digest = pmod(_key_hash(rows, key), lit(n_slices << 32)).alias("_digest")
    shared = materialize_measured(
        _shared_digests(rows.select(digest), wanted_keys.rows.select(digest), n_slices)
    )
    filtered = bloom_prefilter(rows.select("*", digest), shared, "_digest")
    if not is_bloom_selective(rows, shared.n_rows):
        filtered = lookup_join(filtered, shared, "_digest", "left_semi")
    return filtered.drop("_digest")


def prefiltered_join(
    rows: DataFrame, lookup: MeasuredDataFrame, *key: str
) -> DataFrame:
    """Prefilter ``rows`` ahead of an inner :func:`lookup_join`. Use when they are cheap to compute and few match."""
    return lookup_join(
        (
            rows
            if fits_broadcast(rows, lookup.n_bytes)
            else bloom_prefilter(rows, lookup, *key)
        ),
        lookup,
        key,
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast limit for the session of ``rows``."""
    return n_bytes <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _bloom_filter_size(rows: DataFrame, n_wanted: int) -> tuple[int, float]:
    """Return the block count and bits per key of a Bloom filter capped at the broadcast limit."""
    bits_per_block = 64 * LONGS_PER_BLOCK
    n_blocks = min(
        n_wanted * FILTER_BITS_PER_KEY // bits_per_block + 1,
        _broadcast_limit(rows) // BYTES_PER_BLOCK,
    )
    return n_blocks, n_blocks * bits_per_block / max(n_wanted, 1)


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the join key after casting it to the column types in ``rows``, so that both sides hash identically."""
    return xxhash64(
        *[col(name).cast(rows.schema[name].dataType) for name in key]
    ).alias("_key")


def _shared_digests(
    row_digests: DataFrame, wanted_digests: DataFrame, n_slices: int
) -> DataFrame:
    """Intersect the ``_digest`` values of both sides, shuffling them as deduplicated arrays per slice to avoid skew."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.column(0).to_numpy() for batch in batches)
        while chunk := list(islice(columns, BATCHES_PER_PACK)):
            digests = np.sort(np.concatenate(chunk))
            digests = digests[np.diff(digests, prepend=-1) > 0]
            starts = np.flatnonzero(np.diff(digests >> 32, prepend=-1))
            low_bits = pa.ListArray.from_arrays(
                np.r_[starts, len(digests)].astype(np.int32), digests.astype(np.int32)
            )
            yield pa.record_batch(
                [digests[starts] >> 32, low_bits], ["slice", "low_bits"]
            )

    def pack_digests(df: DataFrame, output_col: str) -> DataFrame:
        return df.mapInArrow(pack_batches, "slice BIGINT, low_bits ARRAY<INT>").toDF(
            "slice", output_col
        )

    n_tasks = max(
        n_slices // SLICES_PER_TASK,
        row_digests.sparkSession.sparkContext.defaultParallelism,
    )
    intersection = array_intersect(
        flatten(collect_list("held")), flatten(collect_list("wanted"))
    )
    return (
        pack_digests(row_digests, "held")
        .unionByName(pack_digests(wanted_digests, "wanted"), allowMissingColumns=True)
        .repartition(n_tasks, "slice")
        .groupBy("slice")
        .agg(intersection.alias("in_both"))
        .select("slice", explode("in_both").alias("low_bits"))
        .select(
            (shiftleft("slice", 32) + pmod("low_bits", lit(1 << 32))).alias("_digest")
        )
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join with each hot key's rows spread over salt buckets and its lookup rows replicated to every bucket.

    The salt is derived from a row's content and partition id. This spreads even duplicate rows and null keys, and
    is deterministic across task retries.
    """
    scalar_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, StringType, BinaryType))
    ]
    row_hash = xxhash64(spark_partition_id(), *scalar_cols)
    hot_keys = broadcast(_find_hot_keys(rows, key))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", _key_hash(rows, key)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    left = add_salt(rows, when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0))
    right = add_salt(lookup, explode(sequence(lit(0).cast("long"), n_salts - 1)))
    return left.join(right.hint("merge"), [*key, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the key hash and required number of salt buckets for up to ``MAX_HOT_KEYS`` hot keys."""
    top_keys = expr(f"approx_top_k(_key, {MAX_HOT_KEYS}, {2 * MAX_HOT_KEYS})")
    sketch = rows.select(_key_hash(rows, key)).agg(
        top_keys.alias("frequent"), count("*").alias("n_rows")
    )
    n_salts = ceil(
        col("count") / col("n_rows") * SALT_BUCKETS_PER_TASK * shuffle_partitions(rows)
    )
    return materialize(
        sketch.select("n_rows", inline("frequent"))
        .select(col("item").alias("_key"), n_salts.alias("_salts"))
        .filter(col("_salts") > 1)
    )
