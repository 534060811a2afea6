"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) implemented with built-in DataFrame functions.

Each key sets one bit in each of the eight words of a single block, so a lookup reads one row of the filter.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
# Caps the bit array at 32 MiB. Above 16 million keys the false positive rate rises, but there are no false negatives.
MAX_BLOCKS = 1 << 19


class BlockedBloomFilter(NamedTuple):
    """A Bloom filter with ``n_blocks`` blocks. ``blocks (block_no, block_words)`` stores only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, n_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> BlockedBloomFilter:
        """Build a filter from the ``key`` values in ``df``, with a false positive rate of about 0.1%."""
        n_blocks = min(
            max(math.ceil(n_keys * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1),
            max_blocks,
        )
        block_words = [
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
            for bit in _bit_positions(key)
        ]
        return cls(
            df.groupBy(_block_index(key, n_blocks)).agg(
                array(*block_words).alias("block_words")
            ),
            n_blocks,
        )

    def passing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter, without shuffling ``df``."""
        all_bits_set = reduce(
            and_,
            [
                getbit(col("block_words")[k], bit) == 1
                for k, bit in enumerate(_bit_positions(key))
            ],
        )
        joined_df = df.select("*", _block_index(key, self.n_blocks)).join(
            broadcast(self.blocks), "block_no"
        )
        return joined_df.filter(all_bits_set).select(*df.columns)


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).alias("block_no")


def _bit_positions(key: Column) -> list[Column]:
    second_hash = xxhash64(xxhash64(key))
    return [
        shiftrightunsigned(second_hash, 6 * k).bitwiseAND(63).cast("int")
        for k in range(WORDS_PER_BLOCK)
    ]
