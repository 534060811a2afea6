"""A Bloom filter of article n-grams, which screens out most original submissions without the full n-gram table.

The filter is a table of 64-bit blocks, with all bits of an n-gram in the same block. It can therefore be built with an
aggregation and probed with a join, and never has to fit on a single machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from concordex.functions.ngrams import distinct_ngrams, ngram_count
from concordex.functions.text import word_count
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import measure

# Together these give about 0.2% false positives at under four stored bytes per n-gram.
NGRAMS_PER_BLOCK = 3
BITS_PER_NGRAM = 7


def _explode_ngrams(n: int) -> Column:
    return explode(distinct_ngrams("text", n)).alias("ngram")


def _block_address(n_blocks: int) -> list[Column]:
    """Return the block index for the ``ngram`` column and the hash that selects its bits within that block."""
    block = pmod(xxhash64("ngram"), lit(n_blocks))
    return [block.alias("block"), xxhash64(lit("bits"), "ngram").alias("draw")]


def _bit_mask() -> Column:
    """Return an n-gram's bit mask within its block. Each bit position comes from six bits of the ``draw`` hash."""
    bits = [
        expr(f"shiftleft(1L, int(shiftright(draw, {6 * k}) & 63))")
        for k in range(BITS_PER_NGRAM)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(documents: DataFrame, n: int) -> DataFrame:
    """Build the Bloom filter as ``(n, n_blocks, block, bits)`` rows. Empty blocks are omitted."""
    n_ngrams = documents.agg(F.sum(ngram_count(word_count("text"), n))).first()[0] or 0
    n_blocks = n_ngrams // NGRAMS_PER_BLOCK + 1
    return (
        documents.select(_explode_ngrams(n))
        .select(*_block_address(n_blocks))
        .groupBy("block")
        .agg(bit_or(_bit_mask()).alias("bits"))
        .select(
            lit(n).alias("n"),
            lit(n_blocks).cast("long").alias("n_blocks"),
            "block",
            "bits",
        )
    )


def screen_submissions(
    submissions: DataFrame, bloom_filter: DataFrame, n: int
) -> DataFrame:
    """Count each submission's distinct n-grams and how many may occur in an article. Zero guarantees no match."""
    filter_ngram_size, n_blocks = bloom_filter.select("n", "n_blocks").first() or (n, 1)
    if filter_ngram_size != n:
        raise ValueError(
            f"the summary holds n-grams of size {filter_ngram_size}, not {n}"
        )
    probes = submissions.select("submission_id", _explode_ngrams(n)).select(
        "submission_id", *_block_address(n_blocks)
    )
    all_bits_set = bitwise_not("bits").bitwiseAND(_bit_mask()) == 0
    counts = (
        lookup_join(
            probes, measure(bloom_filter.select("block", "bits")), "block", "left"
        )
        .groupBy("submission_id")
        .agg(count("*").alias("n_ngrams"), count_if(all_bits_set).alias("n_maybe"))
    )
    return (
        submissions.select("submission_id")
        .join(counts, "submission_id", "left")
        .fillna(0, counts.columns[1:])
    )
