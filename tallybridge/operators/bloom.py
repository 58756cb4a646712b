"""A blocked Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

Each key hashes to one block of eight 64-bit words and sets one bit in each word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each block is a row, so building
the filter is an aggregation and probing it is a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from tallybridge.operators.joins import lookup_join
from tallybridge.session import broadcast_threshold

WORDS_PER_BLOCK = 8
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# In-memory row size: the words, the block index and the null bitmap.
BYTES_PER_BLOCK = 8 * (WORDS_PER_BLOCK + 2)


def build_bloom_filter(df: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Build a Bloom filter over ``keys``, sized for at most ``capacity`` distinct keys."""
    n_blocks = max(1, math.ceil(capacity / KEYS_PER_BLOCK))
    word_aggs = [
        expr(f"bit_or({_bit_mask_sql(i)}) AS word_{i}") for i in range(WORDS_PER_BLOCK)
    ]
    hashed = df.select(*_hashes(keys, n_blocks))
    return (
        hashed.groupBy("block")
        .agg(*word_aggs)
        .withColumn("blocks", lit(n_blocks).cast("long"))
    )


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose key is definitely not in the filter; false positives omit a few."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    hashed = df.select("*", *_hashes(keys, first_block.blocks))
    if first_block.blocks * BYTES_PER_BLOCK <= broadcast_threshold(df.sparkSession):
        probed = hashed.join(broadcast(bloom_filter), "block", "left")
    else:
        probed = lookup_join(hashed, bloom_filter, ["block"])
    is_absent = " OR ".join(
        f"(nvl(word_{i}, 0) & {_bit_mask_sql(i)}) = 0" for i in range(WORDS_PER_BLOCK)
    )
    return probed.filter(is_absent).select(df.columns)


def _hashes(keys: Sequence[str], n_blocks: int) -> tuple[Column, Column]:
    block = pmod(xxhash64(*keys), lit(n_blocks))
    return block.alias("block"), xxhash64(lit(1), *keys).alias("bits")


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, INT(shiftright(bits, {6 * word_index}) & 63))"
