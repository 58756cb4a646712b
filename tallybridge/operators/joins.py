"""Skew-aware joins with size-based strategy selection.

A side is broadcast only if its in-memory size is within the session's broadcast threshold.
Otherwise both sides are shuffled with their hot keys salted. A shuffle hash join is used if the
entire smaller side would fit in one task's memory; if not, a sort-merge join, which can spill.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, isnotnull, lit, pmod, sequence, when

from tallybridge.operators.frames import all_not_null, quoted
from tallybridge.operators.skew import KeySample, SidePredicates, salt, slice_count
from tallybridge.session import broadcast_threshold, estimated_bytes, shuffle_partitions
from tallybridge.sources.scratch import materialize

# Approximate ratio of in-memory size to the compressed file size that estimates are based on.
DECOMPRESSION_FACTOR = 8
# Per-task memory budget for a join's hash table.
HASH_TABLE_BYTES = 256 * 2**20

BROADCAST = "broadcast"
SHUFFLE_HASH = "shuffle_hash"
MERGE = "merge"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with at most one row per key (left, inner, semi or anti join).

    Unless the lookup is broadcast, ``df`` is eagerly sampled for hot keys. If it is expensive to
    compute, pass the upstream table that supplies its keys as ``sampled``.
    """
    sampled = df if sampled is None else sampled
    strategy = _choose_join_hint(lookup)
    hot = SidePredicates() if strategy == BROADCAST else KeySample(keys, sampled).hot
    joined = _salted_join(df, lookup, keys, hot, strategy, how, nulls_equal)
    return joined.select(list(dict.fromkeys(df.columns + joined.columns)))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: SidePredicates | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join two tables, either of which may have duplicate or hot keys.

    Both sides are eagerly sampled unless ``hot`` is given.
    """
    columns = list(dict.fromkeys(left.columns + right.columns))
    hot = KeySample(keys, left, right).hot if hot is None else hot
    if how == "inner" and estimated_bytes(left) < estimated_bytes(right):
        left, right, hot = right, left, SidePredicates(hot.right, hot.left)
    strategy = _choose_join_hint(right)
    if strategy == BROADCAST:
        left = _repartition_for_fan_out(left, hot.right)
        hot = SidePredicates()
    return _salted_join(left, right, keys, hot, strategy, how).select(columns)


def with_size_statistics(lookup: DataFrame) -> DataFrame:
    """Return a possibly filtered lookup with size statistics that join planning can rely on.

    Spark estimates a filtered table at the size of its input, and would shuffle the other side
    before learning the actual size. The lookup is therefore materialized unless that estimate is
    already small enough to broadcast.
    """
    is_small = estimated_bytes(lookup) * DECOMPRESSION_FACTOR <= broadcast_threshold(
        lookup.sparkSession
    )
    return lookup if is_small else materialize(lookup)


def _choose_join_hint(build_side: DataFrame) -> str:
    """Choose a join hint from the build side's estimated in-memory size."""
    memory_bytes = estimated_bytes(build_side) * DECOMPRESSION_FACTOR
    if memory_bytes <= broadcast_threshold(build_side.sparkSession):
        return BROADCAST
    return SHUFFLE_HASH if memory_bytes < HASH_TABLE_BYTES else MERGE


def _repartition_for_fan_out(
    df: DataFrame, is_high_fan_out: Column | None
) -> DataFrame:
    """Evenly repartition the rows that will each match many rows of a broadcast table."""
    if is_high_fan_out is None:
        return df
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.filter(~is_high_fan_out).union(
        df.filter(is_high_fan_out).repartition(num_partitions)
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: SidePredicates,
    strategy: str,
    how: str = "inner",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the other side's rows per bucket."""
    # Hot keys are identified by hash, and equal values of different types hash differently.
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    num_buckets = lit(slice_count(left.sparkSession))
    if hot.left is not None and hot.right is not None:
        # A key salted on both sides uses a square grid with about the same total bucket count.
        buckets_per_side = math.isqrt(slice_count(left.sparkSession))
        num_buckets = when(hot.left & hot.right, buckets_per_side).otherwise(
            num_buckets
        )

    salt_columns = []
    if hot.left is not None:
        salt_columns.append("_left_slice")
        left, right = _salt_and_replicate(
            left, right, salt_columns[-1], hot.left, num_buckets
        )
    if hot.right is not None:
        salt_columns.append("_right_slice")
        right, left = _salt_and_replicate(
            right, left, salt_columns[-1], hot.right, num_buckets
        )

    aliases = {name: f"_other_{name}" for name in (*keys, *salt_columns)}
    right = right if nulls_equal else right.filter(all_not_null(keys))
    build_side = right.withColumnsRenamed(aliases).hint(strategy)
    operator = "<=>" if nulls_equal else "="
    conditions = (
        f"{quoted(name)} {operator} {quoted(alias)}" for name, alias in aliases.items()
    )
    joined = left.join(build_side, expr(" AND ".join(conditions)), how)
    if how == "left" and hot.right is not None:
        # A key that is hot on the right always has matches, even if some salt buckets are empty.
        joined = joined.filter(~hot.right | isnotnull(quoted(aliases[keys[0]])))
    return joined.drop(*salt_columns, *aliases.values())


def _salt_and_replicate(
    to_salt: DataFrame,
    to_replicate: DataFrame,
    name: str,
    is_hot: Column,
    num_buckets: Column,
) -> tuple[DataFrame, DataFrame]:
    bucket = when(is_hot, pmod(salt(to_salt), num_buckets).cast("int")).otherwise(0)
    all_buckets = when(is_hot, sequence(lit(0), num_buckets - 1)).otherwise(lit([0]))
    return to_salt.withColumn(name, bucket), to_replicate.withColumn(
        name, explode(all_buckets)
    )
