"""Hot key detection, so that joins and windows can spread skewed keys across tasks.

Adaptive query execution splits a skewed join partition only if both inputs come directly from a
shuffle, which is not the case when one is an aggregate, and it never splits a window. Hot keys are
therefore detected up front, from a sample of the key columns. The sample only affects how the work
is partitioned; the result is the same whichever keys it finds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit

from tallybridge.operators.frames import quoted
from tallybridge.session import coalesce_summary, shuffle_partitions

SAMPLE_FRACTION = 0.01
# A key that is sampled more often than this has about a thousand rows or more.
RARE_SAMPLE_COUNT = 10
# Salt buckets per shuffle partition for a hot key; using several keeps the distribution even.
SLICES_PER_PARTITION = 8
# Maximum number of frequent keys to collect in addition to the hot keys.
MAX_FREQUENT_KEYS = 1000
# Maximum fan-out (pairs per row) at which rows are joined without deduplicating them first.
MAX_PAIRS_PER_ROW = 4


class SidePredicates(NamedTuple):
    """A key predicate for each side of a join, or None if no keys are selected on that side."""

    left: Column | None = None
    right: Column | None = None


class KeySample:
    """Skew predicates derived from a key sample of one table, or of both sides of a join.

    ``hot`` selects keys that would overload a task: those with more rows than one salt bucket, and
    those frequent on both sides. ``frequent`` selects keys whose rows are worth deduplicating
    before the join, and ``crowded`` selects keys for which that holds on both sides.
    """

    def __init__(
        self, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ) -> None:
        self._keys = list(map(quoted, keys))
        # Identify keys by two 64-bit hashes, so the collected data is small even for long keys.
        self._hashes = [f"xxhash64({seed}, {', '.join(self._keys)})" for seed in (0, 1)]
        num_buckets = slice_count(left.sparkSession)
        limit = num_buckets + MAX_FREQUENT_KEYS
        key_counts = self._draw(left, left.limit(0) if right is None else right).take(
            limit
        )

        sample_size = sum(row.m + row.n for row in key_counts)
        frequent_left = [
            row for row in key_counts if row.key and row.m > RARE_SAMPLE_COUNT
        ]
        frequent_right = [
            row for row in key_counts if row.key and row.n > RARE_SAMPLE_COUNT
        ]
        frequent_both = [row for row in frequent_left if row.n > RARE_SAMPLE_COUNT]
        self.hot = SidePredicates(
            self._test(
                [row for row in frequent_left if row.m > sample_size / num_buckets]
                + frequent_both
            ),
            self._test(
                [row for row in frequent_right if row.n > sample_size / num_buckets]
                + frequent_both
            ),
        )

        # A pair is sampled only if both its rows are. A side with no samples may still have rows.
        pair_budget = MAX_PAIRS_PER_ROW * sample_size * SAMPLE_FRACTION
        rare_pairs = sum(row.pairs for row in key_counts if not row.key)
        frequent_pairs = sum((row.m + 1) * (row.n + 1) for row in key_counts if row.key)
        if len(key_counts) == limit or rare_pairs > pair_budget:
            self.frequent = SidePredicates(lit(True), lit(True))
            self.crowded = lit(True)
        elif frequent_pairs > pair_budget:
            self.frequent = SidePredicates(
                self._test(frequent_left), self._test(frequent_right)
            )
            self.crowded = self._test(frequent_both)
        else:
            self.frequent = SidePredicates()
            self.crowded = None

    def _draw(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return sample counts ``m`` and ``n``: all rare keys combined, then each other ``key``."""
        hash_exprs = [
            f"{sql} AS hash_{position}" for position, sql in enumerate(self._hashes)
        ]
        left_sample, right_sample = (
            side.selectExpr(*self._keys)
            .sample(SAMPLE_FRACTION, seed)
            .selectExpr(*hash_exprs)
            for side, seed in ((left, 1), (right, 2**40))
        )
        key_expr = f"IF(greatest(m, n) > {RARE_SAMPLE_COUNT}, array(hash_0, hash_1), NULL) AS key"
        sum_exprs = ("sum(m) AS m", "sum(n) AS n", "sum(DOUBLE(m) * n) AS pairs")
        samples = left_sample.selectExpr("*", "true AS is_left").union(
            right_sample.selectExpr("*", "false AS is_left")
        )
        count_exprs = ("count_if(is_left) AS m", "count_if(NOT is_left) AS n")
        hash_counts = coalesce_summary(
            samples.groupBy("hash_0", "hash_1").agg(*map(expr, count_exprs))
        )
        key_counts = coalesce_summary(
            hash_counts.groupBy(expr(key_expr)).agg(*map(expr, sum_exprs))
        )
        return key_counts.orderBy(expr("key IS NOT NULL"), expr("-m - n"))

    def _test(self, key_counts: Sequence[Row]) -> Column | None:
        if not key_counts:
            return None
        hash_values = zip(self._hashes, zip(*(row.key for row in key_counts)))
        conditions = (
            f"{sql} IN ({', '.join(map(str, values))})" for sql, values in hash_values
        )
        return expr(" AND ".join(conditions))


def slice_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key."""
    return SLICES_PER_PARTITION * shuffle_partitions(spark)


def salt(df: DataFrame) -> Column:
    """Return a salt that spreads the rows of one key across partitions.

    The partition id separates identical rows. Unlike a random salt, this does not depend on row
    order, so a retried task sends each row to the same partition as before.
    """
    return expr(f"xxhash64(spark_partition_id(), {', '.join(map(quoted, df.columns))})")
