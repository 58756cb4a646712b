"""Pairing source and target rows by join key.

Duplicate keys cause fan-out: m source rows and n target rows produce m * n pairs. For frequent
keys, identical rows are therefore deduplicated and counted first, and each joined row carries the
number of pairs it represents. All other rows are joined directly, in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from tallybridge.operators.columns import unpivot_columns, aggregate_per_column
from tallybridge.operators.frames import all_not_null, labelled, sum_columns, union_all
from tallybridge.operators.joins import skew_join, lookup_join
from tallybridge.operators.skew import KeySample
from tallybridge.operators.tally import (
    collapse_duplicates,
    expand_duplicates,
    count_by_key,
)

VALUE_PAIR = ("column_name", "source_value", "target_value")


def find_unmatched_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key contains a null or is missing from ``other``, keeping duplicates."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "anti")


class RowPairs:
    """Source and target row pairs with equal, non-null keys.

    Non-key column names must differ between the sides. With ``keep_unpaired``, each unmatched
    source row produces one pair with null target columns (a left join).
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        keys: Sequence[str],
        keep_unpaired: bool = False,
    ) -> None:
        self._keys = keys
        self._how = "left" if keep_unpaired else "inner"
        keys_not_null = all_not_null(keys)
        self._sides = [
            source if keep_unpaired else source.filter(keys_not_null),
            target.filter(keys_not_null),
        ]
        self._sample = KeySample(keys, *self._sides)

    def counted(self) -> DataFrame:
        """Return the joined rows, each with the number of ``pairs`` it represents."""
        return self._pair(*self._sides)

    def split(self) -> tuple[DataFrame, list[DataFrame]]:
        """Return ``counted`` without keys frequent on both sides, plus those keys' unjoined rows.

        The second element is ``[source, target]``, or empty if there are no such keys. It is for
        callers that can compute their metrics from these rows without a many-to-many join.
        """
        is_frequent_on_both = self._sample.crowded
        if is_frequent_on_both is None:
            return self.counted(), []
        pairs = self._pair(*(side.filter(~is_frequent_on_both) for side in self._sides))
        return pairs, [side.filter(is_frequent_on_both) for side in self._sides]

    def listed(self, condition: Column) -> DataFrame:
        """Return one row per pair that satisfies ``condition``."""
        filtered = self.counted().filter(condition)
        if all(predicate is None for predicate in self._sample.frequent):
            return filtered.drop("pairs")
        return expand_duplicates(filtered, "pairs")

    def _pair(self, source: DataFrame, target: DataFrame) -> DataFrame:
        frequent = self._sample.frequent
        joined = skew_join(
            _collapse_frequent_keys(source, frequent.left, "_m"),
            _collapse_frequent_keys(target, frequent.right, "_n"),
            self._keys,
            self._sample.hot,
            self._how,
        )
        return joined.withColumn("pairs", expr("_m * nvl(_n, 1)")).drop("_m", "_n")


class ColumnPairs:
    """Column-level comparison of source and target rows with equal, non-null keys.

    A single row-level join serves all columns. Keys that are frequent on both sides would pair
    every combination of values with every other, so their columns are compared one at a time.
    Results report the upper-cased column name in ``column_name``.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
    ) -> None:
        self._keys, self._columns = keys, columns
        prefixed = (
            side.selectExpr(*keys, *(f"{name} AS {prefix}_{name}" for name in columns))
            for side, prefix in ((source, "s"), (target, "t"))
        )
        self._whole_rows, frequent_key_dfs = RowPairs(*prefixed, keys).split()
        self._crowded = [side.toDF(*keys, *columns) for side in frequent_key_dfs]

    def changes(self) -> DataFrame:
        """Return each key's differing ``source_value`` and ``target_value``; may have duplicates."""
        any_change = " OR ".join(f"NOT s_{name} <=> t_{name}" for name in self._columns)
        value_pairs = self._by_column(self._whole_rows.filter(any_change), self._keys)
        return value_pairs.filter("NOT source_value <=> target_value")

    def transitions(self) -> DataFrame:
        """Count the ``pairs`` for each column, ``source_value`` and ``target_value``."""
        value_columns = [
            f"{prefix}_{name}" for name in self._columns for prefix in "st"
        ]
        combinations = self._whole_rows.groupBy(value_columns).agg(
            *sum_columns("pairs")
        )
        return (
            self._by_column(combinations, ["pairs"])
            .groupBy(*VALUE_PAIR)
            .agg(*sum_columns("pairs"))
        )

    def agreement(self) -> DataFrame:
        """Return source-to-target agreement counts for each column.

        ``total_records`` counts all pairs, ``failed_records`` those with two different non-null
        values, and ``one_side_null`` those where exactly one value is null.
        """

        def build_metric_exprs(column: str) -> list[str]:
            source_col = f"s_{column}"
            target_col = f"t_{column}"
            return [
                "nvl(sum(pairs), 0) AS total_records",
                f"nvl(sum(IF({source_col} != {target_col}, pairs, 0)), 0) AS failed_records",
                f"nvl(sum(IF(isnull({source_col}) != isnull({target_col}), pairs, 0)), 0) AS one_side_null",
            ]

        counts = aggregate_per_column(
            self._whole_rows, self._columns, build_metric_exprs
        )
        if not self._crowded:
            return counts
        partial_counts = [counts, *map(self._crowded_agreement, self._columns)]
        return (
            union_all(partial_counts)
            .groupBy("column_name")
            .agg(*sum_columns(*counts.columns[1:]))
        )

    def _by_column(self, row_pairs: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Unpivot to one row per pair and string column, including keys frequent on both sides."""
        stack_args = ", ".join(
            f"'{name.upper()}', s_{name}, t_{name}" for name in self._columns
        )
        stack_expr = (
            f"stack({len(self._columns)}, {stack_args}) AS ({', '.join(VALUE_PAIR)})"
        )
        value_pairs = row_pairs.selectExpr(*id_columns, stack_expr)
        if not self._crowded:
            return value_pairs
        sides = (
            unpivot_columns(side, self._columns, name, self._keys)
            for side, name in zip(self._crowded, ("source_value", "target_value"))
        )
        frequent_key_pairs = RowPairs(*sides, [*self._keys, "column_name"]).counted()
        return value_pairs.unionByName(frequent_key_pairs.select(value_pairs.columns))

    def _crowded_agreement(self, column: str) -> DataFrame:
        """Compute one column's agreement from each side's value counts, without a join."""
        source, target = self._crowded
        per_key = (
            count_by_key([*self._keys, column], m=source, n=target)
            .withColumn("filled", isnotnull(column).cast("int"))
            .groupBy(*self._keys)
            .agg(
                expr("sum(m * filled) AS m_filled"),
                expr("sum(n * filled) AS n_filled"),
                expr("sum(m * (1 - filled)) AS m_null"),
                expr("sum(n * (1 - filled)) AS n_null"),
                expr("sum(m * n * filled) AS alike"),
            )
        )
        counts = per_key.selectExpr(
            "sum((m_filled + m_null) * (n_filled + n_null)) AS total_records",
            "sum(m_filled * n_filled - alike) AS failed_records",
            "sum(m_filled * n_null + m_null * n_filled) AS one_side_null",
        )
        return labelled(counts, column_name=column.upper())


def _collapse_frequent_keys(
    df: DataFrame, is_frequent: Column | None, count_column: str
) -> DataFrame:
    """Deduplicate rows with frequent keys, counting them in ``count_column`` (1 for other rows)."""
    if is_frequent is None:
        return df.selectExpr("*", f"1L AS {count_column}")
    infrequent_df = df.filter(~is_frequent).selectExpr("*", f"1L AS {count_column}")
    return infrequent_df.unionByName(
        collapse_duplicates(df.filter(is_frequent), count_column)
    )
