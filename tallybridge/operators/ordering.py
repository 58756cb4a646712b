"""Successors, consecutive runs and medians, without sorting an entire group in a single task.

Rows are range-partitioned on the full sort key, so a large group spans many partitions. Each
partition is processed independently, and results are combined using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallybridge.sources.scratch import materialize


def _with_range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_range``.

    Spark resamples the range boundaries in every job, so any derived DataFrame must be
    materialized before it is reused.
    """
    return df.repartitionByRange(*order).withColumn("_range", spark_partition_id())


def sum_before(column: Column | str, window: WindowSpec) -> Column:
    """Return the running sum over the window's preceding rows, or 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding), lit(0))


def with_successor(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``successor``, the next row's ``group`` and ``order``; null for a group's last row."""
    sort_key = struct(*group, *order)
    partition_window = Window.partitionBy("_range").orderBy(*group, *order)
    partitioned = materialize(
        _with_range_partition(df, [*group, *order]).select(
            "*",
            lead(sort_key).over(partition_window).alias("_next"),
            (row_number().over(partition_window) == 1).alias("_opens_range"),
        )
    )
    # One row per partition, so it is safe to sort in one task and to broadcast.
    boundaries = partitioned.filter("_opens_range").select(
        "_range", lead(sort_key).over(Window.orderBy("_range")).alias("_opens_next")
    )
    next_key = coalesce("_next", "_opens_next")
    in_same_group = struct(*(next_key[name] for name in group)) == struct(*group)
    return partitioned.join(broadcast(boundaries), "_range").select(
        *df.columns, when(in_same_group, next_key).alias("successor")
    )


def find_runs(
    df: DataFrame,
    order: Sequence[str],
    in_run: Column,
    group: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Find each group's maximal runs of consecutive rows matching ``in_run`` (gaps and islands).

    ``order`` must be unique within a group. Each result row has the run's ``group``, ``length`` and
    total ``weight``, plus three rows as structs: ``first``, ``last`` and ``next``. ``next`` is the
    row immediately after the run, or null if there is none.
    """
    is_member = col("_member")
    other_columns = [name for name in df.columns if name not in (*group, *order)]
    partition_window = Window.partitionBy("_range").orderBy(*group, *order)
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A run and the row after it are preceded by the same number of gaps (non-matching rows).
    with_gap_counts = _with_range_partition(
        df.withColumn("_member", in_run), [*group, *order]
    ).select(
        *group,
        "_range",
        "_member",
        struct(*order, *other_columns).alias("_row"),
        (lit(1) if weight is None else weight).alias("_weight"),
        sum_before((~is_member).cast("long"), partition_window).alias("_gaps_before"),
        count_if(~is_member).over(full_window).alias("_gaps_in_range"),
        lag(is_member, default=True).over(partition_window).alias("_may_end_run"),
    )
    partial_runs = materialize(
        with_gap_counts.filter("_member OR _may_end_run")
        .groupBy("_range", "_gaps_in_range", "_gaps_before", *group)
        .agg(
            expr("min(_row) FILTER (WHERE _member) AS first"),
            expr("max(_row) FILTER (WHERE _member) AS last"),
            expr("min(_row) FILTER (WHERE NOT _member) AS next"),
            expr("count_if(_member) AS length"),
            expr("sum(_weight) FILTER (WHERE _member) AS weight"),
        )
    )

    # One row per shuffle partition, so it is safe to sort in one task and to broadcast.
    offsets = (
        partial_runs.select("_range", "_gaps_in_range")
        .distinct()
        .select(
            "_range",
            sum_before("_gaps_in_range", Window.orderBy("_range")).alias("_offset"),
        )
    )
    return (
        partial_runs.join(broadcast(offsets), "_range")
        .groupBy(*group, expr("_offset + _gaps_before AS _run"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("next").alias("next"),
            F.sum("length").alias("length"),
            F.sum("weight").alias("weight"),
        )
        .filter("length > 0")
        .drop("_run")
    )


def lower_median(df: DataFrame, group: str, value_column: str) -> DataFrame:
    """Return each non-null group's ``group_rows`` (n) and exact ``median``, at rank ceil(n/2)."""
    value_counts = (
        df.select(group, value_column).dropna().groupBy(group, value_column).count()
    )
    partitioned = materialize(
        _with_range_partition(value_counts, [group, value_column])
    )

    # A group has at most one row per shuffle partition here.
    group_window = Window.partitionBy(group)
    median_partitions = (
        partitioned.groupBy(group, "_range")
        .agg(F.sum("count").alias("_rows"))
        .withColumn("group_rows", F.sum("_rows").over(group_window))
        .withColumn("_before", sum_before("_rows", group_window.orderBy("_range")))
        .withColumn("_wanted", expr("(group_rows + 1) DIV 2 - _before"))
        .filter("_wanted BETWEEN 1 AND _rows")
        .select(group, "_range", "group_rows", "_wanted")
    )
    return (
        partitioned.join(median_partitions, [group, "_range"])
        .withColumn("_before", sum_before("count", group_window.orderBy(value_column)))
        .filter("_wanted - _before BETWEEN 1 AND count")
        .select(group, col(value_column).alias("median"), "group_rows")
    )
