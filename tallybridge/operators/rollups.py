"""Pass rates per check, per dimension and overall, for any DataFrame with the scorecard schema.

Each rate is a ratio of summed counts, so checks are weighted by the number of records they cover. A
scorecard has only one row per check, so unpartitioned windows are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, rank, row_number

from tallybridge.functions.rates import band, pass_rate, status_from_count
from tallybridge.operators.checks import COUNT_COLUMNS
from tallybridge.operators.frames import sum_columns


def by_check(scorecard: DataFrame) -> DataFrame:
    """Return each check with its pass rate and status, ordered by dimension and name."""
    return scorecard.select(
        "*",
        pass_rate().alias("pass_rate_pct"),
        concat_ws(" / ", "failed_records", "total_records").alias("failed_of_total"),
        status_from_count("failed_records").alias("status"),
        row_number()
        .over(Window.orderBy("dimension", "check_name"))
        .alias("sort_order"),
    ).orderBy("sort_order")


def by_dimension(scorecard: DataFrame) -> DataFrame:
    """Return each dimension's total counts, pass rate and band, lowest pass rate first."""
    return (
        scorecard.groupBy("dimension")
        .agg(*sum_columns(*COUNT_COLUMNS))
        .withColumn("pass_rate_pct", pass_rate())
        .withColumn("band", band("pass_rate_pct"))
        .withColumn("worst_rank", rank().over(Window.orderBy("pass_rate_pct")))
        .orderBy("worst_rank", "dimension")
    )


def overall(scorecard: DataFrame) -> DataFrame:
    """Return one row with the total counts and pass rate across all checks."""
    return scorecard.agg(*sum_columns(*COUNT_COLUMNS)).withColumn(
        "overall_quality_pct", pass_rate()
    )


def at_all_levels(scorecard: DataFrame) -> DataFrame:
    """Add the check-level, dimension-level and overall pass rates to each check."""

    def pass_rate_over(window: WindowSpec) -> Column:
        return pass_rate(*(F.sum(name).over(window) for name in COUNT_COLUMNS))

    return scorecard.withColumns(
        {
            "pass_rate_pct": pass_rate(),
            "dimension_pct": pass_rate_over(Window.partitionBy("dimension")),
            "overall_pct": pass_rate_over(Window.partitionBy()),
        }
    )
