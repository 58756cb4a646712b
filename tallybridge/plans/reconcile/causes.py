"""Break down missing and mismatched source materials by creation month and attribute."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
)

from tallybridge.functions.dates import is_iso_date
from tallybridge.functions.numbers import to_wide_decimal
from tallybridge.functions.rates import pass_rate
from tallybridge.model import MARA, SRC_MARA
from tallybridge.operators.frames import sum_columns
from tallybridge.operators.joins import lookup_join
from tallybridge.plans.shared import with_migration_outcome
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

SLICE_COLUMNS = ("mtart", "mbrsh", "matkl", "meins")


def by_creation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report material migration completeness per creation month and cumulatively.

    Rows without a valid ``YYYY-MM-DD`` date get a null month and are excluded from running totals.
    """
    inputs = Inputs(spark, data_dir)
    month = when(is_iso_date(col("ersda")), substring("ersda", 1, len("YYYY-MM")))
    source_df = inputs[SRC_MARA].select("matnr", month.alias("created_month"))
    target_keys_df = (
        inputs[MARA].select("matnr").distinct().withColumn("arrived", lit(True))
    )
    # This window stays small: it holds one row per calendar month.
    running_window = Window.partitionBy(isnull("created_month")).orderBy(
        "created_month"
    )
    cumulative_pct = pass_rate(
        F.sum("source_rows").over(running_window),
        F.sum("missing_rows").over(running_window),
    )
    return (
        lookup_join(source_df, target_keys_df, ["matnr"])
        .groupBy("created_month")
        .agg(
            count("*").alias("source_rows"),
            expr("count_if(arrived IS NULL) AS missing_rows"),
        )
        .withColumn("arrived_pct", pass_rate("source_rows", "missing_rows"))
        .withColumn("cumulative_pct", when(isnotnull("created_month"), cumulative_pct))
    )


def defect_slices(
    spark: SparkSession, data_dir: str, min_rows: int = 10, min_lift: float = 1.5
) -> DataFrame:
    """Find attribute values and value pairs with an elevated migration defect rate.

    A slice is listed if it has at least ``min_rows`` source rows and its defect rate (missing rows
    or weight mismatches) is at least ``min_lift`` times the overall rate. Columns outside a slice's
    grouping set are null.
    """
    inputs = Inputs(spark, data_dir)
    source_df = inputs[SRC_MARA].select("matnr", "ntgew", *SLICE_COLUMNS)
    base_counts_df = materialize(
        with_migration_outcome(source_df, inputs)
        .groupBy(*SLICE_COLUMNS)
        .agg(
            count("*").alias("source_rows"),
            count_if("is_defective").alias("defective_rows"),
        )
    )
    sum_exprs = sum_columns("source_rows", "defective_rows")
    total_rows, total_defective = base_counts_df.agg(*sum_exprs).first()

    grouping_sets = [
        list(columns)
        for size in (1, 2)
        for columns in combinations(SLICE_COLUMNS, size)
    ]
    has_null_group_key = " OR ".join(
        f"(grouping({c}) = 0 AND {c} IS NULL)" for c in SLICE_COLUMNS
    )
    observed = to_wide_decimal("defective_rows") * total_rows
    expected = to_wide_decimal("source_rows") * total_defective
    lift_threshold = Fraction(str(min_lift))
    return (
        base_counts_df.groupingSets(grouping_sets, *SLICE_COLUMNS)
        .agg(*sum_exprs, expr(f"{has_null_group_key} AS fixes_null"))
        .filter(
            f"NOT fixes_null AND source_rows >= {min_rows:d} AND defective_rows > 0"
        )
        .filter(
            observed * lift_threshold.denominator >= expected * lift_threshold.numerator
        )
        .drop("fixes_null")
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
    )
