"""The standard scorecard and its rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping_id, lit

from tallybridge.functions.rates import band, pass_rate
from tallybridge.model import MARA, MASTER_TABLES, SOURCE_OF
from tallybridge.operators import rollups
from tallybridge.operators.checks import Check, count_failures, failed_count, labels_at
from tallybridge.operators.frames import literal_frame, sum_columns, union_all
from tallybridge.plans.quality.standard import (
    CONSISTENCY,
    MATERIAL_CHECKS,
    STANDARD_CHECKS,
    score_inputs,
)
from tallybridge.plans.shared import SIDES
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish

SCORECARD_VIEW = "DQ_SCORECARD"


def scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Run the standard checks and publish one row per check as the view DQ_SCORECARD.

    The view reads the persisted results, so querying it does not rescan the inputs. Pass ``checks``
    to override the default set of checks.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "scorecard", output_dir)
    published_df = publish(score_inputs(inputs, checks), folder, "checks")
    published_df.createOrReplaceTempView(SCORECARD_VIEW)
    return published_df


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's pass rate, status and sort order in the report's checks table.

    A check with any failure is not ``ok``, even if its rate rounds to 100.0.
    """
    return rollups.by_check(score_inputs(Inputs(spark, data_dir)))


def dimension_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checks into a pass rate and traffic-light band per dimension, worst first."""
    return rollups.by_dimension(score_inputs(Inputs(spark, data_dir)))


def overall_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all checks into one score, counting each record once per check applied to it."""
    return rollups.overall(score_inputs(Inputs(spark, data_dir)))


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the target's checks on both source and target to show what needs cleansing."""
    inputs = Inputs(spark, data_dir)
    checks = [check for check in STANDARD_CHECKS if check.dimension != CONSISTENCY]
    source_by_target = {
        target.name: source.name for target, source in SOURCE_OF.items()
    }
    # Each check yields two adjacent rules: source at the even index, target at the odd index.
    rules = [
        rule
        for check in checks
        for rule in (check.rule.moved_to(source_by_target), check.rule)
    ]
    agg_exprs = (
        f"sum({metric}_records) FILTER (WHERE rule % 2 = {parity}) AS {side}_{metric}"
        for parity, side in enumerate(SIDES)
        for metric in ("total", "failed")
    )
    dimension, check_name, _ = labels_at(col("check"), checks)
    return (
        count_failures(
            rules, {table.name: inputs.typed(table) for table in MASTER_TABLES}
        )
        .groupBy(expr("rule DIV 2 AS check"))
        .agg(*map(expr, agg_exprs))
        .select(
            dimension,
            check_name,
            "source_total",
            "source_failed",
            pass_rate("source_total", "source_failed").alias("source_pct"),
            "target_total",
            "target_failed",
            pass_rate("target_total", "target_failed").alias("target_pct"),
        )
    )


def scores_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the material score down by industry, by material group and by both.

    Null is treated as a separate segment. Each level sums to the ``all`` row, which is present
    even for empty input.
    """
    levels = ("industry_group", "industry", "group", "all")
    sum_exprs = sum_columns("material_rows", "clean_rows", "failed_records")
    base_counts_df = (
        Inputs(spark, data_dir)[MARA]
        .withColumn("failed", failed_count(MATERIAL_CHECKS))
        .groupBy("mbrsh", "matkl")
        .agg(
            count("*").alias("material_rows"),
            expr("count_if(failed = 0) AS clean_rows"),
            F.sum("failed").alias("failed_records"),
        )
    )
    level = lit(list(levels))[grouping_id().cast("int")]
    segments_df = base_counts_df.cube("mbrsh", "matkl").agg(
        level.alias("segment_level"), *sum_exprs
    )
    total_placeholder_df = literal_frame(spark, [("all",)], "segment_level string")
    return (
        union_all([segments_df, total_placeholder_df], fill_missing=True)
        .groupBy("segment_level", "mbrsh", "matkl")
        .agg(*sum_exprs)
        .withColumn(
            "pass_rate_pct", pass_rate(col("material_rows") * len(MATERIAL_CHECKS))
        )
        .withColumn("band", band("pass_rate_pct"))
    )
