"""Reconciliation without key matching: control totals, checksums and full-row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from tallybridge.functions.hashes import checksum
from tallybridge.functions.numbers import is_finite
from tallybridge.model import MARA, MARC
from tallybridge.operators.frames import literal_frame, sum_columns, union_all
from tallybridge.operators.tally import count_by_key
from tallybridge.plans.shared import SIDES, union_materials
from tallybridge.sources.inputs import Inputs

# Number of trailing characters dropped from a material number to get its key range.
RANGE_DIGITS = 2


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and total net weight per material type, with a grand total for sign-off.

    Null and infinite weights are excluded from the sums. The grand total row is always present.
    """
    agg_exprs = {f"{side}_rows": f"count_if(side = '{side}')" for side in SIDES}
    agg_exprs |= {
        f"{side}_weight": f"sum(IF(side = '{side}', ntgew, 0))" for side in SIDES
    }
    type_totals_df = (
        union_materials(Inputs(spark, data_dir))
        .withColumn("ntgew", when(is_finite("ntgew"), col("ntgew")))
        .groupBy("mtart")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    rollup_input_df = type_totals_df.selectExpr(
        "explode(array(false, true)) AS is_total", "*"
    )
    empty_total_df = literal_frame(spark, [(True,)], "is_total boolean")
    return (
        union_all([rollup_input_df, empty_total_df], fill_missing=True)
        .groupBy("is_total", expr("IF(is_total, NULL, mtart) AS mtart"))
        .agg(*sum_columns(*agg_exprs))
    )


def compute_range_checksums(materials_df: DataFrame) -> DataFrame:
    """Compute one side's ``row_count`` and ``checksum`` per ``key_range``; weights must be numeric."""
    key_range = expr(f"left(matnr, length(matnr) - {RANGE_DIGITS}) AS key_range")
    return materials_df.groupBy(key_range).agg(
        count("*").alias("row_count"), checksum(MARA.columns).alias("checksum")
    )


def range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums per material number range to locate differences without transferring rows.

    Each side's checksums depend only on its own rows, so remote systems can compute them separately.
    """
    source_df, target_df = (
        compute_range_checksums(df).toDF(
            f"{side}_range", f"{side}_rows", f"{side}_checksum"
        )
        for side, df in zip(SIDES, Inputs(spark, data_dir).both_sides(MARA))
    )
    return source_df.join(
        target_df, expr("source_range <=> target_range"), "full"
    ).selectExpr(
        "nvl(source_range, target_range) AS key_range",
        "nvl(source_rows, 0) AS source_rows",
        "nvl(target_rows, 0) AS target_rows",
        "source_checksum",
        "target_checksum",
        "NOT source_checksum <=> target_checksum AS differs",
    )


def row_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the plant tables as multisets of rows to find missing, modified or duplicated rows."""
    source_df, target_df = Inputs(spark, data_dir).both_sides(MARC)
    return (
        count_by_key(MARC.columns, source_count=source_df, target_count=target_df)
        .withColumn("surplus", expr("target_count - source_count"))
        .filter("surplus != 0")
    )
