"""Approximate table statistics from sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from tallybridge.functions.numbers import is_finite
from tallybridge.model import MARC, TARGETS, Table
from tallybridge.operators.bloom import build_bloom_filter, filter_definitely_absent
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.plans.shared import SIDES, union_materials
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish

# A HyperLogLog sketch with 2^16 registers has a standard error of 0.4%.
LOG_REGISTERS = 16
# A frequent-items sketch of this size has a count error below 0.1% of the rows, in any row order.
TRACKED_VALUES = 4096
# Midpoint between the frequency that must be reported (1%) and the lowest that may be (0.5%).
HOT_SHARE = 0.0075
PERCENTILES = (1, 25, 50, 75, 99)
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000
MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Return a grouping key for partial merges, so that no single task merges every sketch."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts and overlap for source and target, shuffling only sketches."""
    inputs = Inputs(spark, data_dir)

    def estimate_cardinalities(table: Table) -> DataFrame:
        sketches = union_all(
            df.dropna(subset=table.key)
            .select(xxhash64(*table.key).alias("key"), _merge_group())
            .groupBy("merge_group")
            .agg(
                hll_sketch_agg("key", LOG_REGISTERS).alias("sketch"),
                lit(side).alias("side"),
            )
            for side, df in zip(SIDES, inputs.both_sides(table))
        )
        estimate_sql = "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {}))"
        return sketches.selectExpr(
            estimate_sql.format("side = 'source'") + " AS source_keys",
            estimate_sql.format("side = 'target'") + " AS target_keys",
            estimate_sql.format("true") + " AS union_keys",
        )

    overlap_sql = "greatest(0, least(source_keys, target_keys, source_keys + target_keys - union_keys))"
    estimates = union_all(
        labelled(estimate_cardinalities(table), table_name=table.label)
        for table in TARGETS
    )
    return estimates.withColumn("shared_keys", expr(overlap_sql))


def missing_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find plant rows missing from the target, using only a Bloom filter of the target's keys.

    The filter, written as ``target_keys``, takes about two bytes per target row and is all that
    the source side needs. Every reported key is definitely missing, but about one missing key in
    1000 goes undetected.
    """
    inputs = Inputs(spark, data_dir)
    source, target = (df.select(*MARC.key).dropna() for df in inputs.both_sides(MARC))
    folder = output_folder(inputs, "missing_screen", output_dir)
    bloom_filter = publish(
        build_bloom_filter(target, MARC.key, inputs[MARC].count()),
        folder,
        "target_keys",
    )
    return collapse_duplicates(
        filter_definitely_absent(source, MARC.key, bloom_filter), "source_rows"
    )


def weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target weight distributions per material type, without joining records.

    Each percentile is one of the group's finite weights, with a rank error of at most 0.1%.
    """
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        union_materials(Inputs(spark, data_dir))
        .withColumn("ntgew", when(is_finite("ntgew"), col("ntgew")))
        .groupBy("side", "mtart")
        .agg(
            count("ntgew").alias("weight_count"),
            percentile_approx("ntgew", fractions, PERCENTILE_ACCURACY).alias("weight"),
            lit(list(PERCENTILES)).alias("percentile"),
        )
        .select(
            "side", "mtart", "weight_count", inline(arrays_zip("percentile", "weight"))
        )
        .select("side", "mtart", "percentile", "weight_count", "weight")
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot material and plant keys in the plant table, a symptom of a load stuck in a loop.

    Every value in at least 1% of a column's non-null rows is reported, and none below 0.5%.
    """
    plant_rows = Inputs(spark, data_dir)[MARC]
    merge_sql = f"approx_top_k_combine(sketch, {TRACKED_VALUES})"
    return union_all(
        plant_rows.filter(isnotnull(column))
        .select(column, _merge_group())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {TRACKED_VALUES}) AS sketch"),
            count("*").alias("group_rows"),
        )
        .groupBy(lit(column.upper()).alias("column_name"))
        .agg(
            expr(
                f"approx_top_k_estimate({merge_sql}, {int(2 / HOT_SHARE)}) AS commonest"
            ),
            F.sum("group_rows").alias("total_rows"),
        )
        .selectExpr(
            "column_name",
            "inline(commonest) AS (key_value, estimated_rows)",
            "total_rows",
        )
        .filter(col("estimated_rows") >= HOT_SHARE * col("total_rows"))
        for column in MARC.key
    )
