"""Random sampling to estimate pass rates, and deterministic stratified sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from tallybridge.model import MARA, SRC_MARA, TARGETS, Table
from tallybridge.operators.frames import union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.tally import pick_per_key
from tallybridge.plans.quality.standard import get_row_checks
from tallybridge.session import map_concurrently
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize


def sampled_pass_rates(
    spark: SparkSession, data_dir: str, sample_rows: int = 50_000, seed: int = 1
) -> DataFrame:
    """Estimate the completeness and validity pass rates from a random sample of each table.

    Rows are sampled uniformly. With 50,000 rows, a rate's standard error is at most 0.23 percentage
    points. Tables smaller than ``sample_rows`` are used in full.
    """
    inputs = Inputs(spark, data_dir)

    def estimate_pass_rates(table: Table) -> DataFrame:
        total = inputs[table].count()
        rates = [
            struct(
                lit(check.name).alias("check_name"),
                lit(total).cast("long").alias("total_records"),
                count("*").alias("sampled_records"),
                avg(when(check.rule.fails(), 0).otherwise(100)).alias("estimated_pct"),
            )
            for check in get_row_checks(table.name)
        ]
        columns = dict.fromkeys(
            check.rule.column for check in get_row_checks(table.name)
        )
        sample = (
            inputs[table]
            .select(*columns)
            .sample(sample_rows / max(total, sample_rows), seed)
        )
        return sample.agg(array(rates).alias("rates")).select(inline("rates"))

    return union_all(map_concurrently(spark, estimate_pass_rates, TARGETS))


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Draw a sample of source materials, stratified by type, that an auditor can reproduce by hand.

    Within a stratum, materials are ordered by the SHA-256 digest of ``salt`` followed by the
    material number. A material with several types is assigned to the minimum type. The sample
    weights sum to the number of materials.
    """
    inputs = Inputs(spark, data_dir)
    materials = inputs[SRC_MARA].filter("matnr IS NOT NULL")
    population = pick_per_key(materials, ["matnr"], F.min("mtart").alias("stratum"))
    # Spark pushes the row number limit down to each task, before the shuffle by stratum.
    digest_window = Window.partitionBy("stratum").orderBy(
        sha2(concat(lit(salt), "matnr"), 256)
    )
    selected = population.withColumn(
        "draw_order", row_number().over(digest_window)
    ).filter(col("draw_order") <= per_stratum)
    stratum_sizes = (
        population.groupBy("stratum").count().toDF("of_stratum", "stratum_size")
    )
    sample = materialize(
        selected.join(stratum_sizes, expr("stratum <=> of_stratum")).drop("of_stratum")
    )

    target_matches = lookup_join(
        inputs[MARA].select("matnr"), sample.select("matnr"), ["matnr"], "semi"
    )
    matched_keys = target_matches.distinct().withColumn("traced", lit(True))
    return sample.join(matched_keys, "matnr", "left").selectExpr(
        *sample.columns,
        f"stratum_size / least(stratum_size, {per_stratum:d}) AS sample_weight",
        "traced IS NOT NULL AS in_target",
    )
