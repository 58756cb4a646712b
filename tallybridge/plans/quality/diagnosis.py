"""Trace failed data quality checks to the affected records and their root causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tallybridge.functions.text import is_blank, plain_key
from tallybridge.model import MAKT, MARA, MARC, SRC_MARA, TARGETS, Table
from tallybridge.operators.checks import Check, failed_count
from tallybridge.operators.frames import union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.tally import pick_per_key, count_by_key
from tallybridge.plans.quality.standard import MATERIAL_CHECKS, get_row_checks
from tallybridge.plans.shared import SIDES, union_materials, padded_key_columns
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish
from tallybridge.sources.scratch import materialize

# Maps each defect origin to a material's (source, target) check results: 1 = failed, 0 = passed.
DEFECT_ORIGINS = {
    "inherited": (1, 1),
    "introduced": (0, 1),
    "mended": (1, 0),
    "clean": (0, 0),
}


def failed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every completeness and validity failure with the record's key and failing value."""
    inputs = Inputs(spark, data_dir)

    def build_failure_struct(table: Table, check: Check) -> Column:
        value = col(check.rule.column)
        is_text = check.rule.column in table.text_columns
        details = struct(
            lit(check.dimension).alias("dimension"),
            lit(check.name).alias("check_name"),
            *padded_key_columns(table),
            (value if is_text else lit(None).cast("string")).alias("text_value"),
            (lit(None).cast("double") if is_text else value).alias("weight_value"),
        )
        return when(check.rule.fails(), details)

    def find_failures(table: Table) -> DataFrame:
        checks = get_row_checks(table.name)
        failures = array_compact(
            array([build_failure_struct(table, check) for check in checks])
        )
        return inputs[table].filter(failed_count(checks) > 0).select(inline(failures))

    folder = output_folder(inputs, "failed_records", output_dir)
    return publish(union_all(map(find_failures, TARGETS)), folder, "failed_records")


def defect_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether material defects were inherited from the source or introduced by the load.

    For each check, counts the materials present on both sides by defect origin. A material fails
    on a side if any of its rows there fails.
    """
    # Encode each row's failed checks as a bitmask to keep the shuffled rows small.
    failure_bitmask = sum(
        when(check.rule.fails(), 1 << bit).otherwise(0)
        for bit, check in enumerate(MATERIAL_CHECKS)
    )
    side_bitmask_exprs = (
        f"bit_or(failures) FILTER (WHERE side = '{side}') AS {side}" for side in SIDES
    )
    matched_materials = (
        union_materials(Inputs(spark, data_dir))
        .select("matnr", "side", failure_bitmask.alias("failures"))
        .groupBy("matnr")
        .agg(*map(expr, side_bitmask_exprs))
        .dropna()
    )

    def build_origin_counts(bit: int, check: Check) -> Column:
        count_exprs = (
            f"count_if(getbit(source, {bit}) = {source_failed} AND getbit(target, {bit}) = {target_failed}) AS {origin}"
            for origin, (source_failed, target_failed) in DEFECT_ORIGINS.items()
        )
        return struct(lit(check.name).alias("check_name"), *map(expr, count_exprs))

    per_check = array(
        [build_origin_counts(bit, check) for bit, check in enumerate(MATERIAL_CHECKS)]
    )
    return matched_materials.agg(per_check.alias("per_check")).select(
        inline("per_check")
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the material numbers of orphaned description and plant rows, with the root cause.

    The cause is ``no_key``, ``key_format`` (the parent exists with a differently formatted key),
    ``parent_not_migrated`` or ``unknown``, whichever applies first.
    """
    inputs = Inputs(spark, data_dir)
    counts = count_by_key(
        ["matnr"],
        MAKT=inputs[MAKT],
        MARC=inputs[MARC],
        in_target=inputs[MARA],
        in_source=inputs[SRC_MARA],
    )
    orphans = materialize(
        counts.filter(
            "(matnr IS NULL OR in_target = 0) AND MAKT + MARC > 0"
        ).withColumn("plain", plain_key("matnr"))
    )
    normalized_keys = inputs[MARA].select(plain_key("matnr").alias("plain")).distinct()
    cause = expr("""CASE WHEN nvl(plain, '') = '' THEN 'no_key'
                WHEN respelled THEN 'key_format'
                WHEN in_source > 0 THEN 'parent_not_migrated'
                ELSE 'unknown' END""")
    return (
        lookup_join(
            orphans, normalized_keys.withColumn("respelled", lit(True)), ["plain"]
        )
        .unpivot(
            ["matnr", cause.alias("cause")],
            ["MAKT", "MARC"],
            "table_name",
            "orphan_rows",
        )
        .filter("orphan_rows > 0")
        .select("table_name", "matnr", "orphan_rows", "cause")
    )


def materials_without_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target materials that have no valid description or no plant."""
    inputs = Inputs(spark, data_dir)
    descriptions = inputs[MAKT].filter(~is_blank("maktx"))
    materials = inputs[MARA].filter("matnr IS NOT NULL")
    per_child = count_by_key(
        ["matnr", "child"],
        material_rows=materials.selectExpr("matnr", "STRING(NULL) AS child"),
        description_rows=descriptions.selectExpr("matnr", "spras AS child").dropna(),
        plant_rows=inputs[MARC].selectExpr("matnr", "werks AS child").dropna(),
    )
    counts = per_child.groupBy("matnr").agg(
        expr("sum(material_rows) AS material_rows"),
        expr("count_if(description_rows > 0) AS description_count"),
        expr("count_if(plant_rows > 0) AS plant_count"),
    )
    return counts.filter(
        "material_rows > 0 AND 0 IN (description_count, plant_count)"
    ).selectExpr(
        "matnr",
        "description_count",
        "plant_count",
        """CASE WHEN plant_count > 0 THEN 'no_description'
                WHEN description_count > 0 THEN 'no_plant'
                ELSE 'both' END AS gap""",
    )


def plant_hotspots(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top ``places`` material groups per plant, ranked by affected plant rows.

    A plant row is affected if it fails its own check, or if any row of its material fails one.
    """
    inputs = Inputs(spark, data_dir)
    materials = pick_per_key(
        inputs[MARA].select(
            "matnr", "matkl", failed_count(MATERIAL_CHECKS).alias("defects")
        ),
        ["matnr"],
        F.min("matkl").alias("matkl"),
        F.max("defects").alias("defects"),
    ).dropna()
    plant_rows = (
        inputs[MARC]
        .dropna(subset=MARC.key)
        .select(*MARC.key, failed_count(get_row_checks(MARC.name)).alias("own_defects"))
    )
    # Spark applies the rank limit within each task, before rows are shuffled by plant.
    rank_window = Window.partitionBy("werks").orderBy(desc("affected_rows"), "matkl")
    return (
        lookup_join(plant_rows, materials, ["matnr"], "inner")
        .groupBy("werks", "matkl")
        .agg(
            expr("count_if(defects + own_defects > 0) AS affected_rows"),
            count("*").alias("plant_rows"),
        )
        .filter("affected_rows > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("werks", "place", "matkl", "affected_rows", "plant_rows")
    )
