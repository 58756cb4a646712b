"""Cleanse and deduplicate the target tables, preserving every rejected row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from tallybridge.model import KNA1, MAKT, MARA, MARC, Table
from tallybridge.operators.checks import failed_count
from tallybridge.operators.frames import all_not_null, labelled, union_all
from tallybridge.operators.joins import lookup_join, with_size_statistics
from tallybridge.operators.repeats import mark_duplicate_keys
from tallybridge.operators.tally import (
    collapse_duplicates,
    expand_duplicates,
    pick_per_key,
)
from tallybridge.plans.quality.standard import (
    COMPLETENESS,
    MATERIAL_CHECKS,
    VALIDITY,
    get_row_checks,
)
from tallybridge.session import map_concurrently
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish, publish_partitioned

CLEAN, QUARANTINE = "clean", "quarantine"
OUTCOME_BY_FAILED_DIMENSION = {COMPLETENESS: "incomplete", VALIDITY: "invalid"}


def with_cleansing_outcome(
    df: DataFrame, table: Table, parents: DataFrame | None = None
) -> DataFrame:
    """Add an ``outcome`` column. For a child table, pass the clean materials as ``parents``."""
    flagged = mark_duplicate_keys(df, table.key)
    outcome = when(~all_not_null(table.key), "no_key")
    for dimension, label in OUTCOME_BY_FAILED_DIMENSION.items():
        for check in get_row_checks(table.name):
            if check.dimension == dimension:
                outcome = outcome.when(check.rule.fails(), label)
    outcome = outcome.when(col("is_repeated"), "duplicate")
    if parents is not None:
        parent_keys = parents.selectExpr("matnr", "true AS has_parent")
        flagged = lookup_join(flagged, parent_keys, ["matnr"], sampled=df)
        outcome = outcome.when(isnull("has_parent"), "orphan")
    return flagged.select(*table.columns, outcome.otherwise(CLEAN).alias("outcome"))


def clean_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each target table into rows that pass every target check and quarantined rows.

    A row's outcome is the first match among ``no_key``, ``incomplete``, ``invalid``, ``duplicate``
    and ``orphan`` (no clean parent material), otherwise ``clean``. Rows are written unchanged to
    ``<table>/zone=clean`` and ``<table>/zone=quarantine``. Returns row counts by table and outcome.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "clean_and_quarantine", output_dir)
    zone = when(col("outcome") == CLEAN, CLEAN).otherwise(QUARANTINE)

    def cleanse_table(table: Table, parents: DataFrame | None = None) -> DataFrame:
        routed = with_cleansing_outcome(inputs[table], table, parents).withColumn(
            "zone", zone
        )
        written = publish_partitioned(
            routed, folder, table.name, "zone", (CLEAN, QUARANTINE)
        )
        return labelled(written, table_name=table.label)

    materials, customers = map_concurrently(spark, cleanse_table, (MARA, KNA1))
    parents = materials.filter(col("zone") == CLEAN)
    children = map_concurrently(
        spark, lambda table: cleanse_table(table, parents), (MAKT, MARC)
    )
    outcomes = (
        df.select("table_name", "outcome") for df in (materials, *children, customers)
    )
    return collapse_duplicates(union_all(outcomes), "row_count")


def select_best_rows(materials: DataFrame) -> DataFrame:
    """Return the row with the fewest failed checks for each material.

    Adds ``failed_checks`` and ``rows_dropped``. Ties are broken by the smallest values in column
    order, nulls last, so the result does not depend on row order.
    """
    sort_keys = [failed_count(MATERIAL_CHECKS).alias("failed_checks")]
    for column in MARA.attributes:
        sort_keys += [expr(f"{column} IS NULL AS no_{column}"), column]
    best_rows = pick_per_key(
        materials.filter("matnr IS NOT NULL"),
        ["matnr"],
        F.min(struct(*sort_keys)).alias("best"),
        expr("count(*) - 1 AS rows_dropped"),
    )
    attribute_columns = (f"best.{column}" for column in MARA.attributes)
    return best_rows.select(
        "matnr", *attribute_columns, "best.failed_checks", "rows_dropped"
    )


def dedupe_materials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate materials by key, keeping each material's best row unchanged.

    The table is written as ``mara.parquet``. Dropped duplicates and rows with a null key go to
    ``set_aside`` with a ``reason``, so the two outputs together contain exactly the input rows.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "dedupe_materials", output_dir)
    deduplicated = publish(
        select_best_rows(inputs[MARA]), folder, f"{MARA.name}.parquet"
    )

    attributes = struct(MARA.attributes)
    survivors = with_size_statistics(
        deduplicated.filter("rows_dropped > 0").select(
            "matnr", attributes.alias("survivor")
        )
    )
    drop_candidates = (
        lookup_join(inputs[MARA], survivors, ["matnr"])
        .filter("matnr IS NULL OR survivor IS NOT NULL")
        .select(
            *MARA.columns, attributes.eqNullSafe(col("survivor")).alias("is_survivor")
        )
    )
    dropped = collapse_duplicates(drop_candidates, "copies").selectExpr(
        *MARA.columns,
        "IF(matnr IS NULL, 'no_key', 'duplicate') AS reason",
        "copies - INT(is_survivor) AS copies",
    )
    publish(expand_duplicates(dropped, "copies"), folder, "set_aside")
    return deduplicated
