"""Key-based reconciliation: matched, missing and extra keys.

Keys are compared exactly: case, spaces and leading zeros matter, and an empty string is a valid key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, lit

from tallybridge.functions.rates import pass_rate
from tallybridge.functions.text import plain_key
from tallybridge.model import (
    KNA1,
    MAKT,
    MARA,
    MARC,
    SOURCE_OF,
    SRC_MARA,
    TARGETS,
    Table,
)
from tallybridge.operators.frames import all_not_null, labelled, union_all
from tallybridge.operators.joins import skew_join, lookup_join
from tallybridge.operators.ordering import find_runs, sum_before
from tallybridge.operators.tally import count_by_key
from tallybridge.plans.shared import padded_key_columns
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish
from tallybridge.sources.scratch import materialize


def key_counts(inputs: Inputs, table: Table) -> DataFrame:
    """Count ``source_rows`` and ``target_rows`` per key, excluding keys with a null column."""
    counts_df = count_by_key(
        table.key, source_rows=inputs[SOURCE_OF[table]], target_rows=inputs[table]
    )
    return counts_df.filter(all_not_null(table.key))


def find_unmatched_keys(inputs: Inputs, table: Table) -> DataFrame:
    """Return the keys that are ``missing`` from the target or ``extra`` in it, with row counts."""
    return (
        key_counts(inputs, table)
        .filter("0 IN (source_rows, target_rows)")
        .select(
            lit(table.label).alias("table_name"),
            *padded_key_columns(table),
            expr("IF(target_rows = 0, 'missing', 'extra') AS finding"),
            expr("source_rows + target_rows AS row_count"),
        )
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source and target key overlap per table, which row counts alone cannot verify.

    Rows with a null key column contribute only to the unkeyed row counts.
    """
    inputs = Inputs(spark, data_dir)

    def compute_coverage(table: Table) -> DataFrame:
        counts_df = count_by_key(table.key, s=inputs[SOURCE_OF[table]], t=inputs[table])
        return counts_df.withColumn("keyed", all_not_null(table.key)).selectExpr(
            "count_if(keyed AND s > 0) AS source_keys",
            "count_if(keyed AND t > 0) AS target_keys",
            "count_if(keyed AND s > 0 AND t > 0) AS matched_keys",
            "count_if(keyed AND t = 0) AS missing_keys",
            "count_if(keyed AND s = 0) AS extra_keys",
            "nvl(sum(IF(keyed, 0, s)), 0) AS source_unkeyed_rows",
            "nvl(sum(IF(keyed, 0, t)), 0) AS target_unkeyed_rows",
        )

    return union_all(
        labelled(compute_coverage(table), table_name=table.label) for table in TARGETS
    )


def unmatched_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the keys of all four tables that exist only in the source or only in the target."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "unmatched_keys", output_dir)
    return publish(
        union_all(find_unmatched_keys(inputs, t) for t in TARGETS),
        folder,
        "unmatched_keys",
    )


def reformatted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials and customers that appear missing only because the load reformatted their key.

    A missing key matches an extra key if they differ only in surrounding spaces, ASCII case and
    leading zeros. ``is_ambiguous`` flags matches that are not one-to-one.
    """
    inputs = Inputs(spark, data_dir)
    join_keys = ["table_name", "plain_key"]
    unmatched_df = materialize(
        union_all(find_unmatched_keys(inputs, table) for table in (MARA, KNA1))
        .select("table_name", plain_key("key1").alias("plain_key"), "key1", "finding")
        .filter("plain_key != ''")
    )
    missing_df = unmatched_df.filter("finding = 'missing'").selectExpr(
        *join_keys, "key1 AS source_key"
    )
    extra_df = unmatched_df.filter("finding = 'extra'").selectExpr(
        *join_keys, "key1 AS target_key"
    )
    ambiguity_df = unmatched_df.groupBy(join_keys).agg(
        expr("count(*) > 2 AS is_ambiguous")
    )
    matches_df = skew_join(
        lookup_join(missing_df, ambiguity_df, join_keys, "inner"), extra_df, join_keys
    )
    return matches_df.select(
        "table_name", "source_key", "target_key", "plain_key", "is_ambiguous"
    )


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing materials into contiguous ranges to help identify dropped load batches.

    Only a source material found in the target ends a range; gaps in the numbering do not.
    """
    materials_df = (
        key_counts(Inputs(spark, data_dir), MARA)
        .filter("source_rows > 0")
        .selectExpr("matnr", "source_rows", "target_rows = 0 AS is_missing")
    )
    runs_df = find_runs(
        materials_df, ["matnr"], col("is_missing"), weight=col("source_rows")
    )
    return runs_df.selectExpr(
        "first.matnr AS first_matnr",
        "last.matnr AS last_matnr",
        "length AS materials",
        "weight AS source_rows",
    )


def material_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source material was migrated with all its descriptions and plants.

    The status is ``complete``, ``absent`` (none of its records are in the target) or ``partial``.
    """
    inputs = Inputs(spark, data_dir)

    def flag_missing_children(table: Table, prefix: str) -> DataFrame:
        expected_df = key_counts(inputs, table).filter("source_rows > 0")
        return expected_df.selectExpr(
            "matnr", f"target_rows = 0 AS {prefix}_is_missing"
        )

    flag_dfs = [
        inputs[SRC_MARA]
        .filter("matnr IS NOT NULL")
        .selectExpr("matnr", "true AS source_row"),
        inputs[MARA].selectExpr("matnr", "true AS target_row"),
        flag_missing_children(MAKT, "text"),
        flag_missing_children(MARC, "plant"),
    ]
    status_expr = """CASE
        WHEN in_target AND texts_missing + plants_missing = 0 THEN 'complete'
        WHEN NOT in_target AND texts_missing + plants_missing = texts_expected + plants_expected
            THEN 'absent'
        ELSE 'partial' END"""
    return (
        union_all(flag_dfs, fill_missing=True)
        .groupBy("matnr")
        .agg(
            expr("count(source_row) > 0 AS in_source"),
            expr("count(target_row) > 0 AS in_target"),
            expr("count(text_is_missing) AS texts_expected"),
            expr("count_if(text_is_missing) AS texts_missing"),
            expr("count(plant_is_missing) AS plants_expected"),
            expr("count_if(plant_is_missing) AS plants_missing"),
        )
        .filter("in_source")
        .drop("in_source")
        .withColumn("status", expr(status_expr))
    )


def by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plant data per plant and rank plants by migration completeness, lowest first.

    Plants that exist only in the target have a null rate and rank.
    """
    plants_df = materialize(
        key_counts(Inputs(spark, data_dir), MARC)
        .selectExpr("werks", "source_rows AS s", "target_rows AS t")
        .groupBy("werks")
        .agg(
            expr("sum(s) AS source_rows"),
            expr("sum(t) AS target_rows"),
            expr("count_if(s > 0) AS source_materials"),
            expr("count_if(t = 0) AS missing_materials"),
            expr("count_if(s = 0) AS extra_materials"),
        )
        .withColumn("arrived_pct", pass_rate("source_materials", "missing_materials"))
    )
    # There are at most 1001 distinct rates, so a single-partition sort and a broadcast are safe.
    rank = sum_before("count", Window.orderBy("arrived_pct")) + 1
    ranks_df = (
        plants_df.filter("arrived_pct IS NOT NULL")
        .groupBy("arrived_pct")
        .count()
        .select("arrived_pct", rank.cast("int").alias("worst_rank"))
    )
    ranked_df = plants_df.join(broadcast(ranks_df), "arrived_pct", "left")
    return ranked_df.select(*plants_df.columns, "worst_rank")
