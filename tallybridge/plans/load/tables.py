"""Load the staging and target tables, and report key and length constraint violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallybridge.model import DECLARED_LENGTHS, MASTER_TABLES, SOURCES, TARGETS, Table
from tallybridge.operators.columns import aggregate_per_column
from tallybridge.operators.frames import all_not_null, labelled, union_all
from tallybridge.operators.grouping import summarise_by_key
from tallybridge.operators.repeats import mark_duplicate_keys
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.plans.shared import padded_key_columns
from tallybridge.session import map_concurrently
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import (
    output_folder,
    publish_partitioned,
    publish_tables,
)

LOADED, QUARANTINE = "loaded", "quarantine"


def stage_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four staging tables as raw text and return control totals of the written data.

    Nothing is trimmed, cast, deduplicated or rejected, so the totals match those of the input.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "stage_sources", output_dir)
    staged = publish_tables(inputs, SOURCES, folder / "staging")

    def build_metric_exprs(column: str) -> list[str]:
        return [
            "count(*) AS row_count",
            f"count_if({column} IS NULL) AS null_count",
            f"count_if({column} = '') AS empty_count",
            f"nvl(sum(length({column})), 0) AS total_chars",
        ]

    return union_all(
        labelled(
            aggregate_per_column(staged[table], table.columns, build_metric_exprs),
            table_name=table.label,
        )
        for table in SOURCES
    )


def load_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four target tables, quarantining rows that violate the primary key.

    All rows with a duplicate key go to ``<table>/zone=quarantine``, since the correct one cannot be
    determined. The rest, including those with a null key column, go to ``<table>/zone=loaded``.
    Returns counts of the written rows per table.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "load_targets", output_dir)
    zone = when(col("is_repeated"), QUARANTINE).otherwise(LOADED).alias("zone")

    def load_table(table: Table) -> DataFrame:
        routed = mark_duplicate_keys(inputs[table], table.key).select(
            *table.columns, zone
        )
        written = publish_partitioned(
            routed, folder, table.name, "zone", (LOADED, QUARANTINE)
        )
        loaded_count = written.filter(f"zone = '{LOADED}'").selectExpr(
            "count(*) AS loaded"
        )
        duplicate_keys = collapse_duplicates(
            written.filter(f"zone != '{LOADED}'").select(*table.key), "rejected"
        )
        counts = union_all(
            [loaded_count, duplicate_keys.select("rejected")], fill_missing=True
        )
        return labelled(counts, table_name=table.label)

    metric_exprs = (
        "sum(loaded) + nvl(sum(rejected), 0) AS rows_read",
        "sum(loaded) AS rows_loaded",
        "nvl(sum(rejected), 0) AS rows_rejected",
        "count(rejected) AS violating_keys",
    )
    counts = union_all(map_concurrently(spark, load_table, TARGETS))
    return counts.groupBy("table_name").agg(*map(expr, metric_exprs))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate primary keys that would fail a load, with total and distinct row counts.

    One distinct row means exact duplicates; more means conflicting rows. Keys containing a null
    are excluded, as in a database unique constraint.
    """
    inputs = Inputs(spark, data_dir)

    def find_violations(table: Table) -> DataFrame:
        def count_rows(df: DataFrame) -> DataFrame:
            return (
                collapse_duplicates(df, "copies")
                .groupBy(*table.key)
                .agg(
                    F.sum("copies").alias("row_count"),
                    count("*").alias("distinct_rows"),
                )
            )

        return (
            summarise_by_key(
                inputs[table].filter(all_not_null(table.key)), table.key, count_rows
            )
            .filter("row_count > 1")
            .select(*padded_key_columns(table), "row_count", "distinct_rows")
            .transform(labelled, table_name=table.label)
        )

    return union_all(map_concurrently(spark, find_violations, TARGETS))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per column that exceed its declared length and risk truncation or rejection."""
    inputs = Inputs(spark, data_dir)

    def build_metric_exprs(column: str) -> list[str]:
        return [
            f"{DECLARED_LENGTHS[column]} AS declared_length",
            "count(*) AS total_records",
            f"count_if(length({column}) > {DECLARED_LENGTHS[column]}) AS too_long",
            f"max(length({column})) AS max_length",
        ]

    return union_all(
        labelled(
            aggregate_per_column(inputs[table], table.text_columns, build_metric_exprs),
            table_name=table.label,
        )
        for table in MASTER_TABLES
    )
