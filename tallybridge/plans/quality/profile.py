"""Column profiling to guide the choice of data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from tallybridge.functions.text import value_pattern
from tallybridge.model import KNA1, MARA, MASTER_TABLES, SRC_KNA1, SRC_MARA, Table
from tallybridge.operators.columns import unpivot_columns
from tallybridge.operators.frames import literal_frame, union_all
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.sources.inputs import Inputs

TEXT_COLUMNS = [(table, name) for table in MASTER_TABLES for name in table.text_columns]
PATTERN_COLUMNS = {
    SRC_MARA: ("matnr", "ersda", "ntgew"),
    MARA: ("matnr", "ersda"),
    SRC_KNA1: ("kunnr", "land1"),
    KNA1: ("kunnr", "land1"),
}


def value_counts(inputs: Inputs) -> DataFrame:
    """Count ``value_rows`` per ``column_no`` (TEXT_COLUMNS index) and ``value``, including null."""

    def unpivot_text_columns(table: Table) -> DataFrame:
        stack_args = [
            f"{i}, {name}"
            for i, (column_table, name) in enumerate(TEXT_COLUMNS)
            if column_table is table
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
        )
        return inputs[table].selectExpr(stack_expr)

    return collapse_duplicates(
        union_all(map(unpivot_text_columns, MASTER_TABLES)), "value_rows"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column: null, blank and distinct counts, min, max and most frequent value.

    All metrics are exact and are derived from a single set of value counts per column.
    """
    agg_exprs = (
        "sum(value_rows) AS row_count",
        "sum(IF(value IS NULL, value_rows, 0)) AS null_count",
        "sum(IF(trim(value) = '', value_rows, 0)) AS blank_count",
        "count(value) AS distinct_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "min_by(value, struct(-value_rows, value)) FILTER (WHERE value IS NOT NULL) AS top_value",
        "max(IF(value IS NULL, 0, value_rows)) AS top_count",
    )
    profiles_df = (
        value_counts(Inputs(spark, data_dir))
        .groupBy("column_no")
        .agg(*map(expr, agg_exprs))
    )
    column_names_df = literal_frame(
        spark,
        [
            (i, table.label, name.upper())
            for i, (table, name) in enumerate(TEXT_COLUMNS)
        ],
        "column_no int, table_name string, column_name string",
    )
    # One row per column, so it is safe to broadcast.
    return (
        column_names_df.join(broadcast(profiles_df), "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each format pattern in keys, dates, weights and country codes."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        unpivot_columns(inputs[table], columns)
        .groupBy("column_name", value_pattern("value").alias("pattern"))
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
        .select(
            lit(table.label).alias("table_name"),
            "column_name",
            "pattern",
            "row_count",
            (col("row_count") / inputs[table].selectExpr("count(*)").scalar()).alias(
                "share"
            ),
            "example",
        )
        for table, columns in PATTERN_COLUMNS.items()
    )
