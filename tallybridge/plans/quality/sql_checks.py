"""User-defined checks written in SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType

from tallybridge.model import MASTER_TABLES, SRC_MARA
from tallybridge.operators import rollups
from tallybridge.operators.checks import SCORECARD_SCHEMA
from tallybridge.operators.frames import literal_frame
from tallybridge.plans.quality.standard import STANDARD_CHECKS, score_inputs
from tallybridge.session import map_concurrently, run_concurrently
from tallybridge.sources.inputs import Inputs

PLANT_KEY_CHECK = """
SELECT 'Uniqueness' AS dimension,
       'MARC (MATNR,WERKS) unique' AS check_name,
       'MARC' AS table_name,
       nvl(sum(key_rows), 0) AS total_records,
       nvl(sum(key_rows), 0) - count(*) AS failed_records
FROM (SELECT count(*) AS key_rows FROM marc GROUP BY matnr, werks)
"""


class InvalidCheck(ValueError):
    """Raised when a SQL check cannot run or does not return a valid scorecard row."""


def run_sql_check(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> Row:
    """Run a SQL check against ``tables``, then validate and return its single scorecard row.

    The SQL is wrapped in a subquery, so DDL and DML statements are rejected before execution.
    Tables are exposed as CTEs, so they do not replace the session's views.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    try:
        result_df = spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **tables
        )
    except AnalysisException as error:
        raise InvalidCheck(f"The check is not a valid query: {error}") from error

    expected_schema = StructType.fromDDL(SCORECARD_SCHEMA)
    if _normalize_schema(result_df.schema) != _normalize_schema(expected_schema):
        raise InvalidCheck(
            f"A check must return {SCORECARD_SCHEMA}; this one returns {result_df.schema.toDDL()}."
        )
    rows = result_df.select(
        [col(f.name).cast(f.dataType).alias(f.name) for f in expected_schema]
    ).take(2)
    if len(rows) != 1:
        raise InvalidCheck(
            f"A check must return one row, not {'several' if rows else 'none'}."
        )
    (row,) = rows
    if None in tuple(row) or not 0 <= row.failed_records <= row.total_records:
        raise InvalidCheck(
            f"A check needs all its labels and 0 <= failed <= total, unlike {row}."
        )
    return row


def _normalize_schema(schema: StructType) -> list[tuple[str, str]]:
    return sorted(
        (
            f.name.lower(),
            "whole" if isinstance(f.dataType, IntegralType) else str(f.dataType),
        )
        for f in schema
    )


def run_sql_checks(inputs: Inputs, sql_checks: Sequence[str]) -> list[Row]:
    """Return one row per SQL check. Names must be unique because reports look up checks by name."""
    tables = {table.name: inputs[table] for table in MASTER_TABLES if table in inputs}
    tables["typed_src_mara"] = inputs.typed(SRC_MARA)
    rows = map_concurrently(
        inputs.spark, lambda sql: run_sql_check(inputs.spark, sql, tables), sql_checks
    )
    name_counts = Counter(
        [check.name for check in STANDARD_CHECKS] + [row.check_name for row in rows]
    )
    if duplicate_names := [name for name, count in name_counts.items() if count > 1]:
        raise InvalidCheck(
            f"Each check needs a name of its own; these repeat: {duplicate_names}."
        )
    return rows


def scorecard_with_sql_checks(
    spark: SparkSession, data_dir: str, sql_checks: Sequence[str] = (PLANT_KEY_CHECK,)
) -> DataFrame:
    """Add custom SQL checks to the scorecard and include them in every rollup.

    Each query reads the source and target tables by name. It must return one row with the five
    scorecard columns, a unique check name and ``failed_records <= total_records``.
    ``typed_src_mara`` is the material extract with weights parsed as numbers, since a plain cast
    is not sufficient. The default adds a uniqueness check on the plant data key, the only key the
    standard checks do not cover.
    """
    inputs = Inputs(spark, data_dir)
    standard_rows, custom_rows = run_concurrently(
        spark,
        lambda: score_inputs(inputs).collect(),
        lambda: run_sql_checks(inputs, sql_checks),
    )
    scorecard_df = literal_frame(spark, standard_rows + custom_rows, SCORECARD_SCHEMA)
    return rollups.at_all_levels(scorecard_df.coalesce(1))
