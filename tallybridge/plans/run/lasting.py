"""Persist the scorecard in the catalog so other sessions can query it after the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybridge.model import MARA, SRC_MARA, TARGETS
from tallybridge.operators.checks import SCORECARD_COLUMNS, SCORECARD_SCHEMA, score
from tallybridge.operators.frames import literal_frame, quoted
from tallybridge.plans.merge.materials import repair_target
from tallybridge.plans.quality.scorecard import SCORECARD_VIEW
from tallybridge.plans.quality.standard import STANDARD_CHECKS
from tallybridge.sources.folders import Folder
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder
from tallybridge.sources.stored_table import VersionedTable


def publish_in_catalog(checks: DataFrame, folder: Folder, catalog_schema: str) -> str:
    """Write a scorecard under ``folder``, point DQ_SCORECARD at it and return the view name.

    The view is replaced only after the new version is fully written alongside the previous one, so
    readers always see a consistent snapshot. The schema is created if it does not exist.
    """
    table = VersionedTable(folder / "scorecard")
    table.replace(checks.select(SCORECARD_COLUMNS))
    schema = ".".join(map(quoted, catalog_schema.split(".")))
    view = f"{schema}.{SCORECARD_VIEW}"
    data_path = quoted(table.current_folder.qualified_path())
    location = (
        (folder / "schema").qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    )
    folder.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    folder.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{data_path}"
    )
    return view


def lasting_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_schema: str = "migration",
) -> DataFrame:
    """Publish DQ_SCORECARD to the catalog before and after repairing the target.

    The second run scores a repaired copy of the materials; the input is not modified. After each
    run a new session queries the view, as a BI tool would. Returns the rows from both queries.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "lasting_scorecard", output_dir)
    tables = {table.name: inputs.typed(table) for table in (SRC_MARA, *TARGETS)}

    def publish_and_query(run_name: str, materials_df: DataFrame) -> list[tuple]:
        checks = score(STANDARD_CHECKS, tables | {MARA.name: materials_df})
        view = publish_in_catalog(checks, folder, catalog_schema)
        return [
            (run_name, *row)
            for row in spark.newSession().sql(f"SELECT * FROM {view}").collect()
        ]

    loaded_scores = publish_and_query("loaded", inputs[MARA])
    repaired_scores = publish_and_query(
        "repaired", repair_target(spark, data_dir).select(MARA.columns)
    )
    return literal_frame(
        spark, loaded_scores + repaired_scores, f"run_name string, {SCORECARD_SCHEMA}"
    )
