"""Data quality trends across runs and across each material's change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallybridge.functions.numbers import to_wide_decimal
from tallybridge.model import MARA, MARA_CHANGES
from tallybridge.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    apply_changes,
    is_valid_change,
)
from tallybridge.operators.checks import SCORECARD_SCHEMA, failed_count, score
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.ordering import find_runs
from tallybridge.plans.quality.standard import (
    CONSISTENCY,
    MATERIAL_CHECKS,
    STANDARD_CHECKS,
)
from tallybridge.sources.folders import Folder
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder


class ScoreHistory:
    """The scorecard rows of all recorded runs, partitioned by ``run_id``."""

    def __init__(self, folder: Folder) -> None:
        self.table = folder / "score_history"

    def record(self, runs: dict[str, DataFrame]) -> None:
        """Write each scorecard to its ``run_id`` partition, overwriting only those partitions."""
        scores_df = union_all(
            labelled(scorecard, run_id=run_id) for run_id, scorecard in runs.items()
        )
        writer = scores_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.table.path, partitionBy="run_id")

    def read(self) -> DataFrame:
        schema = f"{SCORECARD_SCHEMA}, run_id string"
        return self.table.spark.read.schema(schema).parquet(self.table.path)

    def compare(self, earlier_run: str, later_run: str) -> DataFrame:
        """Return the counts and failure rate ``trend`` for each check present in both runs."""
        history_df = self.read()
        before_df, after_df = (
            history_df.filter(col("run_id") == run_id).selectExpr(
                "check_name",
                f"total_records AS total_{suffix}",
                f"failed_records AS failed_{suffix}",
            )
            for run_id, suffix in ((earlier_run, "before"), (later_run, "after"))
        )
        scaled_before = to_wide_decimal("failed_before") * to_wide_decimal(
            "total_after"
        )
        scaled_after = to_wide_decimal("failed_after") * to_wide_decimal("total_before")
        trend = (
            when(scaled_after < scaled_before, "better")
            .when(scaled_after > scaled_before, "worse")
            .otherwise("same")
        )
        return before_df.join(after_df, "check_name").withColumn(
            "trend", when(expr("total_before > 0 AND total_after > 0"), trend)
        )


def run_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_run: str = "before",
    later_run: str = "after",
) -> DataFrame:
    """Compare target material scores before and after applying the change feed.

    Both runs are written to the score history under the given run IDs.
    """
    inputs = Inputs(spark, data_dir)
    checks = [
        c
        for c in STANDARD_CHECKS
        if c.table_name == "MARA" and c.dimension != CONSISTENCY
    ]
    updated_df = apply_changes(inputs[MARA], inputs[MARA_CHANGES], "matnr")
    history = ScoreHistory(output_folder(inputs, "run_comparison", output_dir))
    history.record(
        {
            earlier_run: score(checks, {MARA.name: inputs[MARA]}),
            later_run: score(checks, {MARA.name: updated_df}),
        }
    )
    return history.compare(earlier_run, later_run)


def defect_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each target material was defective.

    An episode is a sequence of consecutive changes that each fail a material check. The material's
    next change closes it as ``fixed`` or ``deleted``. Without a next change, it remains ``open``.
    """
    is_delete = col("op") == DELETE
    changes_df = (
        Inputs(spark, data_dir)[MARA_CHANGES]
        .filter(is_valid_change("matnr"))
        .select(
            "matnr",
            *CHANGE_ORDER,
            is_delete.alias("is_delete"),
            (~is_delete & (failed_count(MATERIAL_CHECKS) > 0)).alias("is_bad"),
        )
        .distinct()
    )
    return find_runs(
        changes_df, CHANGE_ORDER, col("is_bad"), group=["matnr"]
    ).selectExpr(
        "first.change_id AS opened_change_id",
        "matnr",
        "first.changed_at AS opened_at",
        "next.changed_at AS closed_at",
        "length AS bad_changes",
        "CASE WHEN next IS NULL THEN 'open' WHEN next.is_delete THEN 'deleted' ELSE 'fixed' END"
        " AS ending",
    )
