"""Point-in-time and daily reconciliation using the source and target change feeds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from tallybridge.functions.dates import utc_date
from tallybridge.model import MARA, MARA_CHANGES, SRC_MARA, SRC_MARA_CHANGES, Table
from tallybridge.operators.changes import apply_changes
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.pairing import find_unmatched_rows
from tallybridge.plans.reconcile import states
from tallybridge.plans.reconcile.findings import weight_mismatches
from tallybridge.plans.shared import SIDES
from tallybridge.session import map_concurrently
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

CHANGE_FEED_BY_TABLE = {SRC_MARA: SRC_MARA_CHANGES, MARA: MARA_CHANGES}


def at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """List missing materials and weight mismatches as of a cutoff time.

    Each side's snapshot includes all changes with an event time at or before the cutoff,
    regardless of when they were received. The cutoff defaults to the current time.
    """
    inputs, cutoff = Inputs(spark, data_dir), cutoff or datetime.now(UTC)

    def build_snapshot(table: Table) -> DataFrame:
        changes_df = inputs[CHANGE_FEED_BY_TABLE[table]].filter(
            col("changed_at") <= cutoff
        )
        return materialize(
            apply_changes(inputs[table].select("matnr", "ntgew"), changes_df, "matnr")
        )

    source_df, target_df = map_concurrently(spark, build_snapshot, CHANGE_FEED_BY_TABLE)
    missing_df = find_unmatched_rows(
        source_df.toDF("matnr", "source_weight"), target_df, ["matnr"]
    )
    findings = {
        "mismatch": weight_mismatches(source_df, target_df),
        "missing": missing_df,
    }
    return union_all(
        (labelled(df, finding=finding) for finding, df in findings.items()),
        fill_missing=True,
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed materials that were out of sync at the end of each UTC day.

    Each material is evaluated only on the days it changed. Its deltas to each count are summed
    per day and accumulated into running totals.
    """
    inputs = Inputs(spark, data_dir)
    # Both windows hold at most one row per calendar day.
    material_window = Window.partitionBy("matnr").orderBy("change_day")
    global_window = Window.orderBy("change_day")
    finding = states.classify_difference()
    metric_flags = {
        "source_live": states.is_live("source"),
        "missing": finding.eqNullSafe("missing"),
        "extra": finding.eqNullSafe("extra"),
        "mismatched": finding.eqNullSafe("mismatch"),
    }
    return (
        states.union_change_feeds(inputs[SRC_MARA_CHANGES], inputs[MARA_CHANGES])
        .groupBy("matnr", utc_date("changed_at").alias("change_day"))
        .agg(*states.latest_state_aggregates())
        .withColumns({side: F.max(side).over(material_window) for side in SIDES})
        .withColumns({name: flag.cast("int") for name, flag in metric_flags.items()})
        .withColumns(
            {
                name: col(name) - lag(name, 1, 0).over(material_window)
                for name in metric_flags
            }
        )
        .groupBy("change_day")
        .agg(*(F.sum(name).alias(name) for name in metric_flags))
        .withColumns({name: F.sum(name).over(global_window) for name in metric_flags})
    )
