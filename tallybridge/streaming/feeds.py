"""Change feed jobs: daily pass rates, staging upserts and source-to-target reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tallybridge.functions.dates import seconds_between, utc_date
from tallybridge.functions.numbers import leading_number
from tallybridge.functions.rates import band, pass_rate
from tallybridge.model import MARA_CHANGES, SRC_MARA, SRC_MARA_CHANGES
from tallybridge.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    INSERT,
    UPDATE,
    latest_per_key,
    rejection_reason,
)
from tallybridge.operators.checks import failed_count
from tallybridge.operators.frames import literal_frame
from tallybridge.plans.quality.deliveries import LATE_AFTER_SECONDS
from tallybridge.plans.quality.standard import MATERIAL_CHECKS
from tallybridge.plans.reconcile import states
from tallybridge.plans.shared import SIDES
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import publish, state_folder
from tallybridge.streaming.queries import (
    Pace,
    cached,
    deduplicate_stream,
    is_new,
    with_batch_time,
)
from tallybridge.streaming.sinks import RunningTotals, UpsertTable


def daily_pass_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score source inserts and updates per UTC day to catch quality issues before migration.

    Changes are deduplicated. A change received more than a day after its event time is counted as
    late and is not scored. The scores are stored in ``daily_scores``.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "daily_pass_rates", output_dir)
    feed = pace.read(inputs, SRC_MARA_CHANGES)
    is_late = seconds_between("changed_at", "received_at") > LATE_AFTER_SECONDS
    changes_df = (
        feed.filter(col("op").isin(INSERT, UPDATE))
        .withColumn("ntgew", leading_number("ntgew"))
        .select(
            "change_id",
            utc_date("changed_at").alias("change_day"),
            when(~is_late, failed_count(MATERIAL_CHECKS)).alias("failed"),
        )
    )
    deltas_df = deduplicate_stream(changes_df).selectExpr(
        "change_day",
        "BIGINT(failed IS NOT NULL) AS scored_changes",
        "BIGINT(failed IS NULL) AS late_changes",
        "nvl(failed, 0L) AS failed_records",
    )

    def with_pass_rates(totals_df: DataFrame) -> DataFrame:
        rate = pass_rate(col("scored_changes") * len(MATERIAL_CHECKS))
        return totals_df.withColumn("pass_rate_pct", rate).withColumn(
            "band", band("pass_rate_pct")
        )

    empty_df = literal_frame(spark, [], deltas_df.schema)
    scores = RunningTotals(
        folder / "daily_scores", empty_df, ["change_day"], with_pass_rates
    )
    pace.run(deltas_df, folder, scores.add)
    return scores.read()


def upsert_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply the change feed to a copy of the material staging table.

    The state stores each material's latest change, so an older, out-of-order change can neither
    overwrite a row nor restore a deleted one. Invalid changes are appended to the quarantine.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "upsert_staging", output_dir)
    feed = pace.read(inputs, SRC_MARA_CHANGES)
    extract_df = inputs[SRC_MARA].selectExpr("*", "BIGINT(NULL) AS last_change_id")
    staging_table = UpsertTable(folder / SRC_MARA.name, "matnr", extract_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            updates_df = batch_df.filter("reason IS NULL").selectExpr(
                *SRC_MARA.columns,
                "change_id AS last_change_id",
                f"op = '{DELETE}' AS removed",
            )
            staging_table.upsert(updates_df, batch_id)
            rejected_df = batch_df.filter("reason IS NOT NULL").select(
                *feed.columns, "reason"
            )
            publish(rejected_df, folder / "quarantine", f"batch={batch_id}")

    # Each invalid change gets its own grouping key and is emitted only when it first arrives.
    changes_df = with_batch_time(feed).withColumn("reason", rejection_reason("matnr"))
    keyed_df = changes_df.selectExpr(
        "*", "IF(reason IS NULL, NULL, change_id) AS rejected_id"
    )
    latest_df = latest_per_key(
        keyed_df, ["matnr", "rejected_id"], CHANGE_ORDER, is_new()
    )
    pace.run(latest_df.filter("reason IS NULL OR is_new"), folder, process_batch)
    return staging_table.read()


def open_differences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of the changed materials that differ between source and target.

    A finding is ``missing``, ``extra`` or ``mismatch``, and is deleted once it is resolved.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "open_differences", output_dir)
    feeds = pace.read(inputs, SRC_MARA_CHANGES), pace.read(inputs, MARA_CHANGES)
    weight_cols = [
        when(states.is_live(side), col(f"{side}.ntgew")).alias(f"{side}_weight")
        for side in SIDES
    ]
    current_df = (
        states.union_change_feeds(*feeds)
        .groupBy("matnr")
        .agg(*states.latest_state_aggregates())
        .select("matnr", states.classify_difference().alias("finding"), *weight_cols)
    )
    findings_table = UpsertTable(
        folder / "findings", "matnr", literal_frame(spark, [], current_df.schema)
    )
    pace.run(
        current_df.withColumn("removed", isnull("finding")),
        folder,
        findings_table.upsert,
    )
    return findings_table.read()
