"""Verify that source changes are replicated to the target on time and unaltered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallybridge.functions.dates import seconds_between
from tallybridge.model import MARA_CHANGES, SRC_MARA_CHANGES
from tallybridge.operators.changes import CHANGE_ORDER
from tallybridge.operators.frames import literal_frame, union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.plans.shared import weights_differ
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import publish, state_folder
from tallybridge.streaming.queries import Pace, cached
from tallybridge.streaming.sinks import UpsertTable

# Accept a target copy from five minutes before its source change (clock skew) to one hour after.
EARLIEST_LAG_SECONDS = -300
LATEST_LAG_SECONDS = 3600


def change_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Check that every source change reaches the target within an hour and with the same weight.

    A change is ``overdue`` until it has a target copy within the lag window; the earliest such copy
    marks it ``delivered`` or ``altered``. Either feed may lag the other by any length of time.

    The state stores only the earliest copy of each change, which determines the status unless it
    precedes the lag window. Only then are the other copies read from the ``copies`` dataset.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "change_delivery", output_dir)
    source_feed = pace.read(inputs, SRC_MARA_CHANGES)
    target_feed = pace.read(inputs, MARA_CHANGES)
    source_df = source_feed.selectExpr(
        "change_id", "struct(changed_at, matnr, ntgew) AS source"
    )
    target_df = target_feed.filter("src_change_id IS NOT NULL").select(
        col("src_change_id").alias("change_id"),
        struct(*CHANGE_ORDER, "ntgew").alias("copy"),
    )
    earliest_df = (
        union_all([source_df, target_df], fill_missing=True)
        .groupBy("change_id")
        .agg(F.max("source").alias("source"), F.min("copy").alias("copy"))
        .filter("source IS NOT NULL")
    )
    empty_df = literal_frame(spark, [], _classify_deliveries(earliest_df).schema)
    status_table = UpsertTable(folder / "verdicts", "change_id", empty_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_copies_df = batch_df.filter("source IS NULL").select(target_df.columns)
            publish(new_copies_df, folder / "copies", f"batch={batch_id}")
            all_copies_df = spark.read.schema(target_df.schema).parquet(
                (folder / "copies").path
            )
            changes_df = _replace_early_matches(
                batch_df.filter("source IS NOT NULL"), all_copies_df
            )
            status_table.upsert(
                _classify_deliveries(changes_df).withColumn("removed", lit(False)),
                batch_id,
            )

    pace.run(
        union_all([earliest_df, target_df], fill_missing=True), folder, process_batch
    )
    return status_table.read()


def _lag_seconds() -> Column:
    return seconds_between("source.changed_at", "copy.changed_at")


def _replace_early_matches(
    changes_df: DataFrame, all_copies_df: DataFrame
) -> DataFrame:
    """Replace each ``copy`` that precedes the lag window with the first that does not, or null."""
    is_too_early = (_lag_seconds() < EARLIEST_LAG_SECONDS).eqNullSafe(True)
    unmatched_df = changes_df.filter(is_too_early).drop("copy")
    min_id, max_id = unmatched_df.selectExpr("min(change_id)", "max(change_id)").first()
    if min_id is None:
        return changes_df
    # Change IDs increase over time, so a range filter lets the scan skip most stored copies.
    candidates_df = all_copies_df.filter(col("change_id").between(min_id, max_id))
    later_df = lookup_join(candidates_df, unmatched_df, ["change_id"], "inner").filter(
        ~is_too_early
    )
    resolved_df = (
        union_all([later_df, unmatched_df], fill_missing=True)
        .groupBy("change_id", "source")
        .agg(F.min("copy").alias("copy"))
    )
    return resolved_df.unionByName(changes_df.filter(~is_too_early))


def _classify_deliveries(changes_df: DataFrame) -> DataFrame:
    on_time_copy = when(
        _lag_seconds().between(EARLIEST_LAG_SECONDS, LATEST_LAG_SECONDS), col("copy")
    )
    status = (
        when(isnull("copy"), "overdue")
        .when(weights_differ("source.ntgew", "copy.ntgew"), "altered")
        .otherwise("delivered")
    )
    return changes_df.withColumn("copy", on_time_copy).select(
        "change_id",
        "source.matnr",
        status.alias("status"),
        col("copy.change_id").alias("target_change_id"),
        _lag_seconds().alias("lag_seconds"),
    )
