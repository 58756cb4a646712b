"""Data quality metrics for incoming extract files and change feeds, before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, get, lit, when

from tallybridge.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from tallybridge.functions.numbers import leading_number
from tallybridge.functions.rates import band, pass_rate
from tallybridge.model import EXTRACT_LINES, MARA_CHANGES, SRC_MARA_CHANGES, TARGETS
from tallybridge.operators.changes import is_valid_change
from tallybridge.operators.checks import failed_count
from tallybridge.operators.frames import sum_columns, union_all
from tallybridge.operators.grouping import summarise_by_key
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.plans.quality.standard import get_row_checks
from tallybridge.plans.shared import SIDES
from tallybridge.sources.extract_lines import HEADER_LINE, LOADED, parse_lines
from tallybridge.sources.inputs import Inputs

# A change is late if it is received more than this many seconds after its event time.
LATE_AFTER_SECONDS = SECONDS_PER_DAY


def extract_file_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming extract file so that low-quality files can be rejected before merging.

    Parsed records are run through their table's completeness and validity checks and count once
    per check. A malformed line fails all of those checks, or counts as one failure if its table is
    unknown. Duplicate lines count once. A header-only file has no pass rate and is rated bad.
    """
    lines = parse_lines(Inputs(spark, data_dir)[EXTRACT_LINES].distinct())
    # Checked column names are unique across tables, so one schema can hold all of them.
    checked_columns = {
        check.rule.column: get("fields", table.columns.index(check.rule.column))
        for table in TARGETS
        for check in get_row_checks(table.name)
    }
    checked_columns["ntgew"] = leading_number(checked_columns["ntgew"])
    is_record = col("line_no") != HEADER_LINE
    is_loaded = is_record & (col("status") == LOADED)
    table_checks = [
        (col("table_name") == table.label, get_row_checks(table.name))
        for table in TARGETS
    ]
    check_count = coalesce(
        *(when(condition, len(checks)) for condition, checks in table_checks), lit(1)
    )
    failure_count = coalesce(
        *(when(condition, failed_count(checks)) for condition, checks in table_checks)
    )
    count_columns = {
        "total_records": when(is_record, check_count),
        "failed_records": when(is_loaded, failure_count).when(is_record, check_count),
    }
    return (
        lines.withColumns(checked_columns)
        .withColumns(count_columns)
        .groupBy("file_name", "table_name")
        .agg(
            count_if(is_loaded).alias("loaded_lines"),
            count_if(is_record & ~is_loaded).alias("broken_lines"),
            *sum_columns(*count_columns),
        )
        .withColumn("pass_rate_pct", pass_rate())
        .withColumn("band", band("pass_rate_pct"))
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change feed health metrics per side and UTC day.

    Counts distinct changes, duplicate deliveries, and changes that are invalid, over a day late,
    or early (received before their event time, which indicates clock skew). The maximum delay
    shows how long to wait before reconciling a cut-off.
    """
    inputs = Inputs(spark, data_dir)
    deliveries = union_all(
        inputs[feed].select(
            lit(side).alias("side"),
            "change_id",
            utc_date("changed_at").alias("change_day"),
            is_valid_change("matnr").alias("is_usable"),
            seconds_between("changed_at", "received_at").alias("delay"),
        )
        for side, feed in zip(SIDES, (SRC_MARA_CHANGES, MARA_CHANGES))
    )
    metric_exprs = (
        "count(*) AS changes",
        "sum(copies - 1) AS repeated_deliveries",
        "count_if(NOT is_usable) AS unusable_changes",
        f"count_if(delay > {LATE_AFTER_SECONDS}) AS late_changes",
        "count_if(delay < 0) AS early_changes",
        "max(delay) AS longest_delay_seconds",
    )
    changes = summarise_by_key(
        deliveries, ["change_id"], lambda df: collapse_duplicates(df, "copies")
    )
    return changes.groupBy("side", "change_day").agg(*map(expr, metric_exprs))
