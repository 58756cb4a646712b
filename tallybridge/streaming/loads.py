"""Monitor a running load: extract ingestion, the live scorecard and orphan records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallybridge.model import EXTRACT_LINES, MAKT, MARA, MARC, TARGETS, Table
from tallybridge.operators.checks import LABEL_COLUMNS, SCORECARD_SCHEMA, labels_at
from tallybridge.operators.frames import literal_frame, union_all
from tallybridge.operators.rules import Unique
from tallybridge.operators.tally import count_by_key
from tallybridge.plans.quality.standard import ROW_CHECKS, STANDARD_CHECKS
from tallybridge.sources.extract_lines import (
    HEADER_LINE,
    LOADED,
    parse_lines,
    stage_records,
    drop_headers,
)
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import state_folder
from tallybridge.streaming.queries import Pace, cached, deduplicate_stream
from tallybridge.streaming.sinks import RunningTotals, UpsertTable

KEY_CHECKS = tuple(check for check in STANDARD_CHECKS if isinstance(check.rule, Unique))
LIVE_CHECKS = ROW_CHECKS + KEY_CHECKS

LOAD_LOG_SCHEMA = """
    file_name string, table_name string, lines_loaded long, lines_rejected long,
    repeats_skipped long"""


def ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest extract lines into staging exactly once, and maintain a load log per file.

    Loaded records are appended to four staging tables and rejected lines to the quarantine.
    Duplicate lines, however late, are only counted as skipped. The deduplication state stores each
    line's file name and line number, but not its text.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "ingest_extracts", output_dir)
    lines_df = pace.read(inputs, EXTRACT_LINES)
    file_key_cols = ["file_name", "table_name"]
    empty_df = literal_frame(spark, [], LOAD_LOG_SCHEMA)
    load_log = RunningTotals(folder / "load_log", empty_df, file_key_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_record = f"line_no != {HEADER_LINE}"
        with cached(parse_lines(batch_df)) as parsed_df:
            deltas_df = parsed_df.selectExpr(
                *file_key_cols,
                f"BIGINT({is_record} AND status = '{LOADED}') AS lines_loaded",
                f"BIGINT({is_record} AND status != '{LOADED}') AS lines_rejected",
                "IF(line_no IS NULL, 1L, -1L) AS repeats_skipped",
            )
            load_log.add(deltas_df, batch_id)
            stage_records(drop_headers(parsed_df), folder, part=f"batch={batch_id}")

    # Emit an extra key-only row per received line: duplicates = received lines - new lines.
    received_df = lines_df.select(file_key_cols)
    new_lines_df = lines_df.dropDuplicates(list(EXTRACT_LINES.key))
    pace.run(
        union_all([new_lines_df, received_df], fill_missing=True), folder, process_batch
    )
    return load_log.read()


def live_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the completeness, validity and uniqueness checks while the target is being loaded.

    Every row adds one uniqueness failure, and the first occurrence of each key subtracts one.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "live_scorecard", output_dir)
    initial_df = literal_frame(
        spark, [(*check.labels, 0, 0) for check in LIVE_CHECKS], SCORECARD_SCHEMA
    )
    scores = RunningTotals(folder / "scorecard", initial_df, LABEL_COLUMNS)
    events_df = union_all(
        _extract_failures_and_keys(pace.read(inputs, table), table) for table in TARGETS
    )
    pace.run(
        deduplicate_stream(events_df),
        folder,
        lambda df, batch_id: scores.add(_compute_check_deltas(df), batch_id),
    )
    return scores.read()


def _extract_failures_and_keys(df: DataFrame, table: Table) -> DataFrame:
    """Emit two events per row: its ``failures`` among the table's ``checks``, and its key.

    Sets of checks are bitmasks indexed by position in LIVE_CHECKS. Failure events include the batch
    timestamp, so they are deduplicated per batch, whereas keys are deduplicated across batches.
    """
    checks_by_bit = {
        1 << i: check
        for i, check in enumerate(LIVE_CHECKS)
        if check.rule.table == table.name
    }
    failure_mask = sum(
        lit(bit) if check in KEY_CHECKS else when(check.rule.fails(), bit).otherwise(0)
        for bit, check in checks_by_bit.items()
    )
    column_names = "is_key, checks, failures, batch_time, key1, key2"
    event_exprs = [
        f"false, {sum(checks_by_bit)}, failures, current_timestamp(), STRING(NULL), STRING(NULL)"
    ]
    for bit, check in checks_by_bit.items():
        if check in KEY_CHECKS:
            key1, key2 = (*check.rule.columns, "NULL")[:2]
            event_exprs.append(f"true, {bit}, NULL, NULL, {key1}, {key2}")
    stack_expr = (
        f"stack({len(event_exprs)}, {', '.join(event_exprs)}) AS ({column_names})"
    )
    return df.withColumn("failures", failure_mask).selectExpr(stack_expr)


def _compute_check_deltas(events_df: DataFrame) -> DataFrame:
    """Compute a batch's row and failure deltas per check, subtracting one failure per new key."""
    return (
        events_df.groupBy("is_key", "checks", "failures")
        .agg(count("*").alias("new_keys"), F.sum("copies").alias("row_count"))
        .selectExpr("*", f"explode(sequence(0, {len(LIVE_CHECKS) - 1})) AS check")
        .filter("getbit(checks, check) = 1")
        .select(
            *labels_at(col("check"), LIVE_CHECKS),
            expr("IF(is_key, 0, row_count) AS total_records"),
            expr(
                "IF(is_key, -new_keys, row_count * getbit(failures, check)) AS failed_records"
            ),
        )
    )


def orphan_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the description and plant rows whose parent material has not been loaded yet.

    Children and parents may load in any order: a parent resolves its orphans however late it
    arrives. Child rows with a null material number remain orphans permanently.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "orphan_watch", output_dir)
    counts_df = count_by_key(
        ["matnr"],
        waiting_texts=pace.read(inputs, MAKT),
        waiting_plant_rows=pace.read(inputs, MARC),
        parents=pace.read(inputs, MARA).filter("matnr IS NOT NULL"),
    )
    updates_df = counts_df.withColumn("removed", col("parents") > 0).drop("parents")
    schema = "matnr string, waiting_texts long, waiting_plant_rows long"
    orphans_table = UpsertTable(
        folder / "open_orphans", "matnr", literal_frame(spark, [], schema)
    )
    pace.run(updates_df, folder, orphans_table.upsert)
    return orphans_table.read()
