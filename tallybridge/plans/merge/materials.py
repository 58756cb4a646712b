"""Merge jobs that update a persisted copy of a material table.

The copy is stored in ``output_dir``. The first run initializes it from the input table; later runs
continue from the copy. Merges are idempotent, including when rerun after an interruption. Rejected
records reflect only the latest run's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct, when

from tallybridge.functions.numbers import is_number, leading_number
from tallybridge.model import EXTRACT_LINES, MARA, MARA_CHANGES, SRC_MARA
from tallybridge.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    is_valid_change,
    upsert_latest,
    get_rejected_changes,
)
from tallybridge.operators.frames import union_all
from tallybridge.operators.joins import lookup_join, with_size_statistics
from tallybridge.operators.pairing import find_unmatched_rows
from tallybridge.operators.tally import pick_per_key, count_by_key
from tallybridge.session import run_concurrently
from tallybridge.sources.extract_lines import (
    LOADED,
    field_columns,
    parse_lines,
    drop_headers,
)
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import publish, state_folder
from tallybridge.sources.scratch import materialize
from tallybridge.sources.stored_table import VersionedTable


def changes_into_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the target materials.

    The persisted table retains each material's latest change, including delete tombstones, so an
    older change in a later run cannot overwrite or restore a row. Invalid changes are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "changes_into_target", output_dir)
    feed = inputs[MARA_CHANGES]
    valid_changes = feed.filter(is_valid_change("matnr")).select(
        *MARA.columns, "op", *CHANGE_ORDER
    )
    table = VersionedTable(
        folder / MARA.name, _add_missing_columns(inputs[MARA], valid_changes)
    )
    merged, _ = run_concurrently(
        spark,
        lambda: table.replace(
            upsert_latest(table.read(), valid_changes, "matnr", CHANGE_ORDER)
        ),
        lambda: publish(get_rejected_changes(feed, "matnr"), folder, "quarantine"),
    )
    active_rows = merged.filter(~col("op").eqNullSafe(DELETE))
    return active_rows.select(*MARA.columns, col("change_id").alias("last_change_id"))


def extract_into_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incremental extract files into staging, keeping the latest record per material.

    Records are ordered by file name, then line number; both are persisted with the row. Malformed
    lines and records without a key are quarantined. ``action`` indicates whether this run's files
    ``inserted`` or ``updated`` a row, or whether it was ``kept``.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "extract_into_staging", output_dir)
    lines = drop_headers(inputs[EXTRACT_LINES]).filter(col("table_name") == MARA.label)
    rejection_reason = when(col("status") != LOADED, col("status")).when(
        isnull("matnr"), "no_key"
    )
    parsed = materialize(
        parse_lines(lines)
        .select(*lines.columns, "status", *field_columns(MARA))
        .withColumn("reason", rejection_reason)
        .withColumn("line", when(isnotnull("reason"), col("line")))
    )
    valid_records = parsed.filter("reason IS NULL").select(
        *MARA.columns, *EXTRACT_LINES.key
    )
    rejected = (
        parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason").distinct()
    )

    table = VersionedTable(
        folder / SRC_MARA.name, _add_missing_columns(inputs[SRC_MARA], valid_records)
    )
    existing = table.read()
    merged, _ = run_concurrently(
        spark,
        lambda: table.replace(
            upsert_latest(existing, valid_records, "matnr", EXTRACT_LINES.key)
        ),
        lambda: publish(rejected, folder, "quarantine"),
    )
    actions = (
        count_by_key(["matnr"], delivered=valid_records, known=existing)
        .filter("delivered > 0")
        .selectExpr("matnr", "IF(known > 0, 'updated', 'inserted') AS action")
    )
    # Only rows loaded from an extract file can have an action, and they are unique per material.
    upserted = merged.filter("file_name IS NOT NULL").join(actions, "matnr", "left")
    result = union_all(
        [merged.filter("file_name IS NULL"), upserted], fill_missing=True
    )
    return result.selectExpr(*MARA.columns, "nvl(action, 'kept') AS action")


def repair_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the target from the source: insert missing materials and correct mismatched weights.

    A source material is valid only if all its rows are identical and its weight is null or fully
    numeric. Other source rows are not applied and are written to ``held_back`` for review.
    ``action`` indicates whether this run ``inserted``, ``corrected`` or ``kept`` a row.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "repair_target", output_dir)
    source = inputs[SRC_MARA]
    materials = materialize(_with_rejection_reason(source))
    table = VersionedTable(
        folder / MARA.name, inputs[MARA].withColumn("action", lit("kept"))
    )

    def apply_repairs() -> DataFrame:
        valid_source = materials.filter("reason IS NULL").withColumn(
            "ntgew", leading_number("ntgew")
        )
        return table.replace(
            _repair_target(table.read().drop("action"), valid_source.drop("reason"))
        )

    def write_rejected_rows() -> DataFrame:
        rejected_keys = with_size_statistics(
            materials.filter("reason IS NOT NULL").select("matnr", "reason")
        )
        rejected_rows = lookup_join(
            source, rejected_keys, ["matnr"], "inner", nulls_equal=True
        )
        return publish(rejected_rows, folder, "held_back")

    repaired, _ = run_concurrently(spark, apply_repairs, write_rejected_rows)
    return repaired


def _with_rejection_reason(source: DataFrame) -> DataFrame:
    """Return one row per source material with its rejection ``reason``, which is null if valid."""
    attributes = struct(SRC_MARA.attributes)
    rejection_reason = (
        when(isnull("matnr"), "no_key")
        .when(expr("NOT least <=> greatest"), "conflicting_rows")
        .when(~is_number("least.ntgew", padding=" "), "unclear_weight")
    )
    min_max_exprs = (
        F.min(attributes).alias("least"),
        F.max(attributes).alias("greatest"),
    )
    materials = pick_per_key(source, ["matnr"], *min_max_exprs)
    return materials.select("matnr", "least.*", rejection_reason.alias("reason"))


def _repair_target(target: DataFrame, valid_source: DataFrame) -> DataFrame:
    is_weight_mismatch = col("ntgew") != col("source_weight")
    corrections = {
        "action": when(is_weight_mismatch, "corrected").otherwise("kept"),
        "ntgew": when(is_weight_mismatch, col("source_weight")).otherwise(col("ntgew")),
    }
    source_weights = valid_source.selectExpr("matnr", "ntgew AS source_weight")
    existing = lookup_join(target, source_weights, ["matnr"]).withColumns(corrections)
    missing = find_unmatched_rows(valid_source, target, ["matnr"])
    inserted = missing.withColumn("action", lit("inserted"))
    return existing.drop("source_weight").unionByName(inserted)


def _add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add the columns of ``reference_df`` that ``df`` lacks, filled with nulls."""
    return union_all([df, reference_df.limit(0)], fill_missing=True)
