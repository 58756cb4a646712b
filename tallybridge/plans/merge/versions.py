"""SCD Type 2 history of the target materials, for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from tallybridge.model import MARA, MARA_CHANGES
from tallybridge.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    is_valid_change,
    get_rejected_changes,
)
from tallybridge.operators.frames import union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.ordering import with_successor
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import publish, state_folder
from tallybridge.sources.scratch import materialize
from tallybridge.sources.stored_table import VersionedTable


def material_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the target's change feed into an SCD Type 2 history of material versions.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
    unbounded. Initial rows are valid until their material's first change, and a delete only closes
    the previous version. The versions valid at a timestamp form the table's snapshot at that time.

    The persisted history retains every change, including deletes, so merges are idempotent and
    feeds can be applied in any order. Only materials present in the feed are recomputed. Invalid
    changes are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    folder = state_folder(inputs, "material_versions", output_dir)
    feed = (
        inputs[MARA_CHANGES]
        .filter(is_valid_change("matnr"))
        .select(*MARA.columns, "op", *CHANGE_ORDER)
    )
    empty_history = feed.limit(0).withColumn("valid_to", col("changed_at"))
    table = VersionedTable(
        folder / "versions", union_all([inputs[MARA], empty_history], True)
    )
    initial_rows, stored_changes = (
        table.read().filter(condition) for condition in ("op IS NULL", "op IS NOT NULL")
    )

    changed_keys = materialize(
        feed.groupBy("matnr").agg(F.min("changed_at").alias("first_change"))
    )
    initial_versions = lookup_join(initial_rows, changed_keys, ["matnr"]).withColumn(
        "valid_to", least("valid_to", "first_change")
    )
    changes = (
        lookup_join(stored_changes, changed_keys, ["matnr"], "semi")
        .select(feed.columns)
        .union(feed)
    )
    recomputed = with_successor(changes.distinct(), ["matnr"], CHANGE_ORDER).selectExpr(
        *feed.columns, "successor.changed_at AS valid_to"
    )
    unchanged = lookup_join(stored_changes, changed_keys, ["matnr"], "anti")
    history = table.replace(
        union_all([initial_versions.drop("first_change"), recomputed, unchanged])
    )
    publish(get_rejected_changes(inputs[MARA_CHANGES], "matnr"), folder, "quarantine")

    # A change superseded at the same timestamp has an empty validity interval, so exclude it.
    effective_versions = history.filter(
        f"op IS NULL OR op != '{DELETE}' AND NOT changed_at <=> valid_to"
    )
    return effective_versions.selectExpr(
        *MARA.columns, "change_id", "changed_at AS valid_from", "valid_to"
    )
