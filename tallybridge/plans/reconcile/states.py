"""Derive and compare source and target states of changed materials, for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallybridge.operators.changes import CHANGE_ORDER, DELETE, is_valid_change
from tallybridge.operators.frames import union_all
from tallybridge.plans.shared import SIDES, weights_differ


def union_change_feeds(
    source_changes_df: DataFrame, target_changes_df: DataFrame
) -> DataFrame:
    """Union the valid changes, storing each resulting state in a ``source`` or ``target`` struct."""
    state = struct(*CHANGE_ORDER, (col("op") != DELETE).alias("is_live"), "ntgew")
    return union_all(
        (
            changes_df.filter(is_valid_change("matnr")).select(
                "matnr", "changed_at", state.alias(side)
            )
            for side, changes_df in zip(SIDES, (source_changes_df, target_changes_df))
        ),
        fill_missing=True,
    )


def latest_state_aggregates() -> list[Column]:
    """Return aggregates for each side's latest state; the structs sort by ``CHANGE_ORDER`` first."""
    return [F.max(side).alias(side) for side in SIDES]


def is_live(side: str) -> Column:
    """Check that the given side has a state and that it is not a delete."""
    return expr(f"{side}.is_live IS TRUE")


def classify_difference() -> Column:
    """Classify a material as ``missing``, ``extra`` or ``mismatch``; null if it is in sync."""
    source_is_live, target_is_live = map(is_live, SIDES)
    return (
        when(source_is_live & ~target_is_live, "missing")
        .when(target_is_live & ~source_is_live, "extra")
        .when(
            source_is_live & weights_differ("source.ntgew", "target.ntgew"), "mismatch"
        )
    )
