"""Root-cause analysis of drift between source and target after all changes are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallybridge.model import MARA, MARA_CHANGES, SRC_MARA, SRC_MARA_CHANGES
from tallybridge.operators.changes import CHANGE_ORDER, DELETE, is_valid_change
from tallybridge.operators.frames import union_all
from tallybridge.operators.tally import pick_per_key
from tallybridge.plans.shared import SIDES
from tallybridge.sources.inputs import Inputs

# A mismatched weight pair exists if and only if either side's min differs from the other's max.
_FINDING_EXPR = """
    CASE WHEN source.is_live AND NOT target.is_live THEN 'missing'
         WHEN target.is_live AND NOT source.is_live THEN 'extra'
         WHEN source.is_live AND (source.least != target.most OR source.most != target.least)
              THEN 'mismatch' END"""

_CAUSE_EXPR = """
    CASE WHEN source_change_id IS NULL AND target_change_id IS NULL THEN 'initial_load'
         WHEN target_change_id IS NULL THEN 'not_delivered'
         WHEN copied_id IS NULL THEN 'hand_edit'
         WHEN is_own_change IS NULL THEN 'no_source_change'
         WHEN copied_id = source_change_id THEN 'altered'
         WHEN was_delivered THEN 'overwritten'
         ELSE 'not_delivered' END"""


def drift_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why each material is out of sync after applying both change feeds.

    The ``finding`` is ``missing``, ``extra`` or ``mismatch``. The ``cause`` is derived from each
    side's latest change, and both change IDs are included:

    initial_load      neither side has changed the material
    not_delivered     the latest source change never reached the target
    hand_edit         the latest target change was a manual edit
    no_source_change  the latest target change references an unknown source change for this material
    altered           the latest source change was replicated, but with a different result
    overwritten       the latest source change was replicated, then overwritten by an older one
    """
    inputs = Inputs(spark, data_dir)
    source_changes_df, target_changes_df = (
        inputs.typed(feed).filter(is_valid_change("matnr"))
        for feed in (SRC_MARA_CHANGES, MARA_CHANGES)
    )
    # Both lookups have one row per join key, and the change ID spreads hot materials over many keys.
    source_ids_df = source_changes_df.selectExpr(
        "matnr", "change_id AS copied_id", "true AS is_own_change"
    )
    delivered_ids_df = target_changes_df.selectExpr(
        "matnr", "src_change_id source_change_id", "true AS was_delivered"
    )
    return (
        _find_current_differences(
            inputs.typed(SRC_MARA), source_changes_df, inputs[MARA], target_changes_df
        )
        .join(source_ids_df.distinct(), ["matnr", "copied_id"], "left")
        .join(delivered_ids_df.distinct(), ["matnr", "source_change_id"], "left")
        .selectExpr(
            "matnr",
            "finding",
            f"{_CAUSE_EXPR} cause",
            "source_change_id",
            "target_change_id",
        )
    )


def _find_current_differences(
    source_df: DataFrame,
    source_changes_df: DataFrame,
    target_df: DataFrame,
    target_changes_df: DataFrame,
) -> DataFrame:
    """Find materials that currently differ, using one aggregation over both tables and feeds."""
    change_fields = f"{', '.join(CHANGE_ORDER)}, op != '{DELETE}' AS is_live, ntgew"
    input_dfs = [
        source_df.selectExpr("matnr", "true AS in_source", "ntgew AS source_weight"),
        target_df.selectExpr("matnr", "true AS in_target", "ntgew AS target_weight"),
        source_changes_df.selectExpr(
            "matnr", f"struct({change_fields}) AS source_change"
        ),
        target_changes_df.selectExpr(
            "matnr", f"struct({change_fields}, src_change_id) AS target_change"
        ),
    ]

    def build_state_expr(side: str) -> str:
        latest = f"max({side}_change)"
        weight_col = f"{side}_weight"
        initial_state = f"count(in_{side}) > 0 AS is_live, min({weight_col}) AS least, max({weight_col}) AS most"
        latest_state = f"{latest}.is_live AS is_live, {latest}.ntgew AS least, {latest}.ntgew AS most"
        return f"IF({latest} IS NULL, struct({initial_state}), struct({latest_state})) AS {side}"

    materials_df = pick_per_key(
        union_all(input_dfs, fill_missing=True).filter("matnr IS NOT NULL"),
        ["matnr"],
        *(expr(build_state_expr(side)) for side in SIDES),
        *(expr(f"max({side}_change).change_id AS {side}_change_id") for side in SIDES),
        expr("max(target_change).src_change_id AS copied_id"),
    )
    return materials_df.withColumn("finding", expr(_FINDING_EXPR)).dropna(
        subset="finding"
    )
