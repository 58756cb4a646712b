"""Apply a change data capture (CDC) feed of inserts, updates and deletes to a table.

Each change has an ``op`` and the full after-image of the row, and is sequenced by ``changed_at``,
then ``change_id``. Only the latest change per key is applied, so out-of-order and duplicate
deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tallybridge.operators.pairing import find_unmatched_rows
from tallybridge.operators.tally import pick_per_key

INSERT, UPDATE, DELETE = "I", "U", "D"
CHANGE_ORDER = ("changed_at", "change_id")


def is_valid_change(key: str) -> Column:
    """Return whether a change has a non-null key and a known operation."""
    return isnotnull(key) & col("op").isin(INSERT, UPDATE, DELETE).eqNullSafe(True)


def rejection_reason(key: str) -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    return when(isnull(key), "no_key").when(~is_valid_change(key), "unknown_op")


def get_rejected_changes(change_feed: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated invalid changes with their rejection ``reason``."""
    return (
        change_feed.withColumn("reason", rejection_reason(key))
        .dropna(subset="reason")
        .distinct()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra per-key aggregates.

    Uses an aggregation rather than a window, so each task emits only one row per key and streaming
    DataFrames are supported.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(struct(*order_by, *value_columns)).alias("latest")
    return (
        pick_per_key(df, keys, latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def apply_changes(target: DataFrame, change_feed: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with the change feed applied.

    The latest change for a key replaces all its rows with a single row, or deletes them. All other
    rows are preserved, including duplicates and rows with null keys.
    """
    changes = change_feed.filter(is_valid_change(key)).select(
        *target.columns, "op", *CHANGE_ORDER
    )
    upserts = latest_per_key(changes, [key], CHANGE_ORDER).filter(col("op") != DELETE)
    return find_unmatched_rows(target, changes, [key]).unionByName(
        upserts.select(target.columns)
    )


def upsert_latest(
    target: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into a target with the same columns, keeping the latest by ``order_by``.

    Previously upserted rows are compared with the updates, so upserts are idempotent and can run in
    any order. Original rows have a null ``order_by`` and are replaced by any matching update.
    """
    is_original = isnull(order_by[0])
    candidates = updates.unionByName(target.filter(~is_original))
    unchanged = find_unmatched_rows(target.filter(is_original), updates, [key])
    return unchanged.unionByName(latest_per_key(candidates, [key], order_by))
