"""Key and weight helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallybridge.functions.numbers import leading_number
from tallybridge.model import MARA, SRC_MARA, Table
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.sources.inputs import Inputs

SIDES = ("source", "target")


def union_materials(inputs: Inputs) -> DataFrame:
    """Union the source and target materials, with numeric weights and a ``side`` label."""
    side_dfs = zip(SIDES, inputs.both_sides(MARA))
    return union_all(labelled(df, side=side) for side, df in side_dfs)


def padded_key_columns(table: Table) -> list[Column]:
    """Return the key as ``key1`` and ``key2``, padded with null so all tables share one schema."""
    first, second = (*table.key, "CAST(NULL AS STRING)")[:2]
    return [expr(f"{first} AS key1"), expr(f"{second} AS key2")]


def weights_differ(source_text: str, target_weight: str) -> Column:
    """Return an exact weight mismatch predicate, which is null (no mismatch) if either is null."""
    return leading_number(source_text) != col(target_weight)


def with_migration_outcome(source_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``is_defective``: the material is missing from the target or any target weight differs.

    A weight differs from at least one target weight if and only if it differs from their minimum
    or maximum. Joining on those aggregates avoids fan-out from duplicate target rows.
    """
    agg_exprs = ("true AS _arrived", "min(ntgew) AS _least", "max(ntgew) AS _most")
    target_weights_df = inputs[MARA].groupBy("matnr").agg(*map(expr, agg_exprs))
    is_defective = expr(
        "_arrived IS NULL OR (_weight != _least OR _weight != _most) IS TRUE"
    )
    return (
        lookup_join(source_df, target_weights_df, ["matnr"], sampled=inputs[SRC_MARA])
        .withColumn("_weight", leading_number("ntgew"))
        .select(*source_df.columns, is_defective.alias("is_defective"))
    )
