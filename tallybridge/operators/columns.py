"""Compute the same metrics for many columns of a table in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], Sequence[str]]
) -> DataFrame:
    """Return one row of aggregates per upper-cased ``column_name``, even for an empty table.

    ``build_aggs`` takes a column name and returns the aliased SQL aggregates for its row.
    """
    structs = (
        f"struct('{name.upper()}' AS column_name, {', '.join(build_aggs(name))})"
        for name in columns
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS figures").selectExpr(
        "inline(figures)"
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_name: str = "value",
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot string columns to ``id_columns``, ``column_name`` and the value, keeping nulls."""
    aliased_columns = [expr(f"{name} AS {name.upper()}") for name in columns]
    return df.unpivot(list(id_columns), aliased_columns, "column_name", value_name)
