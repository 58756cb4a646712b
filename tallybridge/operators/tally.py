"""Table comparison using per-key row counts instead of joins.

A key's count in each table determines whether it is missing, extra, duplicated or orphaned. One
aggregation over the union of the tables gives all those counts. It shuffles once regardless of the
number of tables, and map-side aggregation reduces a key with billions of rows to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallybridge.operators.frames import quoted, union_all
from tallybridge.operators.grouping import summarise_by_key
from tallybridge.session import shuffle_partitions

COPIES_PER_CHUNK = 50_000


def count_by_key(keys: Sequence[str], /, **sides: DataFrame) -> DataFrame:
    """Count each side's rows per key, in a column named after the side. Nulls compare as equal."""
    unioned = union_all(
        df.selectExpr(*map(quoted, keys), f"{position} AS _side")
        for position, df in enumerate(sides.values())
    )
    count_exprs = [
        expr(f"count_if(_side = {i}) AS {name}") for i, name in enumerate(sides)
    ]
    return summarise_by_key(
        unioned, keys, lambda df: df.groupBy(*keys).agg(*count_exprs)
    )


def collapse_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    """Deduplicate rows, storing each row's number of occurrences in ``count_column``."""
    return df.groupBy(df.columns).agg(expr(f"count(*) AS {count_column}"))


def expand_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    """Reverse ``collapse_duplicates``, shuffling in chunks to spread a hot row across tasks."""
    offsets_expr = (
        f"explode(sequence(0L, {count_column} - 1, {COPIES_PER_CHUNK}L)) AS _start"
    )
    chunks = df.filter(f"{count_column} > 0").selectExpr("*", offsets_expr)
    chunk_size = f"INT(least({count_column} - _start, {COPIES_PER_CHUNK}))"
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
        .selectExpr("*", f"explode(array_repeat(0, {chunk_size})) AS _copy")
        .drop(count_column, "_start", "_copy")
    )


def pick_per_key(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Group by ``keys`` and apply aggregates that select a string or struct, such as ``min``.

    Spark uses sort-based aggregation for these, and its fast prefix comparison covers only the first
    eight bytes, which zero-padded numbers all share. A hash of the key is therefore prepended.
    """
    return df.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(*agg_exprs).drop("_hash")
