"""Small helpers for assembling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(column: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), dfs)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate per column, aliased to the same name and 0 for empty input."""
    return [expr(f"nvl(sum({name}), 0) AS {name}") for name in map(quoted, columns)]


def labelled(frame: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns to ``frame`` to identify its rows in a union."""
    return frame.select(
        *(lit(value).alias(name) for name, value in labels.items()), "*"
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small constant DataFrame, embedded in the query plan so Spark knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
