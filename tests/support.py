"""Helpers for writing small test tables and comparing job results with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tallybridge import model
from tallybridge.plans.quality.orders import CUSTOMER, LINEITEM, ORDERS
from tallybridge.plans.sql import PARSED_LINES
from tallybridge.sources.inputs import Inputs

ALL_TABLES = (
    *model.MASTER_TABLES,
    model.EXTRACT_LINES,
    model.SRC_MARA_CHANGES,
    model.MARA_CHANGES,
    model.DQ_RULES,
    CUSTOMER,
    ORDERS,
    LINEITEM,
)


def add_file(data_dir: Path, table: model.Table, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark ignores files with a leading underscore, so streams never read a partially written file.
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(
    data_dir: Path, rows: Mapping[model.Table, Sequence], files: int = 1
) -> str:
    """Write all tables and return the directory path. Tables not in ``rows`` are written empty."""
    for table in ALL_TABLES:
        for part in range(files):
            add_file(data_dir, table, rows.get(table, [])[part::files])
    return str(data_dir)


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.read_parquet(
                    str(files), hive_partitioning=False
                ).create_view(table.name)
        return pa.table(connection.sql(sql))


def read_parquet_folder(directory: Path) -> pa.Table:
    """Read Parquet files recursively with PyArrow, without inferring partition columns."""
    files = [str(path) for path in directory.rglob("*.parquet") if path.is_file()]
    return pq.read_table(files, partitioning=None) if files else pa.table({})


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert rows match in any order, counting duplicates and tolerating float rounding errors."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(actual, expected)


def assert_lines_are_staged_once(spark, data_dir: Path, output_dir: Path) -> None:
    """Assert that each extract line is either staged or quarantined exactly once."""
    staging = Inputs(spark, output_dir / "staging")
    for target, source in model.SOURCE_OF.items():
        loaded_sql = (
            f"{PARSED_LINES} WHERE status = 'loaded' AND table_name = '{target.label}'"
        )
        records = run_duckdb_query(data_dir, f"SELECT fields FROM {loaded_sql}")[
            "fields"
        ].to_pylist()
        assert_same_rows(staging[source], records)
    rejected_sql = f"SELECT file_name, line_no, status FROM {PARSED_LINES} WHERE status != 'loaded'"
    quarantine = read_parquet_folder(output_dir / "quarantine").select(
        ["file_name", "line_no", "reason"]
    )
    assert_same_rows(quarantine, run_duckdb_query(data_dir, rejected_sql))


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return (True, repr(value))
    return (False, 0) if value is None else (True, value)


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-11)
    return mine == theirs
