"""Validate raw lines of delimited extract files and split them into fields.

Fields are separated by ``;``. A field either contains no double quote or semicolon, or is fully
enclosed in double quotes with inner quotes doubled. Whitespace is preserved and backslashes are
literal. Multiline records are not supported, so a malformed line cannot corrupt the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tallybridge.model import SOURCE_OF, TARGETS, Table
from tallybridge.session import map_concurrently
from tallybridge.sources.folders import Folder
from tallybridge.sources.outputs import publish

HEADER_LINE = 1
LOADED = "loaded"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"


def drop_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") != HEADER_LINE)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` column, and the parsed ``fields`` for lines with status ``loaded``.

    Rejected lines get the first matching status of ``unknown_table``, ``empty``, ``bad_quotes``
    and ``wrong_field_count``. An unquoted empty field is null; a quoted one is an empty string.
    """
    line = col("line")
    table_name = col("table_name")
    raw_fields = col("raw_fields")
    split_fields = when(~line.contains('"'), split(line, ";")).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(";")), lit(f"({_FIELD_PATTERN});")),
    )
    expected_count = coalesce(
        *(when(table_name == t.label, len(t.columns)) for t in TARGETS)
    )
    status = (
        when(expected_count.isNull(), "unknown_table")
        .when(line == "", "empty")
        .when(raw_fields.isNull(), "bad_quotes")
        .when(size(raw_fields) != expected_count, "wrong_field_count")
        .otherwise(LOADED)
    )
    return (
        lines_df.withColumn("raw_fields", split_fields)
        .withColumn("status", status)
        .withColumn(
            "fields", when(col("status") == LOADED, transform(raw_fields, _unquote))
        )
        .drop("raw_fields")
    )


def field_columns(table: Table) -> list[Column]:
    """Return expressions that map a loaded line's ``fields`` to the table's named columns."""
    return [
        expr(f"fields[{position}] AS {name}")
        for position, name in enumerate(table.columns)
    ]


def stage_records(
    parsed_df: DataFrame, folder: Folder, part: str | None = None
) -> None:
    """Write loaded lines to the four staging tables, and all other lines to the quarantine.

    If ``part`` is given, only that partition of each dataset is overwritten.
    """
    is_loaded = col("status") == LOADED
    datasets = {
        f"staging/{SOURCE_OF[table].name}.parquet": parsed_df.filter(
            is_loaded & (col("table_name") == table.label)
        ).select(field_columns(table))
        for table in TARGETS
    }
    datasets["quarantine"] = parsed_df.filter(~is_loaded).selectExpr(
        "file_name", "line_no", "table_name", "line", "status AS reason"
    )
    map_concurrently(
        folder.spark,
        lambda name: publish(
            datasets[name], folder, f"{name}/{part}" if part else name
        ),
        datasets,
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )
