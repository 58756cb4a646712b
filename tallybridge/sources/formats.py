"""Supported file formats, with the reader and writer options for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("parquet", "orc", "json", "csv")

# Standard CSV with a header: quotes are doubled, backslashes are literal, whitespace is preserved.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Write explicit nulls so that every line has all columns, and keep microsecond precision.
_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def reader_options(file_format: str) -> dict[str, str]:
    """Return options that read a file losslessly and fail fast on schema violations."""
    if file_format == "csv":
        return {
            **_CSV,
            "mode": "FAILFAST",
            "multiLine": "true",
            "enforceSchema": "false",
            # Defaults to the NUL character, which would then be dropped from quoted fields.
            "charToEscapeQuoteEscaping": '"',
            # An unquoted empty field is null and a quoted one is an empty string. Spark only
            # distinguishes them if nullValue is non-empty, so use a sentinel that no file contains.
            "nullValue": uuid.uuid4().hex,
        }
    return {"mode": "FAILFAST"} if file_format == "json" else {}


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a file or a folder of files with an explicit schema, without schema inference."""
    return spark.read.load(
        path, _validate_format(file_format), schema, **reader_options(file_format)
    )


def write_files(
    df: DataFrame, path: str, file_format: str, mode: str = "overwrite", **options: str
) -> None:
    """Write a DataFrame as a folder of files, overwriting existing data by default."""
    default_options = {"csv": _CSV, "json": _JSON}.get(file_format, {})
    df.write.save(
        path, _validate_format(file_format), mode, **default_options | options
    )


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose one of {FORMATS}."
        )
    return file_format
