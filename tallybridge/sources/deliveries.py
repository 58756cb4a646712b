"""Read a table's raw input files, rejecting any with missing columns.

Spark fills missing columns with nulls, which would let comparisons pass silently, so every file
is first validated against the declared columns. Columns are matched by name, ignoring case and
order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    decode,
    from_json,
    lit,
    lower,
    map_contains_key,
    min_by,
    monotonically_increasing_id,
    transform_keys,
    trim,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallybridge.model import Table
from tallybridge.sources.folders import escape_glob
from tallybridge.sources.formats import read_files, reader_options

# Up to this many Parquet footers are faster to read sequentially on the driver than in a Spark job.
FOOTERS_READ_DIRECTLY = 16

# SQL literal for each data type that is greater than nearly all real values.
_SENTINEL_BY_TYPE = {
    "string": "'\U0010ffff'",
    "array<string>": "array('\U0010ffff')",
    "int": str(2**31 - 1),
    "bigint": str(2**63 - 1),
    "double": "1.79E308",
    "timestamp": "TIMESTAMP '9999-01-01 00:00:00Z'",
}


class MissingColumn(ValueError):
    """Raised when a file is missing a column declared in its table's schema."""


@dataclass(frozen=True)
class Delivery:
    """An input file, or a folder of files, for one table.

    CSV files must have a header and use ``delimiter``; JSON files must have one object per line.
    ``encoding`` applies to both.
    """

    location: str
    file_format: str = "parquet"
    delimiter: str = ","
    encoding: str = "UTF-8"

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the files with the table's schema, raising ``MissingColumn`` eagerly if invalid."""
        reader = {"csv": self._read_csv, "json": self._read_json}.get(self.file_format)
        return (reader or self._read_columnar)(spark, table)

    def _read_columnar(self, spark: SparkSession, table: Table) -> DataFrame:
        df = read_files(spark, self.location, self.file_format, table.schema)
        files = df._jdf.inputFiles()
        if self.file_format == "parquet" and len(files) <= FOOTERS_READ_DIRECTLY:
            for file in files:
                _require_columns(table, file, _parquet_columns(spark, file))
            return df

        # Default missing columns to a sentinel and filter on it. Predicate pushdown then uses the
        # footer statistics to skip nearly all valid files without scanning their rows.
        sentinel_schema, predicates = StructType(), []
        for field in table.schema:
            sentinel = _SENTINEL_BY_TYPE[field.dataType.simpleString()]
            sentinel_schema.add(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            predicates.append(f"{field.name} = {sentinel}")
        candidates_df = read_files(
            spark, self.location, self.file_format, sentinel_schema
        )
        candidates_df = (
            candidates_df.filter(" OR ".join(predicates))
            .select("_metadata.file_path")
            .distinct()
        )
        for (file,) in candidates_df.toLocalIterator():
            _require_columns(
                table,
                file,
                spark.read.load(_uri_to_read_path(file), self.file_format).columns,
            )
        return df

    def _read_json(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read and validate JSON Lines files.

        Writers may omit null fields, so a column is missing only if no line in the file has it.
        """
        lines_df = spark.read.text(self.location).select("value", "_metadata.file_path")
        parsed_df = parse_json_lines(lines_df, self.encoding)
        presence_flags = (
            F.max(map_contains_key("members", name)).alias(name)
            for name in table.columns
        )
        files_df = parsed_df.groupBy("file_path").agg(*presence_flags)
        if invalid_file := files_df.filter(
            f"NOT ({' AND '.join(table.columns)})"
        ).first():
            _require_columns(
                table,
                invalid_file.file_path,
                filter(invalid_file.__getitem__, table.columns),
            )
        return parsed_df.select(json_columns(table))

    def _read_csv(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read and validate CSV files, batching those that share a header."""
        files_by_header_df = (
            spark.read.text(self.location)
            .filter("_metadata.file_block_start = 0 AND value != ''")
            .select(
                "_metadata.file_path",
                "value",
                monotonically_increasing_id().alias("place"),
            )
            .groupBy("file_path")
            .agg(min_by(xxhash64("value"), "place").alias("header"))
            .groupBy("header")
            .agg(collect_list("file_path"))
        )
        options = {
            **reader_options("csv"),
            "sep": self.delimiter,
            "encoding": self.encoding,
        }
        types = {field.name: field.dataType for field in table.schema}
        df = spark.range(0).select(
            [lit(None).cast(types[name]).alias(name) for name in types]
        )
        for _, files in files_by_header_df.collect():
            header = spark.read.load(
                _uri_to_read_path(files[0]), "csv", **options
            ).columns
            _require_columns(table, files[0], header)
            fields = [
                StructField(c, types.get(c.lower(), StringType())) for c in header
            ]
            batch_df = spark.read.load(
                list(map(_uri_to_read_path, files)),
                "csv",
                StructType(fields),
                **options,
            )
            df = df.union(batch_df.select(table.columns))
        return df


def parse_json_lines(lines_df: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Parse non-blank JSON lines into a ``members`` map of lowercase keys to string values."""
    text = decode(col("value").cast("binary"), encoding)
    members = from_json(text, "map<string, string>", reader_options("json"))
    normalized_members = transform_keys(members, lambda key, _: lower(key))
    return lines_df.filter(trim("value") != "").withColumn(
        "members", normalized_members
    )


def json_columns(table: Table) -> list[Column]:
    """Extract the table's typed columns from the ``members`` map added by ``parse_json_lines``."""

    def cast_value(text: Column, data_type: DataType) -> Column:
        return (
            from_json(text, data_type)
            if isinstance(data_type, ArrayType)
            else text.cast(data_type)
        )

    return [
        cast_value(col("members")[f.name], f.dataType).alias(f.name)
        for f in table.schema
    ]


def _require_columns(table: Table, file: str, names: Iterable[str]) -> None:
    """Raise ``MissingColumn`` unless every column is in the file or its partition path."""
    present = {
        name.lower() for name in (*names, *re.findall(r"/(\w+)=", unquote(file)))
    }
    if missing := [name for name in table.columns if name not in present]:
        raise MissingColumn(
            f"{file} lacks the column {', '.join(missing)} of {table.name}."
        )


def _parquet_columns(spark: SparkSession, file: str) -> list[str]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(file))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path)
    return [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]


def _uri_to_read_path(uri: str) -> str:
    """Decode a Spark file URI and escape glob characters so the path matches only that file."""
    return escape_glob(unquote(uri))
