"""User-supplied extracts: ingest and stage delimited files, and parse their weights as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from tallybridge.functions.numbers import is_number, leading_number
from tallybridge.model import EXTRACT_LINES, SRC_MARA
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.ordering import sum_before
from tallybridge.sources.extract_lines import (
    HEADER_LINE,
    parse_lines,
    stage_records,
    drop_headers,
)
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish
from tallybridge.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of UTF-8 text files as the ``extract_lines`` table.

    Each file name starts with its table name, as in ``mara_0001.csv``. Large files are read in
    parallel splits; lines are numbered per split, then offset by the line count of earlier splits.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_name",
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    preceding_line_count = sum_before(
        "lines", Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = materialize(
        lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select(
            *split_keys,
            (HEADER_LINE + preceding_line_count - col("first")).alias("offset"),
        )
    )
    return lookup_join(lines, offsets, split_keys, "inner").selectExpr(
        "file_name",
        "INT(position + offset) AS line_no",
        "upper(regexp_extract(file_name, '^[^_.]*', 0)) AS table_name",
        "line",
    )


def receive_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of text files into the table of numbered lines that the load jobs read.

    Here ``data_dir`` holds the raw files, each named after its table, as in ``mara_0001.csv``.
    """
    folder = output_folder(Inputs(spark, data_dir), "receive_extract_files", output_dir)
    return publish(read_lines(spark, data_dir), folder, f"{EXTRACT_LINES.name}.parquet")


def load_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delimited extract files into staging, keeping malformed lines quarantined and traceable.

    The result, also written as ``load_log``, has one row per non-header line. Lines delivered more
    than once are deduplicated.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "load_extract_files", output_dir)
    lines = drop_headers(inputs[EXTRACT_LINES]).distinct()
    # Sort so that filtering the log for one staging table can skip the other tables' Parquet pages.
    parsed = parse_lines(lines).sortWithinPartitions(concat("status", "table_name"))
    load_log = publish(parsed, folder, "load_log")
    stage_records(load_log, folder)
    return load_log.drop("line")


def typed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract's text weights as numbers, with the lenient rule used in comparisons.

    ``is_clean`` indicates whether the entire text is a number, ignoring whitespace.
    """
    return Inputs(spark, data_dir)[SRC_MARA].select(
        "matnr",
        col("ntgew").alias("ntgew_text"),
        leading_number("ntgew").alias("ntgew_value"),
        is_number("ntgew").alias("is_clean"),
    )
