"""Export extracts to other file formats and verify that the round trip is lossless."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallybridge.functions.hashes import checksum
from tallybridge.model import MARA, SRC_MAKT, SRC_MARA, Table
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.tally import count_by_key
from tallybridge.session import map_concurrently
from tallybridge.sources.formats import FORMATS, read_files, write_files
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder
from tallybridge.sources.scratch import materialize

EXCHANGED_TABLES = (SRC_MAKT, SRC_MARA, MARA)
ORIGINAL = "original"


def format_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export extracts as CSV, JSON, ORC and Parquet, and read them back to check for data loss.

    The metrics describe the data read back. ``rows_differing`` must be 0: it counts the rows that
    are extra or missing in the copy, including duplicates.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "format_round_trip", output_dir)

    def write_and_read_back(export: tuple[Table, str]) -> DataFrame:
        table, file_format = export
        path = (folder / file_format / f"{table.name}.{file_format}").path
        write_files(inputs[table], path, file_format)
        return read_files(spark, path, file_format, table.schema)

    exports = list(product(EXCHANGED_TABLES, FORMATS))
    return compare_copies(
        inputs,
        dict(zip(exports, map_concurrently(spark, write_and_read_back, exports))),
    )


def compare_copies(
    inputs: Inputs, copies: dict[tuple[Table, str], DataFrame]
) -> DataFrame:
    """Compute control totals and differing row counts for ``copies``, keyed by table and format.

    A copy whose checksum matches the original's is verified in a single scan. Only mismatched
    copies are shuffled, to count the rows that differ.
    """
    originals = {(table, ORIGINAL): inputs[table] for table, _ in copies}
    original_checksum = F.max(when(col("file_format") == ORIGINAL, col("checksum")))
    checksum_matches = col("checksum") == original_checksum.over(
        Window.partitionBy("table_name")
    )
    metrics = materialize(
        union_all(
            labelled(
                _control_totals(df, table),
                file_format=file_format,
                table_name=table.label,
            )
            for (table, file_format), df in (copies | originals).items()
        ).withColumn("is_whole", checksum_matches)
    )

    rows_differing = lit(0).cast("long")
    tables_by_label = {table.label: table for table, _ in copies}
    for mismatch in metrics.filter("NOT is_whole").collect():
        table, file_format = tables_by_label[mismatch.table_name], mismatch.file_format
        counts = count_by_key(
            table.columns, original=inputs[table], copy=copies[table, file_format]
        )
        diff_count = counts.selectExpr("sum(abs(copy - original))").scalar()
        is_current_copy = (col("table_name") == table.label) & (
            col("file_format") == file_format
        )
        rows_differing = when(is_current_copy, diff_count).otherwise(rows_differing)
    return (
        metrics.filter(col("file_format") != ORIGINAL)
        .drop("checksum", "is_whole")
        .withColumn("rows_differing", rows_differing)
    )


def _control_totals(df: DataFrame, table: Table) -> DataFrame:
    def sum_over_text_columns(template: str) -> str:
        return f"nvl(sum({' + '.join(map(template.format, table.text_columns))}), 0)"

    return df.agg(
        expr("count(*) AS row_count"),
        expr(sum_over_text_columns("INT({} IS NULL)") + " AS null_cells"),
        expr(sum_over_text_columns("INT({} <=> '')") + " AS empty_cells"),
        expr(sum_over_text_columns("nvl(length({}), 0L)") + " AS total_chars"),
        checksum(table.columns).alias("checksum"),
    )
