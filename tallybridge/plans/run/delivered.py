"""Run the full pipeline on raw, user-supplied extract files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallybridge.model import MASTER_TABLES
from tallybridge.plans.run.full_run import Run, summary
from tallybridge.sources.deliveries import Delivery
from tallybridge.sources.folders import Folder
from tallybridge.sources.formats import FORMATS
from tallybridge.sources.inputs import DeliveredInputs
from tallybridge.sources.outputs import output_folder


def reconcile_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, Sequence[Delivery]],
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the eight tables from their deliveries, publish the report and return its summary.

    ``deliveries`` maps each table name to its input files. A file with a missing column is
    rejected before any existing output is overwritten.
    """
    inputs = DeliveredInputs(spark, deliveries)
    run = Run(inputs, output_folder(inputs, "delivered_files", output_dir), run_time)
    run.execute()
    return summary(run.published["checks"])


def reconcile_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = ",",
    encoding: str = "UTF-8",
    run_time: datetime | None = None,
) -> DataFrame:
    """Reconcile and score raw extract files, and summarise the run by dimension.

    Each table is the union of all files or folders named ``<table>.<format>`` (case-insensitive),
    so it may span multiple formats. ``delimiter`` and ``encoding`` apply only to CSV files.
    """
    deliveries = {table.name: [] for table in MASTER_TABLES}
    for file_name in Folder(spark, data_dir).names("*.*"):
        table, file_format = file_name.lower().rsplit(".", 1)
        if table in deliveries and file_format in FORMATS:
            options = (delimiter, encoding) if file_format == "csv" else ()
            deliveries[table].append(
                Delivery(f"{data_dir}/{file_name}", file_format, *options)
            )
    return reconcile_deliveries(spark, deliveries, output_dir, run_time)
