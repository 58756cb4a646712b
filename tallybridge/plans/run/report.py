"""Publish the seven report sections as JSON for a dashboard."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, regexp_extract

from tallybridge.model import MARA, MARC, SRC_MARA
from tallybridge.operators import rollups
from tallybridge.operators.checks import SCORECARD_COLUMNS
from tallybridge.operators.frames import literal_frame, union_all
from tallybridge.plans.quality.standard import score_inputs
from tallybridge.plans.reconcile.findings import count_rows, defect_lists
from tallybridge.session import map_concurrently, run_concurrently
from tallybridge.sources.folders import Folder
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder
from tallybridge.sources.scratch import materialize

STATUS_FILE = "status.json"

# Maps each section to the JSON field that identifies its entries; None for scalar sections.
ENTRY_NAMES = {
    "generated_at": None,
    "overall": None,
    "dimensions": "dimension",
    "checks": "check_name",
    "missing": "MATNR",
    "mismatches": "MATNR",
    "rowcounts": "table_name",
}
JSON_FIELD_NAMES = {"matnr": "MATNR", "mtart": "MTART"}


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%d %H:%M} UTC"


def set_status(output: Folder, status: str, run_time: datetime) -> None:
    """Write the status file. Only ``complete`` guarantees all outputs are from one finished run."""
    output.write_text(
        STATUS_FILE,
        json.dumps({"status": status, "run_time": format_timestamp(run_time)}),
    )


class Report:
    """Reader and writer for the ``report`` folder in a job's output.

    Each section is a folder of JSON Lines files, so the two defect lists can grow to any size and
    are written and read in parallel.
    """

    def __init__(self, output: Folder) -> None:
        self.folder = output / "report"

    def write(self, section: str, df: DataFrame) -> None:
        """Overwrite a section with one JSON object per row, including null fields."""
        writer = df.withColumnsRenamed(JSON_FIELD_NAMES).write
        writer.json(
            (self.folder / section).path, mode="overwrite", ignoreNullFields=False
        )

    def write_scores(self, checks: DataFrame, run_time: datetime) -> None:
        """Overwrite the run timestamp and the three sections derived from a persisted scorecard."""
        spark = self.folder.spark
        # There is only one row per check. A single partition avoids shuffles and preserves order.
        checks = checks.coalesce(1)
        sections = {
            "generated_at": literal_frame(
                spark, [(format_timestamp(run_time),)], "generated_at string"
            ),
            "overall": rollups.overall(checks).selectExpr(
                "overall_quality_pct AS overall"
            ),
            "dimensions": rollups.by_dimension(checks).drop("band", "worst_rank"),
            "checks": rollups.by_check(checks).select(
                *SCORECARD_COLUMNS, "pass_rate_pct"
            ),
        }
        map_concurrently(
            spark, lambda section: self.write(section, sections[section]), sections
        )

    def read(self) -> DataFrame:
        """Return each ``entry`` as raw JSON, with its ``section`` and ``entry_name``."""
        return union_all(map(self._entries, ENTRY_NAMES))

    def _entries(self, section: str) -> DataFrame:
        if key_field := ENTRY_NAMES[section]:
            entry_name = get_json_object("value", f"$.{key_field}")
            entry = col("value")
        else:
            entry_name = lit(None).cast("string")
            entry = regexp_extract("value", r":(.*)\}", 1)
        lines_df = self.folder.spark.read.text((self.folder / section).path)
        return lines_df.select(lit(section), entry_name, entry).toDF(
            "section", "entry_name", "entry"
        )


def report_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the full report as JSON: timestamp, scores, checks, row counts and both defect lists.

    The result is read back from the report, one row per entry. ``run_time`` defaults to the current
    time; pass a fixed value for reproducible output.
    """
    inputs, run_time = Inputs(spark, data_dir), run_time or datetime.now(UTC)
    folder = output_folder(inputs, "report_document", output_dir)
    # Loading the tables validates them before the previous report is overwritten.
    source_df, target_df, *_ = (inputs[table] for table in (SRC_MARA, MARA, MARC))
    report = Report(folder)
    row_counts_df = count_rows(inputs)

    def write_defects() -> None:
        map_concurrently(
            spark,
            lambda item: report.write(*item),
            defect_lists(source_df, target_df).items(),
        )

    set_status(folder, "at stage report", run_time)
    run_concurrently(
        spark,
        lambda: report.write_scores(materialize(score_inputs(inputs)), run_time),
        write_defects,
        lambda: report.write("rowcounts", row_counts_df),
    )
    set_status(folder, "complete", run_time)
    return report.read()
