"""Pipeline entry point: rebuild the tables, reconcile, score and publish the report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tallybridge.functions.rates import band, pass_rate, status_from_count
from tallybridge.model import MARA, MASTER_TABLES, SRC_MARA
from tallybridge.operators import rollups
from tallybridge.operators.checks import COUNT_COLUMNS, SCORECARD_SCHEMA, Check
from tallybridge.operators.frames import labelled, literal_frame, sum_columns, union_all
from tallybridge.plans.quality.scorecard import SCORECARD_VIEW
from tallybridge.plans.quality.sql_checks import run_sql_checks
from tallybridge.plans.quality.standard import (
    PRESENT_IN_TARGET,
    WEIGHT_MATCHES,
    score_inputs,
)
from tallybridge.plans.reconcile.findings import count_rows, defect_lists
from tallybridge.plans.run.lasting import publish_in_catalog
from tallybridge.plans.run.report import Report, set_status
from tallybridge.session import map_concurrently, run_concurrently
from tallybridge.sources.folders import Folder
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish, publish_tables

SUMMARY_FILE = "summary.txt"


class Run:
    """A single pipeline run.

    Each stage overwrites its own outputs and reads only what earlier stages of the same run wrote,
    so rerunning after a success or a failure needs no cleanup. ``status.json`` reports
    ``complete`` only while all outputs belong to the same completed run.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: Folder,
        run_time: datetime | None = None,
        sql_checks: Sequence[str] = (),
    ) -> None:
        self.inputs = inputs
        self.folder = folder
        self.run_time = run_time or datetime.now(UTC)
        self.sql_checks = sql_checks
        self.published: dict[str, DataFrame] = {}
        self.stages = {
            "rebuild": self._rebuild_tables,
            "examine": self._reconcile_and_score,
            "report": self._roll_up_and_report,
        }

    def execute(self, stop_after: str | None = None) -> None:
        """Run the stages in order, up to and including ``stop_after`` if given."""
        if stop_after is not None and stop_after not in self.stages:
            raise ValueError(
                f"No stage {stop_after!r}; the stages are {list(self.stages)}."
            )
        self._refuse_if_unfit()
        for name, stage in self.stages.items():
            set_status(self.folder, f"at stage {name}", self.run_time)
            stage()
            if name == stop_after:
                return
        set_status(self.folder, "complete", self.run_time)

    def _refuse_if_unfit(self) -> None:
        """Fail on missing tables, missing columns or invalid checks before overwriting outputs."""
        if missing_tables := [
            table.name for table in MASTER_TABLES if table not in self.inputs
        ]:
            raise FileNotFoundError(
                f"{self.inputs.location} lacks the tables {missing_tables}."
            )
        map_concurrently(
            self.folder.spark, lambda table: self.inputs[table], MASTER_TABLES
        )
        self._added_checks = self.sql_checks and run_sql_checks(
            self.inputs, self.sql_checks
        )

    def _rebuild_tables(self) -> None:
        self._tables = publish_tables(
            self.inputs, MASTER_TABLES, self.folder / "tables"
        )
        self.published |= {table.name: self._tables[table] for table in MASTER_TABLES}

    def _reconcile_and_score(self) -> None:
        spark = self.folder.spark

        def publish_scorecard() -> None:
            sql_checks_df = literal_frame(spark, self._added_checks, SCORECARD_SCHEMA)
            self._publish("checks", score_inputs(self._tables).union(sql_checks_df))

        def publish_defects() -> None:
            defect_dfs = defect_lists(self._tables[SRC_MARA], self._tables[MARA])
            map_concurrently(
                spark, lambda item: self._publish(*item), defect_dfs.items()
            )

        run_concurrently(
            spark,
            publish_scorecard,
            publish_defects,
            lambda: self._publish("rowcounts", count_rows(self._tables)),
        )
        self.published["checks"].createOrReplaceTempView(SCORECARD_VIEW)

    def _roll_up_and_report(self) -> None:
        report = Report(self.folder)
        checks = self.published["checks"]
        run_concurrently(
            self.folder.spark,
            lambda: self._publish("dimensions", rollups.by_dimension(checks)),
            lambda: self._publish("overall", rollups.overall(checks)),
            lambda: report.write_scores(checks, self.run_time),
            lambda: report.write("missing", self.published["missing"]),
            lambda: report.write("mismatches", self.published["mismatches"]),
            lambda: report.write("rowcounts", self.published["rowcounts"]),
            self._write_summary,
        )

    def _publish(self, name: str, df: DataFrame) -> None:
        self.published[name] = publish(df, self.folder, name)

    def _write_summary(self) -> None:
        lines = (
            f"{label:<24}{'-' if rate is None else f'{rate}%':>7}  {failed} of {total} failed\n"
            for label, total, failed, rate in summary(
                self.published["checks"]
            ).collect()
        )
        self.folder.write_text(SUMMARY_FILE, "".join(lines))


def summary(checks: DataFrame) -> DataFrame:
    """Return counts and pass rates overall, per dimension (worst first) and per finding type."""
    check_name = col("check_name")
    finding = when(check_name == PRESENT_IN_TARGET.name, "Missing in target")
    finding = finding.when(check_name == WEIGHT_MATCHES.name, "Value mismatches")
    labels = array(lit("Overall quality"), "dimension", finding)
    return (
        checks.coalesce(1)
        .select(posexplode(labels).alias("part", "label"), *COUNT_COLUMNS)
        .dropna(subset="label")
        .groupBy("part", "label")
        .agg(*sum_columns(*COUNT_COLUMNS))
        .withColumn("pass_rate_pct", pass_rate())
        .orderBy("part", "pass_rate_pct", "label")
        .drop("part")
    )


def compute_headline_metrics(checks: DataFrame) -> DataFrame:
    """Return the report's four headline metrics, each with its quality band."""

    def sum_failures(check: Check) -> Column:
        return F.sum(when(col("check_name") == check.name, col("failed_records")))

    metrics_df = checks.agg(
        pass_rate(F.sum("total_records"), F.sum("failed_records")).alias("quality"),
        sum_failures(PRESENT_IN_TARGET).alias("missing"),
        sum_failures(WEIGHT_MATCHES).alias("mismatches"),
        count("*").alias("checks"),
    )
    metric_structs = [
        struct(
            lit(label).alias("label"),
            expr(f"DOUBLE({name}) value"),
            rating.alias("band"),
        )
        for label, name, rating in (
            ("Overall quality", "quality", band("quality")),
            ("Missing in target", "missing", status_from_count("missing")),
            ("Value mismatches", "mismatches", status_from_count("mismatches")),
            ("Checks run", "checks", lit("ok")),
        )
    ]
    return metrics_df.select(inline(array(metric_structs)))


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    sql_checks: Sequence[str] = (),
    catalog_schema: str | None = None,
) -> DataFrame:
    """Rebuild the tables, reconcile, score, publish the report and return its headline metrics.

    ``sql_checks`` are additional SQL checks, included in every score and in the report. If
    ``catalog_schema`` is set, the scorecard is published there as the persistent view DQ_SCORECARD.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "full_run", output_dir)
    run = Run(inputs, folder, run_time, sql_checks)
    run.execute()
    if catalog_schema:
        publish_in_catalog(run.published["checks"], folder, catalog_schema)
    return compute_headline_metrics(run.published["checks"])


def restart_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str = "rebuild",
) -> DataFrame:
    """Run the pipeline partially, then twice in full, and return the row count of each output.

    The counts should match those of a single uninterrupted run, showing that reruns at this
    location are idempotent and leave no duplicate or stale rows.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "restart_drill", output_dir)
    for last_stage in (stop_after, None, None):
        run = Run(inputs, folder)
        run.execute(last_stage)
    return union_all(
        labelled(df.selectExpr("count(*) AS row_count"), dataset=name)
        for name, df in run.published.items()
    )
