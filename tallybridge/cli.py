"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import inspect
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallybridge.jobs import JOBS
from tallybridge.operators.checks import Check
from tallybridge.plans.quality.standard import STANDARD_CHECKS
from tallybridge.session import build_session
from tallybridge.sources.formats import FORMATS, write_files
from tallybridge.sources.scratch import materialize
from tallybridge.streaming.queries import Pace

# Result columns that hold a rating, and the exit code used by --fail-on-bad.
RATING_COLUMNS = ("band", "status")
EXIT_BAD_RATING = 3


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        return run(spark, args)
    finally:
        spark.stop()


def run(spark: SparkSession, args: Namespace) -> int:
    """Run the selected job, show and optionally save its result, and return the exit code."""
    job, options = JOBS[args.job], vars(args)
    trigger = Pace(**{name: options[name] for name in vars(Pace()) if name in options})
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        **{k: v for k, v in {**options, "pace": trigger}.items() if k in job_params},
    )

    if args.save or args.fail_on_bad:
        result_df = materialize(result_df)
    if args.save:
        write_files(result_df, args.save, args.save_format, mode="errorifexists")
    result_df.show(args.show, truncate=False)
    return EXIT_BAD_RATING if args.fail_on_bad and _has_bad_rating(result_df) else 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallybridge", description="Reconcile a data migration and score it."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="a folder of tables, or catalog:<database>"
        )
        _add_job_options(subparser, job)
        _add_general_options(subparser)
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add job-specific options. Omitted options are suppressed so the job's defaults apply."""
    group = parser.add_argument_group("this job", argument_default=SUPPRESS)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "output_dir":
            group.add_argument(
                flag, required=True, help="where the job keeps its tables"
            )
        elif name in ("run_time", "cutoff"):
            group.add_argument(flag, type=moment, help="default: now")
        elif name == "catalog_schema":
            group.add_argument(
                flag, help=f"where DQ_SCORECARD is kept; default: {default}"
            )
        elif name == "sql_checks":
            group.add_argument(flag, type=file_text, nargs="+", metavar="FILE")
        elif name == "checks":
            group.add_argument(flag, type=standard_check, nargs="+", metavar="NAME")
        elif name == "pace":
            group.add_argument(
                "--files-per-batch", type=int, help="files per table and batch"
            )
            group.add_argument(
                "--poll-seconds", type=int, help="keep looking for new files"
            )
        elif isinstance(default, (int, float, str)):
            group.add_argument(flag, type=type(default), help=f"default: {default}")


def _add_general_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("every job")
    group.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    group.add_argument(
        "--save", metavar="PATH", help="a new folder for the whole result"
    )
    group.add_argument("--save-format", choices=FORMATS, default="parquet")
    group.add_argument(
        "--fail-on-bad",
        action="store_true",
        help=f"exit with {EXIT_BAD_RATING} if a row is rated bad",
    )
    group.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    group.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    group.add_argument("--log-level", default="ERROR")


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def standard_check(name: str) -> Check:
    checks_by_name = {check.name: check for check in STANDARD_CHECKS}
    if name not in checks_by_name:
        raise ArgumentTypeError(f"choose from {list(checks_by_name)}")
    return checks_by_name[name]


def _has_bad_rating(df: DataFrame) -> bool:
    rating_cols = (name for name in RATING_COLUMNS if name in df.columns)
    return any(not df.filter(f"{name} = 'bad'").isEmpty() for name in rating_cols)
