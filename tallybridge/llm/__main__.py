"""Run one corpus job from the command line: ``python -m tallybridge.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallybridge.llm.queries import JOBS
from tallybridge.session import build_session


def parse(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        "tallybridge.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(job.__name__, help=summary.replace("%", "%%"))
        subparser.add_argument("data_dir", help="the folder with documents.parquet")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    args.job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    given = parse()
    with build_session() as session:
        run(session, given)
