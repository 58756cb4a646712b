"""Tests for the command-line interface."""

import pytest

from tallybridge import cli
from tallybridge.jobs import JOBS
from tallybridge.plans.reconcile.sql import MISSING_MATERIALS, WEIGHT_MISMATCHES
from tests.support import run_duckdb_query, read_parquet_folder


def run(spark, *args) -> int:
    return cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--max-edits" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_without_overwriting(
    spark, sample_dir, tmp_path
):
    args = (
        "recon_at_cutoff",
        sample_dir,
        "--cutoff",
        "2000-01-01",
        "--save",
        tmp_path / "result",
    )
    assert run(spark, *args) == 0
    baseline_counts = (
        run_duckdb_query(sample_dir, sql).num_rows
        for sql in (MISSING_MATERIALS, WEIGHT_MISMATCHES)
    )
    assert read_parquet_folder(tmp_path / "result").num_rows == sum(baseline_counts)
    with pytest.raises(Exception, match="already exists"):
        run(spark, "recon_row_counts", sample_dir, "--save", tmp_path / "result")


def test_fail_on_bad_sets_exit_code_for_bad_rating(
    spark, sample_dir, empty_dir, capsys
):
    assert run(spark, "dq_pass_rates", empty_dir, "--fail-on-bad") == 0
    assert (
        run(spark, "dq_pass_rates", sample_dir, "--fail-on-bad") == cli.EXIT_BAD_RATING
    )
    assert "MARA.MATNR unique" in capsys.readouterr().out


def test_single_check_can_be_run_by_name(spark, empty_dir, tmp_path):
    name = "KNA1.KUNNR unique"
    run(spark, "dq_scorecard", empty_dir, "--output-dir", tmp_path, "--checks", name)
    assert read_parquet_folder(tmp_path / "checks")["check_name"].to_pylist() == [name]


def test_stream_respects_files_per_batch_option(spark, awkward_dir, tmp_path):
    run(
        spark,
        "stream_orphan_watch",
        awkward_dir,
        "--output-dir",
        tmp_path,
        "--files-per-batch",
        1,
    )
    assert (tmp_path / "checkpoint" / "commits" / "1").exists()
