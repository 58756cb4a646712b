"""End-to-end tests for the full run: a worked example, report output and restarts."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tallybridge import model
from tallybridge.plans.quality import sql as quality_sql
from tallybridge.plans.quality.sql_checks import PLANT_KEY_CHECK, InvalidCheck
from tallybridge.plans.reconcile import sql as reconcile_sql
from tallybridge.plans.run import full_run, report
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    read_parquet_folder,
    write_tables,
)

RUN_TIME = datetime(2030, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=1)))


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    """Four synthetic materials: one is missing from the target and one has a weight mismatch."""
    types = {"A1": "FERT", "A2": "HALB", "A3": "ROH", "A4": "HAWA"}

    def make_material_rows(weights: list) -> list[tuple]:
        return [
            (n, types[n], "M", "G", "KG", w, "2020-06-01")
            for n, w in zip(types, weights)
        ]

    descriptions = [(matnr, "E", f"Part {matnr}") for matnr in types]
    customers = [(f"C{n}", f"Firm {n}", "NO", "Bergen") for n in range(3)]
    tables = {
        model.SRC_MARA: make_material_rows(["7", "2.10", "6.00", "1.00"]),
        model.MARA: make_material_rows([7.0, 2.1, 6.5]),
        model.SRC_MAKT: descriptions,
        model.MAKT: descriptions[:3],
        model.MARC: [(matnr, "P1", "PD", "E") for matnr in list(types)[:3]],
        model.SRC_KNA1: customers,
        model.KNA1: customers,
    }
    return write_tables(tmp_path_factory.mktemp("example"), tables)


def section(output_dir: Path, name: str) -> list[dict]:
    files = sorted((output_dir / "report" / name).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_status(output_dir: Path) -> str:
    return json.loads((output_dir / "status.json").read_text())["status"]


def assert_matches_example(output_dir: Path) -> None:
    assert read_status(output_dir) == "complete"
    assert section(output_dir, "generated_at") == [
        {"generated_at": "2029-12-31 23:30 UTC"}
    ]
    assert section(output_dir, "overall") == [{"overall": 95.7}]
    assert [tuple(entry.values()) for entry in section(output_dir, "dimensions")] == [
        ("Consistency", 7, 2, 71.4),
        ("Completeness", 12, 0, 100.0),
        ("Referential Integrity", 6, 0, 100.0),
        ("Uniqueness", 9, 0, 100.0),
        ("Validity", 12, 0, 100.0),
    ]
    checks = [
        (entry["dimension"], entry["check_name"])
        for entry in section(output_dir, "checks")
    ]
    assert checks == sorted(checks) and len(checks) == 15
    assert section(output_dir, "missing") == [{"MATNR": "A4", "MTART": "HAWA"}]
    assert_same_rows(
        read_parquet_folder(output_dir / "mismatches"), [("A3", "6.00", 6.5)]
    )
    assert_same_rows(
        read_parquet_folder(output_dir / "rowcounts"),
        [("MARA", 4, 3), ("MAKT", 4, 3), ("KNA1", 3, 3)],
    )
    assert_same_rows(read_parquet_folder(output_dir / "overall"), [(46, 2, 95.7)])
    assert read_parquet_folder(output_dir / "tables" / "marc.parquet").num_rows == 3


def test_worked_example(spark, example_dir, tmp_path):
    assert full_run.full_run(spark, example_dir, tmp_path, RUN_TIME).collect() == [
        ("Overall quality", 95.7, "warn"),
        ("Missing in target", 1, "bad"),
        ("Value mismatches", 1, "bad"),
        ("Checks run", 15, "ok"),
    ]
    assert_matches_example(tmp_path)
    assert spark.sql("SELECT sum(failed_records) FROM DQ_SCORECARD").first() == (2,)

    with pytest.raises(InvalidCheck):
        full_run.full_run(spark, example_dir, tmp_path, sql_checks=["SELECT 1"])
    with pytest.raises(FileNotFoundError, match="src_mara"):
        full_run.full_run(spark, f"{example_dir}/mistyped", tmp_path)
    assert_matches_example(tmp_path)


def test_custom_check_appears_in_report_and_catalog(spark, example_dir, tmp_path):
    metrics_df = full_run.full_run(
        spark,
        example_dir,
        tmp_path,
        sql_checks=[PLANT_KEY_CHECK],
        catalog_schema="reporting",
    )
    assert spark.newSession().sql(
        "SELECT count(*) FROM reporting.DQ_SCORECARD"
    ).first() == (16,)
    assert ("Checks run", 16, "ok") in metrics_df.collect()
    assert section(tmp_path, "overall") == [{"overall": 95.9}]


def test_rerun_after_failure_leaves_no_stale_output(
    spark, awkward_dir, example_dir, tmp_path, monkeypatch
):
    def failing_defect_lists(source, target):
        df = source.selectExpr(
            "IF(matnr = '7', raise_error('made to fail'), matnr) AS matnr"
        )
        return {"missing": df}

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made to fail"
    ):
        patched.setattr(full_run, "defect_lists", failing_defect_lists)
        full_run.full_run(spark, awkward_dir, tmp_path)
    assert read_status(tmp_path) == "at stage examine"

    full_run.full_run(spark, example_dir, tmp_path, RUN_TIME)
    assert_matches_example(tmp_path)


def test_report_entries_are_strict_json_and_match_sql(on_every_input):
    queries = {
        "dimensions": f"SELECT * EXCLUDE (band, worst_rank) FROM ({quality_sql.DIMENSION_ROLLUP})",
        "checks": f"""SELECT check_name, * EXCLUDE (check_name, failed_of_total, status, sort_order)
                      FROM ({quality_sql.PASS_RATES})""",
        "missing": f"FROM ({reconcile_sql.MISSING_MATERIALS}) AS renamed(MATNR, MTART)",
        "mismatches": f"FROM ({reconcile_sql.WEIGHT_MISMATCHES}) AS renamed(MATNR)",
        "rowcounts": reconcile_sql.ROW_COUNTS,
    }
    infinity_strings = {float("inf"): "Infinity", float("-inf"): "-Infinity"}

    def verify(spark, data_dir):
        actual = defaultdict(Counter)
        for row in report.report_document(spark, data_dir, run_time=RUN_TIME).collect():
            entry = json.loads(row.entry, parse_constant=pytest.fail)
            content = frozenset(entry.items()) if isinstance(entry, dict) else entry
            actual[row.section][row.entry_name, content] += 1

        (overall,) = run_duckdb_query(data_dir, quality_sql.OVERALL_SCORE)[
            "overall_quality_pct"
        ].to_pylist()
        assert actual.pop("overall") == {(None, overall): 1}
        assert actual.pop("generated_at") == {(None, "2029-12-31 23:30 UTC"): 1}
        assert actual.keys() <= queries.keys()
        for name, query in queries.items():
            rows = run_duckdb_query(data_dir, query).to_pylist()
            entries = (
                [(key, infinity_strings.get(v, v)) for key, v in row.items()]
                for row in rows
            )
            assert actual[name] == Counter(
                (entry[0][1], frozenset(entry)) for entry in entries
            )

    on_every_input(verify)
