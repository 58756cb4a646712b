"""Tests for reading delivered files as is and rejecting files with missing columns."""

import json

import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest

from tallybridge.model import DQ_RULES, MAKT, MARA_CHANGES, MASTER_TABLES, SRC_MARA
from tallybridge.plans.quality.sql import DIMENSION_ROLLUP
from tallybridge.plans.reconcile import findings
from tallybridge.plans.reconcile.sql import MISSING_MATERIALS, WEIGHT_MISMATCHES
from tallybridge.plans.run.delivered import reconcile_delivered_files
from tallybridge.session import map_concurrently
from tallybridge.sources import deliveries
from tallybridge.sources.deliveries import Delivery, MissingColumn
from tallybridge.sources.formats import write_files
from tallybridge.sources.inputs import Inputs
from tests.support import assert_matches_sql, assert_same_rows, run_duckdb_query


def write_file(path, record: dict) -> None:
    if path.suffix == ".json":
        path.write_text(json.dumps(record) + "\n")
    elif path.suffix == ".csv":
        path.write_text(
            f"{','.join(record)}\n{','.join(v or '' for v in record.values())}\n"
        )
    else:
        table = pa.table(
            {name: pa.array([value], pa.string()) for name, value in record.items()}
        )
        (orc if path.suffix == ".orc" else pq).write_table(table, path)


@pytest.mark.parametrize(
    ("file_format", "footers"),
    [("parquet", 16), ("parquet", 0), ("orc", 0), ("json", 0), ("csv", 0)],
)
def test_rejects_file_with_missing_column(
    spark, tmp_path, monkeypatch, file_format, footers
):
    monkeypatch.setattr(deliveries, "FOOTERS_READ_DIRECTLY", footers)
    delivery = Delivery(str(tmp_path), file_format)
    write_file(
        tmp_path / f"a.{file_format}", {"matnr": "01", "spras": "E", "maktx": "Bolt"}
    )
    write_file(
        tmp_path / f"b 2.{file_format}",
        {"MAKTX": None, "Note": "x", "Spras": "D", "MATNR": "02"},
    )
    assert_same_rows(
        delivery.read(spark, MAKT), [("01", "E", "Bolt"), ("02", "D", None)]
    )
    write_file(
        tmp_path / f"c.{file_format}", {"matnr": "03", "spras": "E", "text": "Nut"}
    )
    with pytest.raises(MissingColumn, match=f"c.{file_format} lacks the column maktx"):
        delivery.read(spark, MAKT)


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_all_column_types_round_trip(spark, awkward_dir, tmp_path, file_format):
    for table in (MARA_CHANGES, DQ_RULES):
        df = Inputs(spark, awkward_dir)[table]
        path = f"{tmp_path}/{table.name}"
        write_files(df, path, file_format)
        assert_same_rows(Delivery(path, file_format).read(spark, table), df)


def test_json_field_names_are_case_insensitive(spark, sample_dir, tmp_path):
    df = Inputs(spark, sample_dir)[SRC_MARA]
    write_files(
        df.toDF(*map(str.upper, df.columns)), f"{tmp_path}/src_mara.json", "json"
    )
    (tmp_path / "mara.parquet").symlink_to(f"{sample_dir}/mara.parquet")
    assert_matches_sql(
        findings.missing_in_target(spark, tmp_path), sample_dir, MISSING_MATERIALS
    )
    assert_matches_sql(
        findings.value_mismatches(spark, tmp_path), sample_dir, WEIGHT_MISMATCHES
    )


def test_reconciles_delivery_and_preserves_output_on_rejected_rerun(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "delivered"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for table in MASTER_TABLES:
        (input_dir / f"{table.name}.parquet").symlink_to(
            f"{awkward_dir}/{table.name}.parquet"
        )
    csv_path = input_dir / "SRC_KNA1.CSV"
    csv_path.write_bytes(
        'ORT01;KUNNR;NAME1;LAND1\nKöln;007;"Müller; Söhne";\n'.encode("latin-1")
    )

    def reconcile():
        return reconcile_delivered_files(
            spark, input_dir, output_dir, ";", "ISO-8859-1"
        )

    def assert_table_rebuilt(table):
        csv_rows = [("007", "Müller; Söhne", None, "Köln")] * (table.name == "src_kna1")
        parquet_rows = Inputs(spark, awkward_dir)[table].collect()
        assert_same_rows(
            Inputs(spark, output_dir / "tables")[table], parquet_rows + csv_rows
        )

    rollup_sql = f"FROM ({DIMENSION_ROLLUP}) ORDER BY worst_rank, dimension"
    dimensions = [
        tuple(row.values())[:4]
        for row in run_duckdb_query(awkward_dir, rollup_sql).to_pylist()
    ]
    summary = reconcile().collect()
    assert summary[1:6] == dimensions and len(summary) == 8
    lines = (output_dir / "summary.txt").read_text().splitlines()
    assert all(
        line.startswith(row.label) for line, row in zip(lines, summary, strict=True)
    )

    csv_path.write_text("KUNNR;NAME1;LAND1\n")
    with pytest.raises(MissingColumn, match="ort01"):
        reconcile()
    assert json.loads((output_dir / "status.json").read_text())["status"] == "complete"
    map_concurrently(spark, assert_table_rebuilt, MASTER_TABLES)
