"""Tests for input sources and output location validation."""

from itertools import product
from pathlib import Path

import pytest
from pyspark import SparkContext

from tallybridge.model import MAKT, MARA, MARC, SRC_MAKT
from tallybridge.plans.load import exchange, extracts
from tallybridge.plans.load.sql import FORMAT_ROUND_TRIP_METRICS
from tallybridge.plans.quality import diagnosis
from tallybridge.plans.reconcile import findings
from tallybridge.sources.folders import shared_folder
from tallybridge.sources.formats import write_files
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize
from tallybridge.streaming import loads
from tallybridge.streaming.sql import OPEN_ORPHANS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    write_tables,
)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    makt_lines = [
        "MATNR;SPRAS;MAKTX",
        *(f"{n};E;größe {n}" if n % 50 else "" for n in range(600)),
    ]
    notes_lines = ["header", 'a\rb;"c']
    (tmp_path / "makt_01.csv").write_bytes("\r\n".join(makt_lines).encode())
    (tmp_path / "notes.txt").write_bytes("\n".join([*notes_lines, ""]).encode())
    assert_same_rows(
        extracts.receive_extract_files(session, str(tmp_path)),
        [
            *(("makt_01.csv", n, "MAKT", line) for n, line in enumerate(makt_lines, 1)),
            *(("notes.txt", n, "NOTES", line) for n, line in enumerate(notes_lines, 1)),
        ],
    )


def test_edge_case_strings_and_weights_round_trip_in_every_format(spark, tmp_path):
    # Synthetic strings designed to stress the parsers.
    fragments = ["", *' ",\\\r\n\t#\0\ufeff\uffff\u2028a']
    texts = [None, *map("".join, product(fragments, repeat=3))]
    weights = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        2e23,
        float("inf"),
        -float("inf"),
    ]
    tables = {
        SRC_MAKT: [(text, other, text) for text, other in zip(texts, reversed(texts))],
        MARA: [(*[None] * 5, weight, None) for weight in weights],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        exchange.format_round_trip(spark, data_dir), data_dir, FORMAT_ROUND_TRIP_METRICS
    )


def test_compare_copies_counts_differing_rows(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    makt_df = inputs[SRC_MAKT]
    copies = {
        (SRC_MAKT, "whole"): makt_df.repartition(3),
        (SRC_MAKT, "doubled"): makt_df.union(makt_df),
        (SRC_MAKT, "emptied"): makt_df.fillna("-", "maktx"),
    }
    diff_df = exchange.compare_copies(inputs, copies).select(
        "file_format", "rows_differing"
    )
    null_count = makt_df.filter("maktx IS NULL").count()
    assert dict(to_sorted_rows(diff_df)) == {
        "whole": 0,
        "doubled": makt_df.count(),
        "emptied": 2 * null_count,
    }


def test_reordered_csv_columns_are_read_by_name(spark, tmp_path):
    (tmp_path / "makt.csv").write_text("SPRAS,MATNR,MAKTX\nE,1,text\n")
    assert Inputs(spark, tmp_path)[MAKT].collect() == [("1", "E", "text")]


def test_reads_tables_from_catalog(spark):
    session = spark.newSession()
    session.sql(
        "CREATE TEMP VIEW makt AS SELECT 'text' MAKTX, 7 MATNR, 'E' SPRAS, 'x' other"
    )
    inputs = Inputs(session, "catalog:")
    assert MAKT in inputs and MARA not in inputs
    assert inputs[MAKT].columns == MAKT.columns
    assert_same_rows(inputs[MAKT], [("7", "E", "text")])


def test_streams_read_catalog_tables_and_other_formats(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    spark.sql("CREATE DATABASE landed")
    for table, file_format in ((MARA, "orc"), (MAKT, "csv"), (MARC, "json")):
        inputs[table].write.saveAsTable(f"landed.{table.name}")
        write_files(
            inputs[table], f"{tmp_path}/{table.name}.{file_format}", file_format
        )
    for location in ("catalog:landed", tmp_path):
        assert_matches_sql(
            loads.orphan_watch(spark, location), awkward_dir, OPEN_ORPHANS
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="src_mara"):
        findings.row_counts(spark, tmp_path)


def test_rejects_output_dir_containing_unrelated_files_or_inputs(
    spark, empty_dir, tmp_path
):
    unrelated_dir = tmp_path / "foreign"
    other_job_dir = tmp_path / "other"
    (unrelated_dir / "missing").mkdir(parents=True)
    diagnosis.failed_records(spark, empty_dir, other_job_dir)
    for output_dir in (unrelated_dir, other_job_dir):
        with pytest.raises(FileExistsError):
            findings.missing_in_target(spark, empty_dir, output_dir)
    with pytest.raises(ValueError, match="inputs lie in"):
        findings.missing_in_target(spark, empty_dir, f"file:{Path(empty_dir).parent}")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
