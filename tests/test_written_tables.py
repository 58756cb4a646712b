"""Tests for the output and rerun behavior of the load, merge and cleansing jobs."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from tallybridge import model
from tallybridge.plans import sql
from tallybridge.plans.load import extracts, tables
from tallybridge.plans.merge import materials as merges
from tallybridge.plans.merge import sql as merge_sql
from tallybridge.plans.merge import versions
from tallybridge.plans.quality import cleansing, history
from tallybridge.plans.reconcile import audit
from tallybridge.sources.folders import Folder
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.stored_table import VersionedTable
from tests.support import (
    assert_lines_are_staged_once,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    to_sorted_rows,
    read_parquet_folder,
    write_tables,
)


def test_load_preserves_all_rows_without_key_violations(
    spark, awkward_dir, awkward_rows, tmp_path
):
    for _ in range(2):
        tables.load_targets(spark, awkward_dir, tmp_path)
    for table in model.TARGETS:
        assert_same_rows(
            read_parquet_folder(tmp_path / table.name), awkward_rows[table]
        )
    assert tables.key_violations(spark, tmp_path / "{table}" / "zone=loaded").isEmpty()


def test_extract_load_overwrites_previous_load(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        extracts.load_extract_files(spark, data_dir, tmp_path)
    assert_lines_are_staged_once(spark, awkward_dir, tmp_path)


def test_cleansing_is_idempotent(spark, awkward_dir, awkward_rows, tmp_path):
    first_run_rows = to_sorted_rows(
        cleansing.clean_and_quarantine(spark, awkward_dir, tmp_path)
    )
    for table in model.TARGETS:
        assert_same_rows(
            read_parquet_folder(tmp_path / table.name).select(table.columns),
            awkward_rows[table],
        )
    second_run_df = cleansing.clean_and_quarantine(
        spark, tmp_path / "{table}" / "zone=clean"
    )
    assert_same_rows(
        second_run_df, [row for row in first_run_rows if row[1] == "clean"]
    )


def test_dedupe_quarantines_exactly_the_dropped_rows(
    spark, awkward_dir, awkward_rows, tmp_path
):
    deduped_rows = to_sorted_rows(
        cleansing.dedupe_materials(spark, awkward_dir, tmp_path)
    )
    all_rows = [
        row[:7]
        for row in deduped_rows
        + to_sorted_rows(read_parquet_folder(tmp_path / "set_aside"))
    ]
    assert_same_rows(all_rows, awkward_rows[model.MARA])
    assert_same_rows(
        cleansing.dedupe_materials(spark, tmp_path),
        [(*row[:8], 0) for row in deduped_rows],
    )


@pytest.mark.parametrize(
    ("job", "delivered", "statement"),
    [
        (
            merges.changes_into_target,
            model.MARA_CHANGES,
            merge_sql.TARGET_AFTER_CHANGES,
        ),
        (
            merges.extract_into_staging,
            model.EXTRACT_LINES,
            merge_sql.STAGING_AFTER_EXTRACTS,
        ),
        (versions.material_versions, model.MARA_CHANGES, merge_sql.MATERIAL_VERSIONS),
    ],
    ids=["changes", "extracts", "versions"],
)
def test_out_of_order_and_replayed_batches_match_single_merge(
    spark, awkward_dir, awkward_rows, tmp_path, job, delivered, statement
):
    batch_dirs = [
        write_tables(
            tmp_path / str(n),
            {**awkward_rows, delivered: awkward_rows[delivered][n::2]},
        )
        for n in (0, 1)
    ]
    for data_dir in (*batch_dirs, batch_dirs[0]):
        merged_df = job(spark, data_dir, tmp_path / "output")
    expected_sql = f"SELECT COLUMNS(lambda name: name != 'action') FROM ({statement})"
    assert_matches_sql(merged_df.drop("action"), awkward_dir, expected_sql)
    assert read_parquet_folder(tmp_path / "output" / "quarantine").num_rows > 0


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = to_sorted_rows(merges.repair_target(spark, awkward_dir, tmp_path))
    second_run_df = merges.repair_target(spark, awkward_dir, tmp_path)
    assert_same_rows(second_run_df, [(*row[:7], "kept") for row in first_run_rows])
    invalid_rows_sql = f"""
        FROM src_mara
        QUALIFY matnr IS NULL OR count(DISTINCT src_mara) OVER (PARTITION BY matnr) > 1
            OR NOT regexp_full_match(trim(ntgew, ' '), '{sql.NUMBER}')"""
    quarantined_rows = read_parquet_folder(tmp_path / "held_back").drop_columns(
        "reason"
    )
    assert_same_rows(quarantined_rows, run_duckdb_query(awkward_dir, invalid_rows_sql))


def test_failed_write_preserves_current_version(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(Folder(spark, tmp_path), spark.range(1))

    for row_count in (2, 3):
        open_table().replace(spark.range(row_count))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('made to fail')) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        open_table().replace(failing_df)
    assert VersionedTable(Folder(spark, tmp_path)).read().count() == 3
    assert open_table().replace(open_table().read().filter("id > 0")).count() == 2


def test_versions_match_point_in_time_snapshot(spark, awkward_dir):
    as_of = datetime(2025, 3, 16, tzinfo=UTC)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    active_df = versions.material_versions(spark, awkward_dir).filter(
        has_started & not_expired
    )
    snapshot_sql = sql.apply_changes_sql("mara", f"changed_at <= '{as_of}'")
    assert_same_rows(
        active_df.drop("valid_from", "valid_to"),
        run_duckdb_query(awkward_dir, f"FROM {snapshot_sql}"),
    )


def test_history_overwrites_only_the_repeated_run_id(
    spark, awkward_dir, empty_dir, tmp_path
):
    history.run_comparison(spark, awkward_dir, tmp_path, "001", "002")
    history.run_comparison(spark, empty_dir, tmp_path, "002", "003")
    history_df = history.ScoreHistory(Folder(spark, tmp_path)).read()
    run_summary_df = history_df.groupBy("run_id").agg(
        count("*"), F.max("total_records") > 0
    )
    assert_same_rows(
        run_summary_df, [("001", 5, True), ("002", 5, False), ("003", 5, False)]
    )


def test_reload_extract_contains_missing_rows_unchanged(spark, awkward_dir, tmp_path):
    audit.reload_extract(spark, awkward_dir, tmp_path, "csv")
    missing_rows_sql = f"FROM src_makt ANTI JOIN makt USING (matnr, spras) WHERE {sql.has_non_null_key('makt')}"
    assert_same_rows(
        Inputs(spark, tmp_path / "csv")[model.SRC_MAKT],
        run_duckdb_query(awkward_dir, missing_rows_sql),
    )
