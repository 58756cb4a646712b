"""Tests for custom data quality checks defined as rule objects, SQL or rules table rows."""

import re
from dataclasses import dataclass

import pytest

from tallybridge.model import DQ_RULES, MAKT, MARC
from tallybridge.operators.checks import Check, count_failures
from tallybridge.operators.frames import literal_frame
from tallybridge.operators.rules import (
    ExistsIn,
    Matches,
    RowRule,
    TrimmedLength,
    Unique,
)
from tallybridge.plans.quality import rule_table, scorecard
from tallybridge.plans.quality.sql import RULE_RESULTS
from tallybridge.plans.quality.sql_checks import InvalidCheck, scorecard_with_sql_checks
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    run_duckdb_query,
    write_tables,
)

CHECK_SQL_TEMPLATE = """
    SELECT 'Own' dimension, '{}' check_name, 'MARA' table_name, {} total_records, {} failed_records
    FROM range({})"""


@dataclass(frozen=True)
class EvenRule(RowRule):
    def _breaks(self, value):
        return value % 2 != 0


def test_standard_checks_scan_each_table_once_without_joins(spark, sample_dir):
    plan = executed_plan(scorecard.pass_rates(spark, sample_dir))
    assert plan.count("FileScan") == 5
    assert len(re.findall(r"Exchange hashpartitioning.*key_0", plan)) == 1
    assert "Join" not in plan
    assert not any(
        pruned_column in plan for pruned_column in ("werks", "dismm", "ersda", "ort01")
    )


def test_rules_support_arbitrary_column_names_and_types(spark):
    staff = [(1, None), (2, 1), (2, 1), (4, 7), (2**40, 4)]
    tables = {"staff": literal_frame(spark, staff, "`staff id` long, boss int")}
    rules = [
        ExistsIn("staff", ("boss",), "staff", ("staff id",)),
        Unique("staff", ("staff id", "boss")),
        EvenRule("staff", "boss"),
    ]
    assert_same_rows(count_failures(rules, tables), [(0, 5, 2), (1, 5, 1), (2, 5, 3)])


def test_many_rules_on_one_table(spark):
    lengths = [n % 7 for n in range(50)]
    tables = {
        "words": literal_frame(spark, [("x" * n,) for n in lengths], "word string")
    }
    rules = [TrimmedLength("words", "word", n) for n in range(60)]
    expected = [(n, 50, 50 - lengths.count(n)) for n in range(60)]
    counts_df = count_failures([*rules, Unique("words", ("word",))], tables)
    assert_same_rows(counts_df, [*expected, (60, 50, 43)])


def test_view_shows_latest_scorecard(spark, awkward_dir, empty_dir, tmp_path):
    beskz_check = Check(
        "Own", "BESKZ kept", "MARC", Matches("marc", MARC.key, "src_marc", "beskz")
    )
    scorecard.scorecard(spark, empty_dir, tmp_path)
    scorecard.scorecard(spark, awkward_dir, tmp_path, checks=[beskz_check])
    expected = """SELECT 'BESKZ kept', count(*), count(*) FILTER (s.beskz != t.beskz)
                  FROM src_marc s JOIN marc t USING (matnr, werks)"""
    view_df = spark.sql(
        "SELECT check_name, total_records, failed_records FROM DQ_SCORECARD"
    )
    assert_same_rows(view_df, run_duckdb_query(awkward_dir, expected))


def test_sql_check_supports_custom_dimension_and_column_order(spark, empty_dir):
    check = """
        WITH braces AS (SELECT '{x}' AS name)
        SELECT 1 AS failed_records, 4 + (SELECT count(*) FROM MARA) AS total_records,
               name AS check_name, 'MARA' AS table_name, 'Timeliness' AS DIMENSION FROM braces;"""
    rows = scorecard_with_sql_checks(spark, empty_dir, [check]).collect()
    assert ("Timeliness", "{x}", "MARA", 4, 1, 75.0, 75.0, 75.0) in rows
    assert {row.overall_pct for row in rows} == {75.0}


def test_sql_check_reproduces_builtin_weight_check(spark, sample_dir):
    check = """
        SELECT 'Consistency' AS dimension, 'restated' AS check_name, 'MARA' AS table_name,
               count(*) AS total_records, count_if(s.ntgew != t.ntgew) AS failed_records
        FROM typed_src_mara s JOIN mara t USING (matnr)"""
    rows = scorecard_with_sql_checks(spark, sample_dir, [check]).collect()
    metrics = {row.check_name: row[2:] for row in rows}
    assert metrics["restated"] == metrics["MARA.NTGEW matches source"]


@pytest.mark.parametrize(
    "check",
    [
        "SELECT count(*) AS total_records FROM mara",
        "SELECT 'a' dimension, 'b' check_name, 'c' table_name, 1 total_records, '0' failed_records",
        "SELECT * FROM nowhere",
        "DROP VIEW DQ_SCORECARD",
        CHECK_SQL_TEMPLATE.format("many rows", 1, 0, 1000),
        CHECK_SQL_TEMPLATE.format("no row", 1, 0, 0),
        CHECK_SQL_TEMPLATE.format("no count", 1, "INT(NULL)", 1),
        CHECK_SQL_TEMPLATE.format("too many failures", 1, 2, 1),
        CHECK_SQL_TEMPLATE.format("MARA.NTGEW matches source", 1, 0, 1),
    ],
)
def test_rejects_sql_check_without_valid_scorecard_row(spark, empty_dir, check):
    with pytest.raises(InvalidCheck):
        scorecard_with_sql_checks(spark, empty_dir, [check])


def test_rules_table_with_no_valid_rules(spark, tmp_path):
    rule = (7, "Own", "typo", "MARA", "unique", ["NUMBER"], None, None, None)
    result_df = rule_table.run_rule_table(
        spark, write_tables(tmp_path, {DQ_RULES: [rule]})
    )
    assert_same_rows(result_df, [(7, "Own", "typo", "MARA", None, None, False)])


def test_rules_table_returns_one_row_per_rule_across_batches(spark, sample_dir):
    result_df = rule_table.run_rule_table(spark, sample_dir, rules_per_batch=10)
    assert_matches_sql(result_df, sample_dir, RULE_RESULTS)


def test_missing_table_invalidates_only_dependent_rules(spark, tmp_path):
    rules = [
        (1, "Own", "here", "MAKT", "not_blank", ["MAKTX"], None, None, None),
        (2, "Own", "no table", "SRC_MAKT", "not_blank", ["MAKTX"], None, None, None),
        (3, "Own", "no parent", "MAKT", "exists_in", ["MATNR"], None, None, "MARA"),
    ]
    add_file(tmp_path, DQ_RULES, rules)
    add_file(tmp_path, MAKT, [("1", "E", " "), ("2", "E", "Bolt")])
    result_df = rule_table.run_rule_table(spark, tmp_path)
    expected = [(1, 1, True), (2, None, False), (3, None, False)]
    assert_same_rows(
        result_df.select("rule_id", "failed_records", "is_valid"), expected
    )
