"""Tests for model accuracy on held-out records and prediction coverage on every input."""

from collections import Counter
from math import isfinite, log
from statistics import mean, median

import numpy as np
import pytest

from tallybridge.model import DQ_RULES, MAKT, MARA, MARC, MATERIAL_TYPES, SRC_MARA
from tallybridge.plans import sql
from tallybridge.plans.learning import customers, materials, suggestions, training
from tallybridge.plans.quality.sql import RULE_RESULTS
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    to_sorted_rows,
    write_tables,
)

HAS_TYPE = f"mtart IN {MATERIAL_TYPES}"
HAS_WEIGHT = "isfinite(ntgew) AND ntgew > 0"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def trial_dir(request, data_root) -> str:
    """Tables with enough held-out records to measure accuracy."""
    return str(data_root / request.param)


def dataset_split_sql(
    table: str, key: str, is_labelled: str, unlabelled_role: str = "to_fill"
) -> str:
    return f"""(
        SELECT *, CASE WHEN ({is_labelled}) IS NOT TRUE THEN '{unlabelled_role}'
                       WHEN {key}[-1] IN ('0', '5') THEN 'held_out' ELSE 'train' END AS role
        FROM {table} WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"""


def assert_covers(rows: list[tuple], data_dir: str, split_sql: str) -> None:
    expected = run_duckdb_query(
        data_dir, f"SELECT #1, role FROM {split_sql} WHERE role != 'train'"
    )
    assert_same_rows([row[:2] for row in rows], expected)


def test_every_material_gets_a_type(on_every_input):
    def verify(spark, data_dir):
        rows = to_sorted_rows(materials.suggest_material_types(spark, data_dir))
        assert_covers(rows, data_dir, dataset_split_sql("mara", "matnr", HAS_TYPE))
        assert all(
            mtart in MATERIAL_TYPES and 0 <= confidence <= 1
            for _, _, mtart, confidence in rows
        )

    on_every_input(verify)


def test_type_predictions_beat_group_mode_baseline(spark, trial_dir):
    split_sql = dataset_split_sql("mara", "matnr", HAS_TYPE)
    baseline_sql = f"""
        WITH train AS (FROM {split_sql} WHERE role = 'train')
        SELECT matnr, mtart, coalesce(usual, (SELECT mode(mtart) FROM train)) FROM {split_sql}
        LEFT JOIN (SELECT matkl, mode(mtart) AS usual FROM train GROUP BY matkl) USING (matkl)
        WHERE role = 'held_out'"""
    held_out = to_sorted_rows(run_duckdb_query(trial_dir, baseline_sql))
    predictions = {
        row[0]: row[2]
        for row in to_sorted_rows(materials.suggest_material_types(spark, trial_dir))
    }
    error_count = sum(predictions[matnr] != mtart for matnr, mtart, _ in held_out)
    assert error_count <= 0.7 * sum(
        baseline != mtart for _, mtart, baseline in held_out
    )


def test_every_material_gets_a_weight(on_every_input):
    def verify(spark, data_dir):
        rows = to_sorted_rows(materials.estimate_missing_weights(spark, data_dir))
        assert_covers(rows, data_dir, dataset_split_sql("mara", "matnr", HAS_WEIGHT))
        assert all(isfinite(weight) and weight > 0 for _, _, weight in rows)

    on_every_input(verify)


def test_weight_predictions_beat_median_baseline(spark, trial_dir):
    labels_sql = f"SELECT role, matnr, ntgew FROM {dataset_split_sql('mara', 'matnr', HAS_WEIGHT)}"
    labels = to_sorted_rows(run_duckdb_query(trial_dir, labels_sql))
    baseline = median(weight for role, _, weight in labels if role == "train")
    held_out = {matnr: weight for role, matnr, weight in labels if role == "held_out"}
    predictions = to_sorted_rows(materials.estimate_missing_weights(spark, trial_dir))
    errors = [
        abs(log(weight / held_out[matnr]))
        for matnr, _, weight in predictions
        if matnr in held_out
    ]
    assert median(errors) <= 0.5 * median(
        abs(log(baseline / weight)) for weight in held_out.values()
    )


@pytest.mark.parametrize(
    ("job", "changed_label"),
    [
        (materials.suggest_material_types, f"if({HAS_TYPE}, 'VERP', mtart) AS mtart"),
        (
            materials.estimate_missing_weights,
            "ntgew * (1 + hash(matnr) % 999) AS ntgew",
        ),
        (materials.migration_risk, "ntgew + 1 AS ntgew"),
    ],
    ids=["type", "weight", "risk"],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, shuffling, large_dir, tmp_path, job, changed_label
):
    relabelled_sql = f"""
        FROM mara WHERE (matnr[-1] IN ('0', '5')) IS NOT TRUE
        UNION ALL SELECT * REPLACE ({changed_label}) FROM mara WHERE matnr[-1] IN ('0', '5')"""
    queries = {MARA: relabelled_sql, SRC_MARA: "FROM src_mara", MAKT: "FROM makt"}
    tables = {
        table: to_sorted_rows(run_duckdb_query(large_dir, query))
        for table, query in queries.items()
    }
    predictions_df = job(shuffling, write_tables(tmp_path, tables, files=3))
    assert_same_rows(
        predictions_df.drop("is_defective"), job(spark, large_dir).drop("is_defective")
    )


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {MARA: [("10", "ROH", None, None, None, 2.0, None)]}
    )
    types_df = materials.suggest_material_types(spark, data_dir)
    assert_same_rows(types_df, [("10", "held_out", None, None)])
    weights_df = materials.estimate_missing_weights(spark, data_dir)
    assert_same_rows(weights_df, [("10", "held_out", None)])


def test_single_class_training_data(spark, tmp_path):
    rows = [
        (matnr, "HAWA", None, None, None, None, None) for matnr in ("10", "11", "12")
    ]
    data_dir = write_tables(tmp_path, {MARA: rows, SRC_MARA: rows})
    types_df = materials.suggest_material_types(spark, data_dir)
    assert_same_rows(types_df, [("10", "held_out", "HAWA", 1.0)])
    assert_same_rows(materials.migration_risk(spark, data_dir), [("10", False, 0.0)])


def test_every_held_out_material_gets_a_risk_score(on_every_input):
    def verify(spark, data_dir):
        labels_sql = f"""
            SELECT s.matnr, bool_or(t.matnr IS NULL OR {sql.number("s.ntgew")} != t.ntgew) IS TRUE
            FROM {dataset_split_sql("src_mara", "matnr", "true")} s LEFT JOIN mara t ON s.matnr = t.matnr
            WHERE role = 'held_out' GROUP BY s.matnr"""
        rows = to_sorted_rows(materials.migration_risk(spark, data_dir))
        assert_same_rows(
            [row[:2] for row in rows], run_duckdb_query(data_dir, labels_sql)
        )
        assert all(0 <= risk <= 1 for _, _, risk in rows)

    on_every_input(verify)


def test_risk_ranks_defective_materials_higher_and_is_calibrated(spark, trial_dir):
    rows = to_sorted_rows(materials.migration_risk(spark, trial_dir))
    positive_scores = np.array([risk for _, is_defective, risk in rows if is_defective])
    negative_scores = np.array(
        [risk for _, is_defective, risk in rows if not is_defective]
    )
    assert (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2 >= 0.62
    assert (
        0.75
        <= mean(row[2] for row in rows) / (len(positive_scores) / len(rows))
        <= 1.25
    )


def test_every_customer_gets_a_link_or_none(on_every_input):
    def verify(spark, data_dir):
        rows = to_sorted_rows(customers.link_customers(spark, data_dir))
        is_in_target = "kunnr IN (SELECT kunnr FROM kna1)"
        assert_covers(
            rows,
            data_dir,
            dataset_split_sql("src_kna1", "kunnr", is_in_target, "to_link"),
        )
        target_keys = {
            kunnr
            for (kunnr,) in to_sorted_rows(
                run_duckdb_query(data_dir, "SELECT kunnr FROM kna1")
            )
        }
        for _, _, target, score in rows:
            assert (
                score is None
                if target is None
                else target in target_keys and 0 <= score <= 1
            )

    on_every_input(verify)


def test_held_out_customers_link_to_correct_target(spark, trial_dir):
    rows = to_sorted_rows(customers.link_customers(spark, trial_dir))
    match_counts = Counter(
        target and target == source
        for source, role, target, _ in rows
        if role == "held_out"
    )
    assert match_counts[True] >= 0.9 * match_counts.total()
    assert match_counts[False] <= 0.05 * match_counts.total()


def test_suggestions_include_standard_checks(spark, sample_dir):
    checks = {
        row.check_name: row
        for row in suggestions.suggest_checks(spark, sample_dir).collect()
    }
    assert {
        "MARA.MEINS is filled",
        "KNA1.LAND1 has length 2",
        "MARA.MATNR unique",
        "MAKT (MATNR,SPRAS) unique",
        "MARC.MATNR exists in MARA",
        "SRC_MARA.MATNR exists in MARA",
    } <= checks.keys()
    assert checks["MARC.BESKZ is a known code"].allowed_values == ["E", "F", "X"]
    assert not {"MARC (MATNR,WERKS) unique", "MARA.MTART has length 4"} & checks.keys()


def test_suggestions_run_as_rules_with_the_same_counts(
    spark, awkward_rows, awkward_dir, tmp_path
):
    checks = to_sorted_rows(
        suggestions.suggest_checks(spark, awkward_dir, min_pass_pct=5.0)
    )
    assert len({row[4] for row in checks}) == 5
    rules = [row[: len(DQ_RULES.columns)] for row in checks]
    data_dir = write_tables(tmp_path, {**awkward_rows, DQ_RULES: rules})
    counts = run_duckdb_query(
        data_dir, f"SELECT rule_id, total_records, failed_records FROM ({RULE_RESULTS})"
    )
    assert_same_rows([(row[0], *row[-3:-1]) for row in checks], counts)


def test_empty_tables_yield_no_suggestions(spark, empty_dir):
    assert suggestions.suggest_checks(spark, empty_dir).isEmpty()


def test_suggested_allowed_values_are_not_truncated(spark, tmp_path):
    plants = [f"{n:04d}" for n in range(51)]
    rows = [(str(matnr), plant, "PD", "E") for matnr in range(4) for plant in plants]
    suggestions_df = suggestions.suggest_checks(
        spark, write_tables(tmp_path, {MARC: rows})
    )
    assert plants in [row.allowed_values for row in suggestions_df.collect()]


def test_risk_model_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(training, "RUNAWAY_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="does not converge"):
        materials.migration_risk(spark, sample_dir)
