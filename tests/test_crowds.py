"""Test jobs against known results on skewed data where naive joins would yield billions of rows."""

import pytest

from tallybridge import model
from tallybridge.operators.frames import literal_frame
from tallybridge.operators.similarity import nearest_pairs
from tallybridge.plans.learning.customers import link_customers
from tallybridge.plans.matching import duplicates, renumbering
from tallybridge.plans.quality import scorecard
from tallybridge.plans.reconcile import findings, weights
from tallybridge.sources.scratch import materialize
from tests.support import assert_same_rows, write_tables

HOT_KEY_ROWS = 60_000
NUMBERS = [f"{n:06d}" for n in range(HOT_KEY_ROWS)]
NUM_BRANCHES = 2000


def make_branch_name(branch_id: int, variant: int) -> str:
    """Return a name at edit distance 2 from other branches and 1 from its own variants."""
    return (
        f"{chr(0x4E00 + branch_id)}{chr(0x6000 + variant * NUM_BRANCHES + branch_id)}店"
    )


@pytest.fixture(scope="module")
def branches_dir(tmp_path_factory) -> str:
    """Write customer tables where all target branch names have a typo and half are renumbered."""
    ids = range(NUM_BRANCHES)
    source = [(f"old{n}", make_branch_name(n, 0), "CN", "Wuxi") for n in ids]
    target = [
        (f"{'new' if n % 2 else 'old'}{n}", make_branch_name(n, 1), "CN", "Wuxi")
        for n in ids
    ]
    tables = {model.SRC_KNA1: source, model.KNA1: target}
    return write_tables(tmp_path_factory.mktemp("branches"), tables)


def make_material(weight: str | float) -> tuple:
    return ("1", "ROH", "M", "G", "KG", weight, None)


def test_renumbered_customers_with_real_name_and_shared_placeholder(spark, tmp_path):
    def make_customers(prefix: str) -> list[tuple]:
        named_rows = [(prefix + n, "Firm", "DE", f"City {n}") for n in NUMBERS]
        return named_rows + [(prefix + n, "Walk-in", "DE", "Ulm") for n in NUMBERS[1:]]

    target = [*make_customers("new"), ("stray", "Farm", "DE", f"City {NUMBERS[-1]}")]
    data_dir = write_tables(
        tmp_path, {model.SRC_KNA1: make_customers("old"), model.KNA1: target}
    )
    matches_df = renumbering.renumbered_customers(spark, data_dir)
    assert_same_rows(
        matches_df.groupBy("target_kunnr", "distance", "candidates").count(),
        [
            ("new000000", 0, 1, 1),
            ("new000001", 0, HOT_KEY_ROWS - 1, HOT_KEY_ROWS - 2),
            ("new000001", 0, HOT_KEY_ROWS, 1),
        ],
    )


def test_customers_with_similar_placeholders_form_one_cluster(spark, tmp_path):
    rows = [(n, "Walk-in" if int(n) % 2 else "WALK IN", "DE", "Ulm") for n in NUMBERS]
    clusters_df = duplicates.customer_clusters(
        spark, write_tables(tmp_path, {model.KNA1: rows})
    )
    assert_same_rows(clusters_df, [(n, NUMBERS[0], HOT_KEY_ROWS) for n in NUMBERS])


def test_nearest_pairs_output_is_linear_for_many_similar_names(spark):
    names = (
        [(make_branch_name(n, variant),) for n in range(NUM_BRANCHES)]
        for variant in (0, 1)
    )
    dfs = (literal_frame(spark, rows, "name string") for rows in names)
    assert nearest_pairs(*dfs, [], "name", 3, order="name").count() < 20 * NUM_BRANCHES


def test_links_correct_customer_among_many_similar_names(spark, branches_dir):
    links_df = link_customers(spark, branches_dir).filter("role = 'to_link'")
    expected = [(f"old{n}", f"new{n}") for n in range(1, NUM_BRANCHES, 2)]
    assert_same_rows(links_df.select("source_kunnr", "target_kunnr"), expected)


def test_counts_candidate_pairs_without_materializing_them(
    spark, branches_dir, monkeypatch
):
    def materialize_and_check_size(df):
        materialized_df = materialize(df)
        assert materialized_df.count() <= NUM_BRANCHES
        return materialized_df

    monkeypatch.setattr(renumbering, "materialize", materialize_and_check_size)
    expected = [
        (f"old{n}", f"new{n}", 1, NUM_BRANCHES // 2) for n in range(1, NUM_BRANCHES, 2)
    ]
    assert_same_rows(renumbering.renumbered_customers(spark, branches_dir), expected)


def test_many_names_one_edit_apart_form_one_cluster(spark, tmp_path):
    rows = [(n, f"{chr(0x4E00 + int(n))}店", "CN", "Wuxi") for n in NUMBERS[:20_000]]
    clusters_df = duplicates.customer_clusters(
        spark, write_tables(tmp_path, {model.KNA1: rows})
    )
    assert_same_rows(clusters_df, [(n, NUMBERS[0], 20_000) for n in NUMBERS[:20_000]])


def test_hot_key_with_distinct_weights_in_source_and_target(spark, tmp_path):
    weights_kg = range(1000, 1000 + HOT_KEY_ROWS)
    tables = {
        model.SRC_MARA: [make_material(str(n)) for n in weights_kg],
        model.MARA: [
            make_material(n + 0.04 if n % 2 else float(n)) for n in weights_kg
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    causes = [
        ("rounding", "KG", HOT_KEY_ROWS // 2, 1),
        ("other", "KG", HOT_KEY_ROWS**2 - HOT_KEY_ROWS, 1),
    ]
    assert_same_rows(weights.mismatch_causes(spark, data_dir), causes)
    check = (
        scorecard.scorecard(spark, data_dir)
        .filter("check_name LIKE '%matches%'")
        .first()
    )
    assert check[3:] == (HOT_KEY_ROWS**2, HOT_KEY_ROWS**2 - HOT_KEY_ROWS // 2)


def test_hot_key_with_duplicate_rows_in_source_and_target(spark, tmp_path):
    tables = {
        model.SRC_MARA: [make_material("4.50")] * HOT_KEY_ROWS,
        model.MARA: [make_material(4.5)] * HOT_KEY_ROWS + [make_material(4.0)],
    }
    mismatches_df = findings.value_mismatches(spark, write_tables(tmp_path, tables))
    assert_same_rows(mismatches_df, [("1", "4.50", 4.0)] * HOT_KEY_ROWS)
