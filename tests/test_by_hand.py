"""Test jobs on small synthetic inputs against manually calculated results."""

from datetime import UTC, date, datetime, timedelta

from tallybridge import model
from tallybridge.plans.merge import versions
from tallybridge.plans.quality import deliveries, plausibility
from tallybridge.plans.reconcile import audit, drift
from tests.support import assert_same_rows, write_tables


def at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_material(matnr: str | None, weight: str | float | None) -> tuple:
    return (matnr, "ROH", "M", "G", "KG", weight, None)


def make_change(
    ids: tuple, op: str, matnr: str, weight, hour: float, delay: float = 0
) -> tuple:
    return (
        *ids,
        op,
        *make_material(matnr, weight),
        at_hour(hour),
        at_hour(hour + delay),
    )


def test_malformed_and_header_only_files_are_rated_bad(spark, tmp_path):
    files = {"broken": ["1;E;Bolt", *["1;E"] * 99], "sound": ["1;E;Bolt"], "bare": []}
    lines = [
        (file_name, line_no, "MAKT", line)
        for file_name, records in files.items()
        for line_no, line in enumerate(["MATNR;SPRAS;MAKTX", *records], start=1)
    ]
    data_dir = write_tables(tmp_path, {model.EXTRACT_LINES: lines * 2})
    assert_same_rows(
        deliveries.extract_file_scores(spark, data_dir),
        [
            ("broken", "MAKT", 1, 99, 100, 99, 1.0, "bad"),
            ("sound", "MAKT", 1, 0, 1, 0, 100.0, "ok"),
            ("bare", "MAKT", 0, 0, 0, 0, None, "bad"),
        ],
    )


def test_feed_health(spark, tmp_path):
    late = make_change((1,), "U", "A", "1", 1, delay=25)
    early = make_change((2,), "?", "A", "1", 2, delay=-1)
    data_dir = write_tables(
        tmp_path, {model.SRC_MARA_CHANGES: [late, late, late, early]}
    )
    expected = [("source", date(2025, 3, 1), 2, 2, 1, 1, 1, 25 * 3600)]
    assert_same_rows(deliveries.feed_health(spark, data_dir), expected)


def test_incremental_merge_extends_version_history(spark, tmp_path):
    batches = [
        [
            make_change((1, None), "U", "A", 2.0, 1),
            make_change((3, None), "D", "A", None, 3),
        ],
        [make_change((2, None), "U", "A", 3.0, 2)],
    ]
    for batch_id, batch in enumerate(batches):
        tables = {
            model.MARA: [make_material("A", 1.0), make_material("B", 1.0)],
            model.MARA_CHANGES: batch,
        }
        data_dir = write_tables(tmp_path / str(batch_id), tables)
        history_df = versions.material_versions(spark, data_dir, tmp_path / "output")
    assert_same_rows(
        history_df.select("matnr", "ntgew", "change_id", "valid_from", "valid_to"),
        [
            ("A", 1.0, None, None, at_hour(1)),
            ("A", 2.0, 1, at_hour(1), at_hour(2)),
            ("A", 3.0, 2, at_hour(2), at_hour(3)),
            ("B", 1.0, None, None, None),
        ],
    )


def test_reload_extract_counts_missing_and_null_key_rows(spark, tmp_path):
    source = [make_material(matnr, "1") for matnr in ("A", "B", "B", "C", None)]
    data_dir = write_tables(
        tmp_path, {model.SRC_MARA: source, model.MARA: [make_material("A", 1.0)]}
    )
    empty_counts = [(name, 0, 0, 0) for name in ("MAKT", "MARC", "KNA1")]
    assert_same_rows(
        audit.reload_extract(spark, data_dir), [("MARA", 3, 2, 1), *empty_counts]
    )


def test_untraced_changes(spark, tmp_path):
    id_pairs = [(11, 1), (12, 1), (13, None), (14, 99)]
    tables = {
        model.SRC_MARA_CHANGES: [make_change((1,), "U", "A", "1", 0)],
        model.MARA_CHANGES: [
            make_change(ids, "U", "A", 1.0, ids[0]) for ids in id_pairs
        ],
    }
    untraced_df = audit.untraced_changes(spark, write_tables(tmp_path, tables))
    expected = [(12, "applied_again"), (13, "hand_edit"), (14, "unknown_source")]
    assert_same_rows(untraced_df.select("change_id", "finding"), expected)


def test_country_conflicts(spark, tmp_path):
    majority_rows = [(str(n), "Firm", "DE", "Ulm") for n in range(40)]
    other_rows = [
        ("x", "Firm", "FR", "Ulm"),
        ("y", "Firm", " ", "Ulm"),
        ("z", "Firm", "FR", "Pau"),
    ]
    data_dir = write_tables(tmp_path, {model.KNA1: majority_rows + other_rows})
    conflicts_df = plausibility.country_conflicts(spark, data_dir)
    assert_same_rows(
        conflicts_df.select("kunnr", "usual_land1"), [("x", "DE"), ("y", "DE")]
    )


def test_classifies_all_drift_causes(spark, tmp_path):
    changed = ["lost", "by hand", "stray", "altered", "overtaken", "behind", "in step"]
    source_changes = [
        make_change((n,), "U", name, "2", 1) for n, name in enumerate(changed)
    ]
    source_changes += [
        make_change((14,), "U", "overtaken", "3", 2),
        make_change((15,), "D", "behind", None, 2),
    ]
    target_changes = [
        make_change((21, None), "D", "by hand", None, 3),
        make_change((22, 0), "U", "stray", 5.0, 3),
        make_change((23, 3), "U", "altered", 2000.0, 3),
        make_change((24, 14), "U", "overtaken", 3.0, 3),
        make_change((25, 4), "U", "overtaken", 2.0, 3),
        make_change((26, 5), "U", "behind", 2.0, 3),
        make_change((27, 6), "U", "in step", 2.0, 3),
    ]
    tables = {
        model.SRC_MARA: [
            make_material(name, "1 kg") for name in [*changed, "twice", None]
        ],
        model.MARA: [make_material(name, 1.0) for name in [*changed, "twice"]]
        + [make_material("twice", 9)],
        model.SRC_MARA_CHANGES: source_changes,
        model.MARA_CHANGES: target_changes * 2,
    }
    assert_same_rows(
        drift.drift_causes(spark, write_tables(tmp_path, tables)),
        [
            ("twice", "mismatch", "initial_load", None, None),
            ("lost", "mismatch", "not_delivered", 0, None),
            ("by hand", "missing", "hand_edit", 1, 21),
            ("stray", "mismatch", "no_source_change", 2, 22),
            ("altered", "mismatch", "altered", 3, 23),
            ("overtaken", "mismatch", "overwritten", 14, 25),
            ("behind", "extra", "not_delivered", 15, 26),
        ],
    )
