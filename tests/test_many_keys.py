"""Test that jobs aggregating by a high-cardinality key distribute the keys across tasks."""

import random
import re

import pytest

from tallybridge.model import MARC, SRC_MARC
from tallybridge.plans.load import sql as load_sql
from tallybridge.plans.load import tables
from tallybridge.plans.quality import diagnosis
from tallybridge.plans.quality import sql as quality_sql
from tallybridge.plans.reconcile import keys, totals
from tallybridge.plans.reconcile import sql as reconcile_sql
from tests.support import assert_matches_sql, executed_plan, write_tables

JOBS = {
    tables.key_violations: load_sql.KEY_VIOLATIONS,
    keys.material_status: reconcile_sql.MATERIAL_STATUS,
    keys.key_coverage: reconcile_sql.KEY_COVERAGE,
    totals.row_surplus: reconcile_sql.ROW_SURPLUS,
    diagnosis.materials_without_children: quality_sql.MATERIALS_WITHOUT_CHILDREN,
}


@pytest.fixture(scope="module")
def plant_rows() -> list[tuple]:
    """A few megabytes of plant rows with synthetic material numbers."""
    rng = random.Random(1)
    return [(rng.randbytes(9).hex(), str(n % 600), "PD", "E") for n in range(150_000)]


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory, plant_rows) -> str:
    return write_tables(
        tmp_path_factory.mktemp("even"), {MARC: plant_rows, SRC_MARC: plant_rows}
    )


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, awkward_rows, plant_rows) -> str:
    rows = dict(awkward_rows)
    for table in (MARC, SRC_MARC):
        hot_key = next(row[:2] for row in rows[table] if None not in row[:2])
        rows[table] = [
            *rows[table],
            *plant_rows,
            *((*hot_key, None, code) for code in "EF" * 20_000),
        ]
    return write_tables(tmp_path_factory.mktemp("skewed"), rows, files=3)


@pytest.mark.parametrize("job", JOBS)
def test_plant_rows_are_repartitioned_before_aggregation(spark, even_dir, job):
    plan = executed_plan(job(spark, even_dir))
    plan_prefixes = [
        plan[: scan.start()] for scan in re.finditer(r"FileScan.*werks", plan)
    ]
    post_scan_nodes = [
        re.findall(r"Exchange.*|HashAggregate.*", prefix)[-1]
        for prefix in plan_prefixes
    ]
    assert post_scan_nodes and all(
        "REPARTITION_BY_NUM" in node for node in post_scan_nodes
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_on_large_skewed_tables(spark, skewed_dir, job):
    assert_matches_sql(job(spark, skewed_dir), skewed_dir, JOBS[job])
