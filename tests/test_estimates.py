"""Tests that sketch and sample estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallybridge.model import MARC, SRC_MARC
from tallybridge.plans import sql
from tallybridge.plans.estimates import samples, sketches
from tallybridge.plans.quality.sql import SCORECARD
from tallybridge.plans.reconcile.sql import KEY_COVERAGE, UNMATCHED_KEYS
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    to_sorted_rows,
    write_tables,
)


@pytest.fixture
def on_all_sizes(spark, on_every_input, large_dir):
    def run(verify):
        on_every_input(verify)
        verify(spark, large_dir)

    return run


def test_key_overlap(on_all_sizes):
    def verify(spark, data_dir):
        estimates = to_sorted_rows(sketches.key_overlap(spark, data_dir))
        query = f"""SELECT table_name, source_keys, target_keys, source_keys + extra_keys,
                           matched_keys FROM ({KEY_COVERAGE})"""
        for estimate, exact in zip(
            estimates, to_sorted_rows(run_duckdb_query(data_dir, query)), strict=True
        ):
            assert estimate[0] == exact[0]
            for approx_count, count in zip(estimate[1:4], exact[1:4]):
                assert abs(approx_count - count) <= (
                    max(0.03 * count, 2) if count else 0
                )
            assert abs(estimate[4] - exact[4]) <= max(0.05 * exact[3], 4)
            assert 0 <= estimate[4] <= min(estimate[1:3])

    on_all_sizes(verify)


def test_missing_screen_has_no_false_positives_and_few_false_negatives(on_all_sizes):
    def verify(spark, data_dir):
        query = f"""SELECT key1, key2, row_count FROM ({UNMATCHED_KEYS})
                    WHERE table_name = 'MARC' AND finding = 'missing'"""
        missing = set(to_sorted_rows(run_duckdb_query(data_dir, query)))
        reported = to_sorted_rows(sketches.missing_screen(spark, data_dir))
        assert len(reported) == len(missing.intersection(reported))
        assert len(missing) - len(reported) <= max(0.02 * len(missing), 5)

    on_all_sizes(verify)


def test_missing_screen_reports_all_keys_for_empty_target(spark, tmp_path):
    source = [("1", "A", None, None), ("1", "A", "PD", "E"), ("2", None, "PD", "E")]
    data_dir = write_tables(
        tmp_path, {SRC_MARC: source, MARC: [(None, "A", "PD", "E")]}
    )
    assert_same_rows(sketches.missing_screen(spark, data_dir), [("1", "A", 2)])


def test_weight_quantiles(on_all_sizes):
    def verify(spark, data_dir):
        query = f"""
            SELECT side, mtart, list(ntgew ORDER BY ntgew)
            FROM (SELECT 'source' AS side, * FROM {sql.TYPED_SOURCE}
                  UNION ALL SELECT 'target', * FROM mara)
            WHERE isfinite(ntgew) GROUP BY ALL"""
        groups = {
            (side, mtart): values
            for side, mtart, values in to_sorted_rows(run_duckdb_query(data_dir, query))
        }
        rows = to_sorted_rows(sketches.weight_quantiles(spark, data_dir))
        assert [row[:3] for row in rows] == [
            (*g, p) for g in groups for p in (1, 25, 50, 75, 99)
        ]
        for side, mtart, percentile, count, weight in rows:
            weights = groups[side, mtart]
            min_rank = bisect_left(weights, weight) + 1
            max_rank = bisect_right(weights, weight)
            target_rank = count * percentile / 100
            tolerance = 0.005 * count + 1
            assert count == len(weights) and min_rank <= max_rank
            assert min_rank - tolerance <= target_rank <= max_rank + tolerance

    on_all_sizes(verify)


def test_hot_keys(on_all_sizes):
    def verify(spark, data_dir):
        query = """
            SELECT upper(name), value, count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT
            FROM (UNPIVOT (SELECT matnr, werks FROM marc) ON matnr, werks) GROUP BY name, value"""
        reported = {
            row[:2]: row[2:]
            for row in to_sorted_rows(sketches.hot_keys(spark, data_dir))
        }
        for column, value, row_count, total in to_sorted_rows(
            run_duckdb_query(data_dir, query)
        ):
            if (column, value) not in reported:
                assert row_count < 0.01 * total
                continue
            estimate, reported_total = reported.pop((column, value))
            assert reported_total == total
            assert abs(estimate - row_count) <= 0.005 * total <= row_count
        assert not reported

    on_all_sizes(verify)


def test_sampled_pass_rates(on_all_sizes):
    def verify(spark, data_dir):
        exact = {
            row[1]: row[3:]
            for row in to_sorted_rows(run_duckdb_query(data_dir, SCORECARD))
        }
        rows = to_sorted_rows(samples.sampled_pass_rates(spark, data_dir))
        assert [row[0] for row in rows] == sorted(check[1] for check in sql.ROW_CHECKS)
        for name, total, sample_size, estimate in rows:
            assert total == exact[name][0]
            pass_rate = 100 * (total - exact[name][1]) / total if total else None
            if total <= 50_000:
                assert (sample_size, estimate) == (total, pass_rate)
            else:
                assert (
                    45_000 <= sample_size <= 55_000 and abs(estimate - pass_rate) <= 1
                )

    on_all_sizes(verify)
