"""Test that every deterministic job matches its reference SQL query."""

from datetime import UTC, datetime
from uuid import uuid4

import pytest

from tallybridge.plans.estimates import samples
from tallybridge.plans.estimates import sql as estimates_sql
from tallybridge.plans.load import exchange, extracts, tables
from tallybridge.plans.load import sql as load_sql
from tallybridge.plans.matching import duplicates, renumbering
from tallybridge.plans.matching import sql as matching_sql
from tallybridge.plans.merge import materials as merges
from tallybridge.plans.merge import sql as merge_sql
from tallybridge.plans.merge import versions
from tallybridge.plans.quality import (
    cleansing,
    deliveries,
    diagnosis,
    orders,
    plausibility,
    profile,
    rule_table,
    scorecard,
    sql_checks,
)
from tallybridge.plans.quality import history as quality_history
from tallybridge.plans.quality import sql as quality_sql
from tallybridge.plans.reconcile import (
    audit,
    causes,
    drift,
    findings,
    history,
    keys,
    totals,
    values,
    weights,
)
from tallybridge.plans.reconcile import sql as reconcile_sql
from tallybridge.plans.run import full_run, lasting
from tallybridge.plans.run import sql as run_sql
from tallybridge.streaming import delivery, feeds, loads
from tallybridge.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    full_run.full_run: run_sql.HEADLINE_METRICS,
    full_run.restart_drill: run_sql.PUBLISHED_ROW_COUNTS,
    tables.load_targets: load_sql.TARGET_LOAD_COUNTS,
    tables.stage_sources: load_sql.STAGING_METRICS,
    tables.key_violations: load_sql.KEY_VIOLATIONS,
    tables.length_violations: load_sql.LENGTH_VIOLATIONS,
    extracts.load_extract_files: load_sql.LINE_STATUSES,
    extracts.typed_weights: load_sql.TYPED_WEIGHTS,
    exchange.format_round_trip: load_sql.FORMAT_ROUND_TRIP_METRICS,
    merges.extract_into_staging: merge_sql.STAGING_AFTER_EXTRACTS,
    merges.repair_target: merge_sql.REPAIRED_TARGET,
    merges.changes_into_target: merge_sql.TARGET_AFTER_CHANGES,
    findings.missing_in_target: reconcile_sql.MISSING_MATERIALS,
    findings.value_mismatches: reconcile_sql.WEIGHT_MISMATCHES,
    findings.row_counts: reconcile_sql.ROW_COUNTS,
    keys.key_coverage: reconcile_sql.KEY_COVERAGE,
    keys.unmatched_keys: reconcile_sql.UNMATCHED_KEYS,
    keys.reformatted_keys: reconcile_sql.REFORMATTED_KEYS,
    keys.missing_ranges: reconcile_sql.MISSING_RANGES,
    keys.material_status: reconcile_sql.MATERIAL_STATUS,
    keys.by_plant: reconcile_sql.BY_PLANT,
    values.field_differences: reconcile_sql.FIELD_DIFFERENCES,
    values.column_match_rates: reconcile_sql.COLUMN_MATCH_RATES,
    values.code_transitions: reconcile_sql.CODE_TRANSITIONS,
    weights.mismatch_causes: reconcile_sql.WEIGHT_MISMATCH_CAUSES,
    values.description_differences: reconcile_sql.DESCRIPTION_DIFFERENCES,
    totals.control_totals: reconcile_sql.CONTROL_TOTALS,
    totals.row_surplus: reconcile_sql.ROW_SURPLUS,
    causes.by_creation_month: reconcile_sql.BY_CREATION_MONTH,
    causes.defect_slices: reconcile_sql.DEFECT_SLICES,
    lasting.lasting_scorecard: run_sql.SCORES_BEFORE_AND_AFTER_REPAIR,
    drift.drift_causes: reconcile_sql.DRIFT_CAUSES,
    history.at_cutoff: reconcile_sql.FINDINGS_AT_CUTOFF,
    history.daily_backlog: reconcile_sql.DAILY_BACKLOG,
    renumbering.renumbered_customers: matching_sql.RENUMBERED_CUSTOMERS,
    duplicates.material_clusters: matching_sql.MATERIAL_CLUSTERS,
    duplicates.customer_clusters: matching_sql.CUSTOMER_CLUSTERS,
    scorecard.scorecard: quality_sql.SCORECARD,
    scorecard.pass_rates: quality_sql.PASS_RATES,
    scorecard.dimension_rollup: quality_sql.DIMENSION_ROLLUP,
    scorecard.overall_score: quality_sql.OVERALL_SCORE,
    scorecard.source_readiness: quality_sql.SOURCE_READINESS,
    scorecard.scores_by_segment: quality_sql.SCORES_BY_SEGMENT,
    sql_checks.scorecard_with_sql_checks: quality_sql.SCORECARD_WITH_PLANT_KEY,
    rule_table.run_rule_table: quality_sql.RULE_RESULTS,
    orders.order_table_checks: quality_sql.ORDER_TABLE_CHECKS,
    profile.column_profile: quality_sql.COLUMN_PROFILE,
    profile.value_patterns: quality_sql.VALUE_PATTERNS,
    diagnosis.failed_records: quality_sql.FAILED_RECORDS,
    diagnosis.defect_origin: quality_sql.DEFECT_ORIGIN,
    diagnosis.orphan_causes: quality_sql.ORPHAN_CAUSES,
    diagnosis.materials_without_children: quality_sql.MATERIALS_WITHOUT_CHILDREN,
    diagnosis.plant_hotspots: quality_sql.PLANT_HOTSPOTS,
    plausibility.weight_outliers: quality_sql.WEIGHT_OUTLIERS,
    quality_history.run_comparison: quality_sql.RUN_COMPARISON,
    quality_history.defect_episodes: quality_sql.DEFECT_EPISODES,
    cleansing.clean_and_quarantine: quality_sql.CLEANSING_OUTCOMES,
    cleansing.dedupe_materials: quality_sql.DEDUPLICATED_MATERIALS,
    audit.reload_extract: reconcile_sql.RELOAD_COUNTS,
    audit.untraced_changes: reconcile_sql.UNTRACED_CHANGES,
    versions.material_versions: merge_sql.MATERIAL_VERSIONS,
    plausibility.country_conflicts: quality_sql.COUNTRY_CONFLICTS,
    deliveries.extract_file_scores: quality_sql.EXTRACT_FILE_SCORES,
    deliveries.feed_health: quality_sql.FEED_HEALTH,
    samples.audit_sample: estimates_sql.AUDIT_SAMPLE,
    loads.ingest_extracts: streaming_sql.LOAD_LOG,
    loads.live_scorecard: streaming_sql.LIVE_SCORECARD,
    loads.orphan_watch: streaming_sql.OPEN_ORPHANS,
    feeds.daily_pass_rates: streaming_sql.DAILY_PASS_RATES,
    delivery.change_delivery: streaming_sql.DELIVERY_STATUSES,
    feeds.upsert_staging: streaming_sql.CURRENT_STAGING,
    feeds.open_differences: streaming_sql.OPEN_DIFFERENCES,
}


def get_job_arguments(job) -> dict:
    """Return extra job arguments: the cutoff the SQL assumes, or a unique catalog schema per run."""
    return {
        history.at_cutoff: {"cutoff": datetime(2025, 3, 16, tzinfo=UTC)},
        lasting.lasting_scorecard: {"catalog_schema": f"run_{uuid4().hex}"},
    }.get(job, {})


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(on_every_input, job):
    def verify(spark, data_dir):
        result_df = job(spark, data_dir, **get_job_arguments(job))
        assert_matches_sql(result_df, data_dir, EXPECTED_SQL_BY_JOB[job])

    on_every_input(verify)


def test_range_checksums_differ_exactly_when_rows_differ(on_every_input):
    def verify(spark, data_dir):
        ranges_df = totals.range_checksums(spark, data_dir)
        comparison_df = ranges_df.drop("source_checksum", "target_checksum")
        assert_matches_sql(comparison_df, data_dir, reconcile_sql.DIFFERING_RANGES)
        for row in ranges_df.collect():
            assert (row.source_checksum is None) == (row.source_rows == 0)
            assert (row.target_checksum is None) == (row.target_rows == 0)

    on_every_input(verify)
