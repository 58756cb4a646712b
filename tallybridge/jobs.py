"""Registry that maps CLI subcommand names to jobs."""

from tallybridge.plans.estimates import samples, sketches
from tallybridge.plans.learning import customers as customer_models
from tallybridge.plans.learning import materials as material_models
from tallybridge.plans.learning import suggestions
from tallybridge.plans.load import exchange, extracts, tables
from tallybridge.plans.matching import duplicates, renumbering
from tallybridge.plans.merge import materials as merges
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
from tallybridge.plans.reconcile import (
    audit,
    causes,
    drift,
    findings,
    keys,
    totals,
    values,
    weights,
)
from tallybridge.plans.reconcile import history as change_history
from tallybridge.plans.run import delivered, full_run, lasting, report
from tallybridge.streaming import delivery, feeds, loads

JOBS = {
    "full_run": full_run.full_run,
    "full_run_restart": full_run.restart_drill,
    "report_document": report.report_document,
    "reconcile_delivered_files": delivered.reconcile_delivered_files,
    "publish_lasting_scorecard": lasting.lasting_scorecard,
    "load_target_tables": tables.load_targets,
    "stage_source_tables": tables.stage_sources,
    "load_key_violations": tables.key_violations,
    "load_length_violations": tables.length_violations,
    "receive_extract_files": extracts.receive_extract_files,
    "load_extract_files": extracts.load_extract_files,
    "extract_typed_measure": extracts.typed_weights,
    "extract_format_round_trip": exchange.format_round_trip,
    "merge_extract_into_staging": merges.extract_into_staging,
    "merge_repair_target": merges.repair_target,
    "merge_changes_into_target": merges.changes_into_target,
    "merge_material_versions": versions.material_versions,
    "recon_missing_in_target": findings.missing_in_target,
    "recon_value_mismatch": findings.value_mismatches,
    "recon_row_counts": findings.row_counts,
    "recon_key_coverage": keys.key_coverage,
    "recon_unmatched_keys": keys.unmatched_keys,
    "recon_reformatted_keys": keys.reformatted_keys,
    "recon_missing_ranges": keys.missing_ranges,
    "recon_material_status": keys.material_status,
    "recon_by_plant": keys.by_plant,
    "recon_field_differences": values.field_differences,
    "recon_column_match_rates": values.column_match_rates,
    "recon_code_transitions": values.code_transitions,
    "recon_weight_mismatch_causes": weights.mismatch_causes,
    "recon_description_differences": values.description_differences,
    "recon_control_totals": totals.control_totals,
    "recon_range_checksums": totals.range_checksums,
    "recon_row_surplus": totals.row_surplus,
    "recon_by_creation_month": causes.by_creation_month,
    "recon_defect_slices": causes.defect_slices,
    "recon_at_cutoff": change_history.at_cutoff,
    "recon_daily_backlog": change_history.daily_backlog,
    "recon_drift_causes": drift.drift_causes,
    "recon_reload_extract": audit.reload_extract,
    "recon_untraced_changes": audit.untraced_changes,
    "recon_renumbered_customers": renumbering.renumbered_customers,
    "dq_scorecard": scorecard.scorecard,
    "dq_pass_rates": scorecard.pass_rates,
    "dq_dimension_rollup": scorecard.dimension_rollup,
    "dq_overall_score": scorecard.overall_score,
    "dq_source_readiness": scorecard.source_readiness,
    "dq_scores_by_segment": scorecard.scores_by_segment,
    "dq_custom_check": sql_checks.scorecard_with_sql_checks,
    "dq_rule_table": rule_table.run_rule_table,
    "dq_checks_on_order_tables": orders.order_table_checks,
    "dq_column_profile": profile.column_profile,
    "dq_value_patterns": profile.value_patterns,
    "dq_failed_records": diagnosis.failed_records,
    "dq_defect_origin": diagnosis.defect_origin,
    "dq_orphan_causes": diagnosis.orphan_causes,
    "dq_materials_without_children": diagnosis.materials_without_children,
    "dq_plant_hotspots": diagnosis.plant_hotspots,
    "dq_weight_outliers": plausibility.weight_outliers,
    "dq_country_conflicts": plausibility.country_conflicts,
    "dq_extract_file_scores": deliveries.extract_file_scores,
    "dq_feed_health": deliveries.feed_health,
    "dq_run_comparison": quality_history.run_comparison,
    "dq_defect_episodes": quality_history.defect_episodes,
    "dq_clean_and_quarantine": cleansing.clean_and_quarantine,
    "dedupe_target_materials": cleansing.dedupe_materials,
    "duplicate_material_clusters": duplicates.material_clusters,
    "duplicate_customer_clusters": duplicates.customer_clusters,
    "stream_extract_ingest": loads.ingest_extracts,
    "stream_scorecard": loads.live_scorecard,
    "stream_orphan_watch": loads.orphan_watch,
    "stream_daily_pass_rates": feeds.daily_pass_rates,
    "stream_change_delivery": delivery.change_delivery,
    "stream_upsert_staging": feeds.upsert_staging,
    "stream_open_differences": feeds.open_differences,
    "approx_key_overlap": sketches.key_overlap,
    "approx_missing_screen": sketches.missing_screen,
    "approx_weight_quantiles": sketches.weight_quantiles,
    "approx_hot_keys": sketches.hot_keys,
    "approx_pass_rates": samples.sampled_pass_rates,
    "audit_sample": samples.audit_sample,
    "learn_material_type": material_models.suggest_material_types,
    "learn_missing_weight": material_models.estimate_missing_weights,
    "learn_migration_risk": material_models.migration_risk,
    "learn_customer_matching": customer_models.link_customers,
    "learn_check_suggestions": suggestions.suggest_checks,
}
