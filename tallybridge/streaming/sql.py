"""DuckDB reference queries for the results of the streaming jobs after all input is processed."""

from tallybridge.plans.quality.sql import SCORECARD
from tallybridge.plans.sql import (
    FAILED_CHECK_COUNT,
    PARSED_LINES,
    quality_band,
    apply_changes_sql,
    latest_changes_sql,
    number,
    pass_rate,
    total,
)

LOAD_LOG = f"""
SELECT file_name, table_name,
       count(DISTINCT line_no) FILTER (status = 'loaded') AS lines_loaded,
       count(DISTINCT line_no) FILTER (status != 'loaded') AS lines_rejected,
       count(*) - count(DISTINCT line_no) AS repeats_skipped
FROM extract_lines LEFT JOIN {PARSED_LINES} USING (file_name, line_no, table_name)
GROUP BY ALL"""

LIVE_SCORECARD = (
    f"FROM ({SCORECARD}) WHERE dimension IN ('Completeness', 'Validity', 'Uniqueness')"
)

OPEN_ORPHANS = """
SELECT matnr, count(*) FILTER (is_text) AS waiting_texts,
       count(*) FILTER (NOT is_text) AS waiting_plant_rows
FROM (SELECT matnr, true AS is_text FROM makt UNION ALL SELECT matnr, false FROM marc)
ANTI JOIN mara USING (matnr)
GROUP BY matnr"""

DAILY_PASS_RATES = f"""
SELECT timezone('UTC', changed_at)::DATE AS change_day,
       count(*) FILTER (NOT late) AS scored_changes, count(*) FILTER (late) AS late_changes,
       {total(f"if(late, 0, {FAILED_CHECK_COUNT})")} AS failed_records,
       {pass_rate("4 * scored_changes")} AS pass_rate_pct, {quality_band("pass_rate_pct")} AS band
FROM (SELECT DISTINCT * REPLACE ({number("ntgew")} AS ntgew),
             received_at > changed_at + INTERVAL 24 HOUR AS late
      FROM src_mara_changes WHERE op IN ('I', 'U'))
GROUP BY change_day"""

CURRENT_STAGING = f"FROM {apply_changes_sql('src_mara')}"

OPEN_DIFFERENCES = f"""
SELECT matnr,
       CASE WHEN t.op IS NULL THEN 'missing' WHEN s.op IS NULL THEN 'extra'
            WHEN {number("s.ntgew")} != t.ntgew THEN 'mismatch' END AS finding,
       s.ntgew AS source_weight, t.ntgew AS target_weight
FROM (FROM {latest_changes_sql("src_mara_changes")} WHERE op != 'D') s
FULL JOIN (FROM {latest_changes_sql("mara_changes")} WHERE op != 'D') t USING (matnr)
WHERE finding IS NOT NULL"""

DELIVERY_STATUSES = f"""
SELECT s.change_id, s.matnr,
       CASE WHEN t.change_id IS NULL THEN 'overdue'
            WHEN {number("s.ntgew")} != t.ntgew THEN 'altered' ELSE 'delivered' END AS status,
       t.change_id AS target_change_id,
       (epoch_us(t.changed_at) - epoch_us(s.changed_at)) / 1e6 AS lag_seconds
FROM (SELECT DISTINCT * FROM src_mara_changes) s
LEFT JOIN mara_changes t ON t.src_change_id = s.change_id
    AND t.changed_at BETWEEN s.changed_at - INTERVAL 5 MINUTE AND s.changed_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY s.change_id ORDER BY t.changed_at, t.change_id) = 1"""
