"""DuckDB SQL reference queries for the reconciliation jobs."""

from __future__ import annotations

from itertools import combinations

from tallybridge.plans.sql import (
    KEYS,
    NON_KEY_COLUMNS,
    TYPED_SOURCE,
    IS_VALID_CHANGE,
    apply_changes_sql,
    is_number,
    key_list,
    has_non_null_key,
    latest_changes_sql,
    number,
    normalize_key,
    pass_rate,
    total,
    padded_key_list,
    union,
)


def _source_target_join_sql(table: str) -> str:
    source = TYPED_SOURCE if table == "mara" else f"src_{table}"
    return f"{source} s JOIN {table} t USING ({key_list(table)})"


def _key_counts_sql(table: str) -> str:
    """Build SQL for source (s) and target (t) row counts per non-null key; null where absent."""
    keys = key_list(table)
    return f"""(SELECT {keys}, count(*) AS s FROM src_{table} WHERE {has_non_null_key(table)} GROUP BY ALL)
    FULL JOIN (SELECT {keys}, count(*) AS t FROM {table} WHERE {has_non_null_key(table)} GROUP BY ALL)
    USING ({keys})"""


def _weight_mismatches_sql(source: str, target: str) -> str:
    return f"""
    FROM (SELECT matnr, ntgew AS source_weight FROM {source})
    JOIN (SELECT matnr, ntgew AS target_weight FROM {target}) USING (matnr)
    WHERE {number("source_weight")} != target_weight"""


MISSING_MATERIALS = "SELECT matnr, mtart FROM src_mara ANTI JOIN mara USING (matnr)"

WEIGHT_MISMATCHES = _weight_mismatches_sql("src_mara", "mara")

ROW_COUNTS = union(
    f"""SELECT '{table.upper()}' AS table_name, count(s) AS source_count, count(t) AS target_count
    FROM (SELECT 1 AS s FROM src_{table} UNION ALL BY NAME SELECT 1 AS t FROM {table})"""
    for table in ("mara", "makt", "kna1")
)

KEY_COVERAGE = union(f"""
    SELECT '{table.upper()}' AS table_name, count(s) AS source_keys, count(t) AS target_keys,
           count(s + t) AS matched_keys, count(*) - count(t) AS missing_keys,
           count(*) - count(s) AS extra_keys,
           (SELECT count(*) FROM src_{table} WHERE NOT ({has_non_null_key(table)})) AS source_unkeyed_rows,
           (SELECT count(*) FROM {table} WHERE NOT ({has_non_null_key(table)})) AS target_unkeyed_rows
    FROM {_key_counts_sql(table)}""" for table in KEYS)

UNMATCHED_KEYS = union(f"""
    SELECT '{table.upper()}' AS table_name, {padded_key_list(table)},
           if(t IS NULL, 'missing', 'extra') AS finding, coalesce(s, t) AS row_count
    FROM {_key_counts_sql(table)} WHERE s IS NULL OR t IS NULL""" for table in KEYS)

REFORMATTED_KEYS = f"""
WITH unmatched AS (
    SELECT *, {normalize_key("key1")} AS plain_key FROM ({UNMATCHED_KEYS}) WHERE key2 IS NULL)
SELECT table_name, s.key1 AS source_key, t.key1 AS target_key, plain_key,
       count(*) OVER (PARTITION BY table_name, plain_key) > 1 AS is_ambiguous
FROM unmatched s JOIN unmatched t USING (table_name, plain_key)
WHERE s.finding = 'missing' AND t.finding = 'extra' AND plain_key != ''"""

MISSING_RANGES = f"""
SELECT min(matnr) AS first_matnr, max(matnr) AS last_matnr, count(*) AS materials,
       {total("s")} AS source_rows
FROM (SELECT *, count(t) OVER (ORDER BY matnr) AS arrived_so_far
      FROM {_key_counts_sql("mara")} WHERE s IS NOT NULL)
WHERE t IS NULL
GROUP BY arrived_so_far"""


def _child_counts_sql(table: str, alias: str) -> str:
    return f"""(SELECT matnr, count(*) AS {alias}, count(*) - count(t) AS lost_{alias}
        FROM {_key_counts_sql(table)} WHERE s IS NOT NULL GROUP BY matnr)"""


MATERIAL_STATUS = f"""
SELECT matnr, t IS NOT NULL AS in_target,
       coalesce(texts, 0) AS texts_expected, coalesce(lost_texts, 0) AS texts_missing,
       coalesce(plants, 0) AS plants_expected, coalesce(lost_plants, 0) AS plants_missing,
       CASE WHEN in_target AND texts_missing = 0 AND plants_missing = 0 THEN 'complete'
            WHEN NOT in_target AND texts_missing = texts_expected
                AND plants_missing = plants_expected THEN 'absent'
            ELSE 'partial' END AS status
FROM (FROM {_key_counts_sql("mara")} WHERE s IS NOT NULL)
LEFT JOIN {_child_counts_sql("makt", "texts")} USING (matnr)
LEFT JOIN {_child_counts_sql("marc", "plants")} USING (matnr)"""

BY_PLANT = f"""
SELECT *, if(arrived_pct IS NULL, NULL, rank() OVER (ORDER BY arrived_pct))::INT AS worst_rank
FROM (SELECT werks, {total("s")} AS source_rows, {total("t")} AS target_rows,
             count(s) AS source_materials, count(*) - count(t) AS missing_materials,
             count(*) - count(s) AS extra_materials,
             {pass_rate("source_materials", "missing_materials")} AS arrived_pct
      FROM {_key_counts_sql("marc")} GROUP BY werks)"""

FIELD_DIFFERENCES = union(
    f"""
    SELECT DISTINCT '{table.upper()}' AS table_name, {padded_key_list(table)},
           '{c.upper()}' AS column_name, s.{c} AS source_value, t.{c} AS target_value,
           CASE WHEN s.{c} IS NULL THEN 'gained' WHEN t.{c} IS NULL THEN 'lost'
                ELSE 'mismatch' END AS kind
    FROM {_source_target_join_sql(table)} WHERE s.{c} IS DISTINCT FROM t.{c}"""
    for table in KEYS
    for c in NON_KEY_COLUMNS[table]
    if c != "ntgew"
)

COLUMN_MATCH_RATES = union(
    f"""
    SELECT '{table.upper()}' AS table_name, '{c.upper()}' AS column_name, count(*) AS total_records,
           count(*) FILTER (s.{c} != t.{c}) AS failed_records,
           count(*) FILTER ((s.{c} IS NULL) != (t.{c} IS NULL)) AS one_side_null,
           {pass_rate()} AS pass_rate_pct
    FROM {_source_target_join_sql(table)}"""
    for table in KEYS
    for c in NON_KEY_COLUMNS[table]
)

CODE_TRANSITIONS = union(
    f"""
    SELECT '{table.upper()}' AS table_name, '{c.upper()}' AS column_name,
           s.{c} AS source_value, t.{c} AS target_value, count(*) AS pairs,
           pairs / sum(pairs) OVER (PARTITION BY s.{c}) AS share,
           pairs = max(pairs) OVER (PARTITION BY s.{c}) AS is_usual
    FROM {_source_target_join_sql(table)} GROUP BY s.{c}, t.{c}"""
    for table in KEYS
    for c in NON_KEY_COLUMNS[table]
    if c in ("mtart", "mbrsh", "meins", "dismm", "beskz", "land1")
)

WEIGHT_MISMATCH_CAUSES = f"""
SELECT CASE WHEN NOT {is_number("written")} THEN 'bad_source_text'
            WHEN isinf(s) OR isinf(t) THEN 'other'
            WHEN t = 0 THEN 'zeroed'
            WHEN t = -s THEN 'sign'
            WHEN abs(t - 1000 * s) <= 1e-6 * abs(t) OR abs(s - 1000 * t) <= 1e-6 * abs(s)
                THEN 'factor_1000'
            WHEN abs(t - s) < 51e-3 THEN 'rounding'
            ELSE 'other' END AS cause,
       meins, count(*) AS pairs, count(DISTINCT matnr) AS materials
FROM (SELECT matnr, meins, ntgew AS written, {number("ntgew")} AS s FROM src_mara)
JOIN (SELECT matnr, ntgew AS t FROM mara) USING (matnr)
WHERE s != t
GROUP BY cause, meins"""

DESCRIPTION_DIFFERENCES = f"""
SELECT *, CASE
    WHEN target_text = source_text[:40] THEN 'truncated'
    WHEN translate(source_text, ' ' || chr(160), '') = translate(target_text, ' ' || chr(160), '')
        THEN 'spacing'
    WHEN lower(source_text) = lower(target_text) THEN 'case'
    WHEN nfc_normalize(source_text) = nfc_normalize(target_text) THEN 'unicode_form'
    WHEN target_text = array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(source_text), '..')], '')
        THEN 'encoding'
    ELSE 'other' END AS cause,
    (length(target_text) - length(source_text))::INT AS length_change
FROM (SELECT DISTINCT matnr, spras, s.maktx AS source_text, t.maktx AS target_text
      FROM {_source_target_join_sql("makt")} WHERE s.maktx != t.maktx)"""

_SOURCE_AND_TARGET_MATERIALS = (
    f"(SELECT 1 AS side, * FROM {TYPED_SOURCE} UNION ALL SELECT -1, * FROM mara)"
)

CONTROL_TOTALS = f"""
SELECT grouping(mtart) = 1 AS is_total, mtart,
       count(*) FILTER (side = 1) AS source_rows, count(*) FILTER (side = -1) AS target_rows,
       coalesce(sum(ntgew) FILTER (side = 1 AND isfinite(ntgew)), 0) AS source_weight,
       coalesce(sum(ntgew) FILTER (side = -1 AND isfinite(ntgew)), 0) AS target_weight
FROM {_SOURCE_AND_TARGET_MATERIALS} GROUP BY ROLLUP (mtart)"""

# The differences that range checksums must detect; the checksum values themselves are unspecified.
DIFFERING_RANGES = f"""
SELECT left(matnr, -2) AS key_range, {total("s")} AS source_rows, {total("t")} AS target_rows,
       bool_or(s != t) AS differs
FROM (SELECT * EXCLUDE (side), count(*) FILTER (side = 1) AS s, count(*) FILTER (side = -1) AS t
      FROM {_SOURCE_AND_TARGET_MATERIALS} GROUP BY ALL)
GROUP BY key_range"""

ROW_SURPLUS = """
SELECT matnr, werks, dismm, beskz, count(*) FILTER (in_source) AS source_count,
       count(*) FILTER (NOT in_source) AS target_count, target_count - source_count AS surplus
FROM (SELECT *, true AS in_source FROM src_marc UNION ALL SELECT *, false FROM marc)
GROUP BY matnr, werks, dismm, beskz HAVING surplus != 0"""

BY_CREATION_MONTH = f"""
SELECT *, {pass_rate("source_rows", "missing_rows")} AS arrived_pct,
       if(created_month IS NULL, NULL,
          {pass_rate("sum(source_rows) OVER so_far", "sum(missing_rows) OVER so_far")}) AS cumulative_pct
FROM (SELECT CASE WHEN regexp_full_match(ersda, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND ersda >= '0001' AND TRY_CAST(ersda AS DATE) IS NOT NULL
                  THEN ersda[:7] END AS created_month,
             count(*) AS source_rows, count(*) FILTER (arrived IS NOT TRUE) AS missing_rows
      FROM (SELECT ersda, matnr IN (SELECT matnr FROM mara) AS arrived FROM src_mara)
      GROUP BY created_month)
WINDOW so_far AS (ORDER BY created_month NULLS LAST)"""

MIGRATION_OUTCOMES = f"""
SELECT *, NOT EXISTS (FROM mara t WHERE t.matnr = s.matnr)
          OR EXISTS (FROM mara t WHERE t.matnr = s.matnr AND t.ntgew != s.ntgew) AS is_defective
FROM {TYPED_SOURCE} s"""

_SLICES = "\nUNION ALL BY NAME\n".join(
    f"""(SELECT {", ".join(group_cols)}, count(*) AS source_rows,
                count(*) FILTER (is_defective) AS defective_rows
         FROM outcomes WHERE {" AND ".join(f"{c} IS NOT NULL" for c in group_cols)} GROUP BY ALL)"""
    for size in (1, 2)
    for group_cols in combinations(("mtart", "mbrsh", "matkl", "meins"), size)
)

DEFECT_SLICES = f"""
WITH outcomes AS ({MIGRATION_OUTCOMES})
SELECT mtart, mbrsh, matkl, meins, source_rows, defective_rows, own / expected AS lift
FROM (SELECT *, defective_rows * (SELECT count(*) FROM outcomes) AS own,
             source_rows * (SELECT count(*) FROM outcomes WHERE is_defective) AS expected
      FROM ({_SLICES}))
WHERE source_rows >= 10 AND defective_rows > 0 AND 2 * own >= 3 * expected"""

_CUTOFF_FILTER = "changed_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00'"

FINDINGS_AT_CUTOFF = f"""
WITH source_then AS {apply_changes_sql("src_mara", _CUTOFF_FILTER)},
     target_then AS {apply_changes_sql("mara", _CUTOFF_FILTER)}
SELECT 'mismatch' AS finding, * {_weight_mismatches_sql("source_then", "target_then")}
UNION ALL
SELECT 'missing', matnr, ntgew, NULL FROM source_then ANTI JOIN target_then USING (matnr)"""


def _daily_snapshots_sql(feed: str) -> str:
    return f"""(
    SELECT change_day, matnr, op, ntgew
    FROM days JOIN {feed} ON timezone('UTC', changed_at)::DATE <= change_day WHERE {IS_VALID_CHANGE}
    QUALIFY op != 'D' AND row_number() OVER (
        PARTITION BY change_day, matnr ORDER BY changed_at DESC, change_id DESC) = 1)"""


DAILY_BACKLOG = f"""
WITH days AS (
    SELECT timezone('UTC', changed_at)::DATE AS change_day FROM src_mara_changes WHERE {IS_VALID_CHANGE}
    UNION SELECT timezone('UTC', changed_at)::DATE FROM mara_changes WHERE {IS_VALID_CHANGE}),
states AS (
    SELECT change_day, s.op AS in_source, t.op AS in_target,
           {number("s.ntgew")} != t.ntgew AS differs
    FROM {_daily_snapshots_sql("src_mara_changes")} s
    FULL JOIN {_daily_snapshots_sql("mara_changes")} t USING (change_day, matnr))
SELECT change_day, count(in_source) AS source_live,
       count(in_source) FILTER (in_target IS NULL) AS missing,
       count(in_target) FILTER (in_source IS NULL) AS extra, count(*) FILTER (differs) AS mismatched
FROM days LEFT JOIN states USING (change_day) GROUP BY change_day"""

RELOAD_COUNTS = union(f"""
    SELECT '{table.upper()}' AS table_name, {total("s")} AS row_count, count(*) AS key_count,
           (SELECT count(*) FROM src_{table} WHERE NOT ({has_non_null_key(table)})) AS keyless_rows
    FROM {_key_counts_sql(table)} WHERE t IS NULL""" for table in KEYS)

UNTRACED_CHANGES = """
SELECT change_id, src_change_id, op, matnr, changed_at,
       CASE WHEN src_change_id IS NULL THEN 'hand_edit'
            WHEN src_change_id NOT IN (SELECT change_id FROM src_mara_changes) THEN 'unknown_source'
            WHEN row_number() OVER (PARTITION BY src_change_id ORDER BY changed_at, change_id) > 1
                THEN 'applied_again' END AS finding
FROM (SELECT DISTINCT * FROM mara_changes)
QUALIFY finding IS NOT NULL"""

DIFFERING_RANGES = f"""
SELECT matnr[:-3] AS key_range, {total("s")} AS source_rows, {total("t")} AS target_rows,
       bool_or(s != t) AS differs
FROM (SELECT * EXCLUDE (side), count(*) FILTER (side = 0) AS s, count(*) FILTER (side = 1) AS t
      FROM (SELECT 0 AS side, * FROM {TYPED_SOURCE} UNION ALL SELECT 1, * FROM mara) GROUP BY ALL)
GROUP BY key_range"""

DRIFT_CAUSES = f"""
WITH source_now AS {apply_changes_sql("src_mara")},
     target_now AS {apply_changes_sql("mara")},
     findings AS (
         SELECT matnr, 'missing' AS finding FROM source_now ANTI JOIN target_now USING (matnr)
         UNION SELECT matnr, 'extra' FROM target_now ANTI JOIN source_now USING (matnr)
         UNION SELECT matnr, 'mismatch' {_weight_mismatches_sql("source_now", "target_now")})
SELECT f.matnr, finding,
       CASE WHEN s.change_id IS NULL AND t.change_id IS NULL THEN 'initial_load'
            WHEN t.change_id IS NULL THEN 'not_delivered'
            WHEN t.src_change_id IS NULL THEN 'hand_edit'
            WHEN NOT EXISTS (FROM src_mara_changes c WHERE {IS_VALID_CHANGE} AND c.matnr = f.matnr
                             AND c.change_id = t.src_change_id) THEN 'no_source_change'
            WHEN t.src_change_id = s.change_id THEN 'altered'
            WHEN EXISTS (FROM mara_changes c WHERE {IS_VALID_CHANGE} AND c.matnr = f.matnr
                         AND c.src_change_id = s.change_id) THEN 'overwritten'
            ELSE 'not_delivered' END AS cause,
       s.change_id AS source_change_id, t.change_id AS target_change_id
FROM findings f
LEFT JOIN {latest_changes_sql("src_mara_changes")} s ON s.matnr = f.matnr
LEFT JOIN {latest_changes_sql("mara_changes")} t ON t.matnr = f.matnr
WHERE f.matnr IS NOT NULL"""
