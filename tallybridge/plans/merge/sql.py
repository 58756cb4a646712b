"""DuckDB reference queries for the merge jobs."""

from tallybridge.plans.sql import (
    MATERIAL_SELECT_LIST,
    NUMBER,
    PARSED_LINES,
    IS_VALID_CHANGE,
    apply_changes_sql,
    number,
)

TARGET_AFTER_CHANGES = f"FROM {apply_changes_sql('mara')}"

STAGING_AFTER_EXTRACTS = f"""
WITH newest AS (
    SELECT fields[1] AS matnr, fields[2], fields[3], fields[4], fields[5], fields[6], fields[7]
    FROM {PARSED_LINES} WHERE table_name = 'MARA' AND fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, 'kept' AS action FROM src_mara ANTI JOIN newest USING (matnr)
UNION ALL
SELECT *, if(matnr IN (SELECT matnr FROM src_mara), 'updated', 'inserted') FROM newest"""

REPAIRED_TARGET = f"""
WITH trusted AS (
    SELECT * REPLACE ({number("ntgew")} AS ntgew)
    FROM (FROM (SELECT DISTINCT * FROM src_mara) QUALIFY count(*) OVER (PARTITION BY matnr) = 1)
    WHERE matnr IS NOT NULL AND regexp_full_match(trim(ntgew, ' '), '{NUMBER}') IS NOT FALSE)
SELECT t.* REPLACE (if(s.ntgew != t.ntgew, s.ntgew, t.ntgew) AS ntgew),
       if(s.ntgew != t.ntgew, 'corrected', 'kept') AS action
FROM mara t LEFT JOIN trusted s ON s.matnr = t.matnr
UNION ALL
SELECT *, 'inserted' FROM trusted ANTI JOIN mara USING (matnr)"""

MATERIAL_VERSIONS = f"""
WITH changes AS (SELECT DISTINCT * FROM mara_changes WHERE {IS_VALID_CHANGE})
SELECT {MATERIAL_SELECT_LIST}, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY matnr ORDER BY changed_at, change_id) AS valid_to
FROM changes QUALIFY op != 'D' AND valid_to IS DISTINCT FROM valid_from
UNION ALL
SELECT *, NULL, NULL, (SELECT min(changed_at) FROM changes WHERE matnr = mara.matnr) FROM mara"""
