"""DuckDB reference SQL for the audit sample, the only exact result in this package."""

AUDIT_SAMPLE = """
SELECT matnr, stratum,
       row_number() OVER (PARTITION BY stratum ORDER BY sha256('audit:' || matnr))::INT
           AS draw_order,
       count(*) OVER (PARTITION BY stratum) AS stratum_size,
       stratum_size / least(stratum_size, 25) AS sample_weight,
       (matnr IN (SELECT matnr FROM mara)) IS TRUE AS in_target
FROM (SELECT matnr, min(mtart) AS stratum FROM src_mara WHERE matnr IS NOT NULL GROUP BY matnr)
QUALIFY draw_order <= 25"""
