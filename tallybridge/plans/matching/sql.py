"""DuckDB reference queries for the matching jobs, using brute-force pairwise comparison."""

from tallybridge.plans.sql import normalize_text


def _edit_distance_sql(left: str, right: str) -> str:
    """Build SQL for the Levenshtein distance in code points.

    DuckDB counts bytes, so each character is first mapped to a single byte.
    """
    distinct_chars = (
        f"array_to_string(list_distinct(string_split({left} || {right}, '')), '')"
    )
    ascii_chars = "array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')"
    left, right = (
        f"translate({expr}, {distinct_chars}, {ascii_chars})" for expr in (left, right)
    )
    return f"levenshtein({left}, {right})"


def _connected_components_sql(id_column: str, edges_sql: str) -> str:
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({edges_sql}),
    reach(node, other) AS (
        SELECT a, a FROM links
        UNION SELECT node, b FROM reach JOIN links ON other = a)
    SELECT node AS {id_column}, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY node"""


def _normalized_spellings_sql(customer_table: str) -> str:
    return f"""(SELECT DISTINCT kunnr, {normalize_text("name1")} AS name, {normalize_text("ort01")} AS city,
        {normalize_text("land1")} AS country FROM {customer_table})"""


MATERIAL_CLUSTERS = _connected_components_sql(
    "matnr",
    f"""
    WITH texts AS (SELECT DISTINCT matnr, spras, {normalize_text("maktx")} AS text FROM makt)
    SELECT x.matnr AS a, y.matnr AS b FROM texts x JOIN texts y USING (spras, text) WHERE a != b""",
)

CUSTOMER_CLUSTERS = _connected_components_sql(
    "kunnr",
    f"""
    SELECT x.kunnr AS a, y.kunnr AS b
    FROM {_normalized_spellings_sql("kna1")} x JOIN {_normalized_spellings_sql("kna1")} y USING (country, city)
    WHERE a != b AND {_edit_distance_sql("x.name", "y.name")} <= 1""",
)

RENUMBERED_CUSTOMERS = f"""
WITH missing AS (FROM src_kna1 ANTI JOIN kna1 USING (kunnr) WHERE kunnr IS NOT NULL),
extra AS (FROM kna1 ANTI JOIN src_kna1 USING (kunnr) WHERE kunnr IS NOT NULL),
near AS (
    SELECT s.kunnr, t.kunnr AS candidate, min({_edit_distance_sql("s.name", "t.name")}) AS edits
    FROM {_normalized_spellings_sql("missing")} s JOIN {_normalized_spellings_sql("extra")} t USING (city)
    GROUP BY s.kunnr, t.kunnr HAVING edits <= 2)
SELECT kunnr AS source_kunnr, first(candidate ORDER BY edits, candidate) AS target_kunnr,
       min(edits)::INT AS distance, count(candidate) AS candidates
FROM (SELECT DISTINCT kunnr FROM missing) LEFT JOIN near USING (kunnr)
GROUP BY kunnr"""
