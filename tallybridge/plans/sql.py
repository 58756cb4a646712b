"""SQL fragments shared by the DuckDB reference queries.

The queries are written for clarity, with plain joins and windows. They deliberately import
nothing from the jobs, so they can independently verify results on small datasets.
"""

from __future__ import annotations

from collections.abc import Iterable

KEYS = {
    "mara": ["matnr"],
    "makt": ["matnr", "spras"],
    "marc": ["matnr", "werks"],
    "kna1": ["kunnr"],
}
NON_KEY_COLUMNS = {
    "mara": ["mtart", "mbrsh", "matkl", "meins", "ntgew", "ersda"],
    "makt": ["maktx"],
    "marc": ["dismm", "beskz"],
    "kna1": ["name1", "land1", "ort01"],
}
TEXT_COLUMNS = [
    (prefix + table, column)
    for prefix in ("src_", "")
    for table in KEYS
    for column in KEYS[table] + NON_KEY_COLUMNS[table]
    if (prefix + table, column) != ("mara", "ntgew")
]
MATERIAL_SELECT_LIST = "matnr, mtart, mbrsh, matkl, meins, ntgew, ersda"
IS_VALID_CHANGE = "matnr IS NOT NULL AND op IN ('I', 'U', 'D')"
NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
FIELD_PATTERN = '("([^"]|"")*"|[^";]*)'


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def number(text: str) -> str:
    prefix = f"regexp_extract({text}, '^[[:space:]]*({NUMBER})', 1)"
    return f"(CASE WHEN {text} IS NOT NULL THEN coalesce(TRY_CAST({prefix} AS DOUBLE), 0) END)"


def is_number(text: str) -> str:
    return f"regexp_full_match({text}, '[[:space:]]*{NUMBER}[[:space:]]*')"


def is_blank(text: str) -> str:
    return f"coalesce(trim({text}, ' ') = '', true)"


def normalize_text(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


def normalize_key(key: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"ltrim(translate(trim({key}, ' '), '{letters}', '{letters.upper()}'), '0')"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def pass_rate(records: str = "total_records", failed: str = "failed_records") -> str:
    return (
        f"floor(1000e0 * (({records}) - ({failed})) / nullif({records}, 0) + 0.5) / 10"
    )


def quality_band(value: str) -> str:
    return f"CASE WHEN {value} >= 99 THEN 'ok' WHEN {value} >= 90 THEN 'warn' ELSE 'bad' END"


def has_non_null_key(table: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in KEYS[table])


def key_list(table: str) -> str:
    return ", ".join(KEYS[table])


def padded_key_list(table: str) -> str:
    first, second = (*KEYS[table], "NULL::VARCHAR")[:2]
    return f"{first} AS key1, {second} AS key2"


def latest_changes_sql(change_feed: str, condition: str = "true") -> str:
    return f"""(FROM {change_feed} WHERE {IS_VALID_CHANGE} AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY matnr ORDER BY changed_at DESC, change_id DESC) = 1)"""


def apply_changes_sql(table: str, condition: str = "true") -> str:
    changes = latest_changes_sql(f"{table}_changes", condition)
    return f"""(
        SELECT {MATERIAL_SELECT_LIST}, change_id AS last_change_id FROM {changes} WHERE op != 'D'
        UNION ALL
        SELECT {MATERIAL_SELECT_LIST}, NULL FROM {table} ANTI JOIN {changes} USING (matnr))"""


# Completeness and validity checks as (dimension, name, table, column, failure condition).
ROW_CHECKS = [
    ("Completeness", "MARA.MTART not null", "mara", "mtart", is_blank("mtart")),
    ("Completeness", "MARA.MEINS not null", "mara", "meins", is_blank("meins")),
    ("Completeness", "MAKT.MAKTX not null", "makt", "maktx", is_blank("maktx")),
    ("Completeness", "KNA1.NAME1 not null", "kna1", "name1", is_blank("name1")),
    (
        "Validity",
        "MARA.MTART in allowed material types",
        "mara",
        "mtart",
        "(mtart IN ('FERT', 'HALB', 'ROH', 'HAWA', 'DIEN', 'VERP')) IS FALSE",
    ),
    (
        "Validity",
        "MARA.NTGEW positive number",
        "mara",
        "ntgew",
        "(ntgew > 0) IS NOT TRUE",
    ),
    (
        "Validity",
        "MARC.BESKZ in (E,F,X)",
        "marc",
        "beskz",
        "(beskz IN ('E', 'F', 'X')) IS FALSE",
    ),
    (
        "Validity",
        "KNA1.LAND1 is 2-char ISO code",
        "kna1",
        "land1",
        "(length(trim(land1, ' ')) = 2) IS FALSE",
    ),
]
MATERIAL_CHECKS = {
    name: condition for _, name, table, _, condition in ROW_CHECKS if table == "mara"
}
FAILED_CHECK_COUNT = (
    "("
    + " + ".join(f"({condition})::INT" for condition in MATERIAL_CHECKS.values())
    + ")"
)

TYPED_SOURCE = f"(SELECT * REPLACE ({number('ntgew')} AS ntgew) FROM src_mara)"

PARSED_LINES = f"""(
WITH split AS (
    SELECT *, CASE table_name WHEN 'MARA' THEN 7 WHEN 'MAKT' THEN 3
                              WHEN 'MARC' THEN 4 WHEN 'KNA1' THEN 4 END AS wanted,
           regexp_extract_all(line || ';', '{FIELD_PATTERN};', 1) AS raw
    FROM (SELECT DISTINCT * FROM extract_lines WHERE line_no != 1))
SELECT file_name, line_no, table_name,
       CASE WHEN wanted IS NULL THEN 'unknown_table'
            WHEN line = '' THEN 'empty'
            WHEN NOT regexp_full_match(line, '{FIELD_PATTERN}(;{FIELD_PATTERN})*') THEN 'bad_quotes'
            WHEN len(raw) != wanted THEN 'wrong_field_count'
            ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN raw] END AS fields
FROM split)"""
