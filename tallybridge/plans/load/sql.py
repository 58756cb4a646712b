"""DuckDB reference SQL for the results of the load jobs."""

from tallybridge.plans.sql import (
    KEYS,
    PARSED_LINES,
    TEXT_COLUMNS,
    is_number,
    key_list,
    has_non_null_key,
    number,
    total,
    padded_key_list,
    union,
)

# Declared lengths of the text columns.
_LENGTHS = {
    **{
        "matnr": 18,
        "mtart": 4,
        "mbrsh": 1,
        "matkl": 9,
        "meins": 3,
        "ntgew": 20,
        "ersda": 10,
    },
    **{"spras": 2, "maktx": 40, "werks": 4, "dismm": 2, "beskz": 1},
    **{"kunnr": 10, "name1": 50, "land1": 3, "ort01": 35},
}

STAGING_METRICS = union(f"""
    SELECT '{table.upper()}' AS table_name, '{c.upper()}' AS column_name, count(*) AS row_count,
           count(*) - count({c}) AS null_count, count(*) FILTER ({c} = '') AS empty_count,
           {total(f"length({c})")} AS total_chars
    FROM {table}""" for table, c in TEXT_COLUMNS if table.startswith("src_"))

TARGET_LOAD_COUNTS = union(f"""
    SELECT '{table.upper()}' AS table_name, {total("n")} AS rows_read,
           {total("if(violated, 0, n)")} AS rows_loaded,
           {total("if(violated, n, 0)")} AS rows_rejected,
           count(*) FILTER (violated) AS violating_keys
    FROM (SELECT count(*) AS n, n > 1 AND {has_non_null_key(table)} AS violated
          FROM {table} GROUP BY {key_list(table)})""" for table in KEYS)

KEY_VIOLATIONS = union(
    f"""
    SELECT '{table.upper()}' AS table_name, {padded_key_list(table)}, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows
    FROM {table} whole_row WHERE {has_non_null_key(table)} GROUP BY {key_list(table)} HAVING row_count > 1"""
    for table in KEYS
)

LENGTH_VIOLATIONS = union(f"""
    SELECT '{table.upper()}' AS table_name, '{c.upper()}' AS column_name,
           {_LENGTHS[c]} AS declared_length, count(*) AS total_records,
           count(*) FILTER (length({c}) > {_LENGTHS[c]}) AS too_long,
           max(length({c}))::INT AS max_length
    FROM {table}""" for table, c in TEXT_COLUMNS)

LINE_STATUSES = f"FROM {PARSED_LINES}"

TYPED_WEIGHTS = f"""
SELECT matnr, ntgew AS ntgew_text, {number("ntgew")} AS ntgew_value,
       {is_number("ntgew")} AS is_clean
FROM src_mara"""

FORMAT_ROUND_TRIP_METRICS = union(f"""
    SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS file_format, *
    FROM (SELECT '{table.upper()}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
                 count(*) - count(cell) AS null_cells, count(*) FILTER (cell = '') AS empty_cells,
                 {total("length(cell)")} AS total_chars, 0::BIGINT AS rows_differing
          FROM (SELECT unnest([{", ".join(c for t, c in TEXT_COLUMNS if t == table)}]) AS cell
                FROM {table}))""" for table in ("src_makt", "src_mara", "mara"))
