"""DuckDB SQL equivalents of the data quality jobs."""

from __future__ import annotations

from tallybridge.plans.sql import (
    FAILED_CHECK_COUNT,
    KEYS,
    MATERIAL_SELECT_LIST,
    MATERIAL_CHECKS,
    NON_KEY_COLUMNS,
    PARSED_LINES,
    ROW_CHECKS,
    TEXT_COLUMNS,
    TYPED_SOURCE,
    IS_VALID_CHANGE,
    quality_band,
    is_blank,
    apply_changes_sql,
    normalize_text,
    key_list,
    has_non_null_key,
    number,
    normalize_key,
    pass_rate,
    total,
    padded_key_list,
    union,
)


def _check_sql(
    dimension: str, check_name: str, table_name: str, relation: str, fail_condition: str
) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, '{check_name}' AS check_name, '{table_name}' AS table_name,
           count(*) AS total_records, count(*) FILTER (fails) AS failed_records
    FROM (SELECT {fail_condition} AS fails FROM {relation})"""


def _is_duplicate(columns: str) -> str:
    return f"row_number() OVER (PARTITION BY {columns}) > 1"


def _is_missing_from(column: str, parent_table: str, parent_column: str) -> str:
    return f"({column} IN (SELECT {parent_column} FROM {parent_table})) IS NOT TRUE"


def _single_side_checks_sql(mara_relation: str, table_prefix: str = "") -> str:
    """Build the SQL for the 13 checks that do not compare source with target."""
    checks = [
        (dimension, name, table, fail_condition)
        for dimension, name, table, _, fail_condition in ROW_CHECKS
    ]
    orphan_condition = _is_missing_from("matnr", mara_relation, "matnr")
    checks += [
        ("Uniqueness", "MARA.MATNR unique", "mara", _is_duplicate("matnr")),
        (
            "Uniqueness",
            "MAKT (MATNR,SPRAS) unique",
            "makt",
            _is_duplicate("matnr, spras"),
        ),
        ("Uniqueness", "KNA1.KUNNR unique", "kna1", _is_duplicate("kunnr")),
        (
            "Referential Integrity",
            "MAKT.MATNR exists in MARA",
            "makt",
            orphan_condition,
        ),
        (
            "Referential Integrity",
            "MARC.MATNR exists in MARA",
            "marc",
            orphan_condition,
        ),
    ]
    return union(
        _check_sql(
            dimension,
            name,
            table.upper(),
            mara_relation if table == "mara" else table_prefix + table,
            fail_condition,
        )
        for dimension, name, table, fail_condition in checks
    )


_CONSISTENCY_CHECKS = {
    "Source MARA rows present in target": (
        "src_mara",
        _is_missing_from("matnr", "mara", "matnr"),
    ),
    "MARA.NTGEW matches source": (
        f"{TYPED_SOURCE} s JOIN mara t USING (matnr)",
        "s.ntgew != t.ntgew",
    ),
}

SCORECARD = union(
    [
        _single_side_checks_sql("mara"),
        *(
            _check_sql("Consistency", name, "MARA", *args)
            for name, args in _CONSISTENCY_CHECKS.items()
        ),
    ]
)

PASS_RATES = f"""
SELECT *, {pass_rate()} AS pass_rate_pct,
       failed_records || ' / ' || total_records AS failed_of_total,
       if(failed_records = 0, 'ok', 'bad') AS status,
       row_number() OVER (ORDER BY dimension, check_name)::INT AS sort_order
FROM ({SCORECARD})"""

_RECORD_COUNT_SUMS = f"{total('total_records')} AS total_records, {total('failed_records')} AS failed_records"

DIMENSION_ROLLUP = f"""
SELECT *, {quality_band("pass_rate_pct")} AS band,
       rank() OVER (ORDER BY pass_rate_pct NULLS FIRST)::INT AS worst_rank
FROM (SELECT *, {pass_rate()} AS pass_rate_pct
      FROM (SELECT dimension, {_RECORD_COUNT_SUMS} FROM ({SCORECARD}) GROUP BY dimension))"""

OVERALL_SCORE = f"""
SELECT *, {pass_rate()} AS overall_quality_pct FROM (SELECT {_RECORD_COUNT_SUMS} FROM ({SCORECARD}))"""

SOURCE_READINESS = f"""
SELECT dimension, check_name,
       s.total_records AS source_total, s.failed_records AS source_failed,
       {pass_rate("source_total", "source_failed")} AS source_pct,
       t.total_records AS target_total, t.failed_records AS target_failed,
       {pass_rate("target_total", "target_failed")} AS target_pct
FROM ({_single_side_checks_sql(TYPED_SOURCE, "src_")}) s
JOIN ({_single_side_checks_sql("mara")}) t USING (dimension, check_name)"""

SCORES_BY_SEGMENT = f"""
SELECT *, {pass_rate("4 * material_rows")} AS pass_rate_pct, {quality_band("pass_rate_pct")} AS band
FROM (
    SELECT ['industry_group', 'industry', 'group', 'all'][grouping(mbrsh, matkl) + 1]
               AS segment_level,
           mbrsh, matkl, count(*) AS material_rows, count(*) FILTER (failed = 0) AS clean_rows,
           {total("failed")} AS failed_records
    FROM (SELECT *, {FAILED_CHECK_COUNT} AS failed FROM mara)
    GROUP BY CUBE (mbrsh, matkl))"""

_PLANT_KEY_CHECK = _check_sql(
    "Uniqueness",
    "MARC (MATNR,WERKS) unique",
    "MARC",
    "marc",
    _is_duplicate("matnr, werks"),
)

SCORECARD_WITH_PLANT_KEY = f"""
SELECT *, {pass_rate()} AS pass_rate_pct,
       {pass_rate("sum(total_records) OVER own", "sum(failed_records) OVER own")} AS dimension_pct,
       {pass_rate("sum(total_records) OVER ()", "sum(failed_records) OVER ()")} AS overall_pct
FROM ({union([SCORECARD, _PLANT_KEY_CHECK])})
WINDOW own AS (PARTITION BY dimension)"""

_ALL_CELLS = union(f"""SELECT '{table}' AS tab, row_number() OVER () AS row_id,
               map {{{", ".join(f"'{c}': {c}" for t, c in TEXT_COLUMNS if t == table)}}} AS cells
        FROM {table}""" for table in dict(TEXT_COLUMNS))

RULE_RESULTS = f"""
WITH known AS (
    SELECT tab, list(col) AS cols FROM (VALUES {str(TEXT_COLUMNS)[1:-1]}) v(tab, col) GROUP BY tab),
rules AS (
    SELECT r.*, own.tab, parent.tab AS parent_tab, [lower(c) FOR c IN column_names] AS wanted,
           coalesce(len(wanted) > 0 AND list_count(wanted) = len(wanted)
               AND list_has_all(own.cols, wanted) AND CASE kind
                   WHEN 'not_blank' THEN len(wanted) = 1
                   WHEN 'in_domain' THEN len(wanted) = 1 AND allowed_values IS NOT NULL
                   WHEN 'trimmed_length' THEN len(wanted) = 1 AND char_count IS NOT NULL
                   WHEN 'unique' THEN true
                   WHEN 'exists_in' THEN list_has_all(parent.cols, wanted) END, false) AS is_valid
    FROM dq_rules r
    LEFT JOIN known own ON own.tab = lower(table_name)
    LEFT JOIN known parent ON parent.tab = lower(parent_table)),
all_cells AS ({_ALL_CELLS}),
parents AS (
    SELECT DISTINCT rule_id, [cells[c] FOR c IN wanted] AS vals, true AS found
    FROM rules JOIN all_cells ON all_cells.tab = parent_tab WHERE is_valid),
judged AS (
    SELECT rule_id, CASE kind
        WHEN 'not_blank' THEN {is_blank("vals[1]")}
        WHEN 'in_domain' THEN NOT list_contains(allowed_values, vals[1])
        WHEN 'trimmed_length' THEN length(trim(vals[1], ' ')) != char_count
        WHEN 'unique' THEN {_is_duplicate("rule_id, vals")}
        ELSE list_count(vals) < len(vals) OR found IS NULL END AS fails
    FROM (SELECT *, [cells[c] FOR c IN wanted] AS vals
          FROM rules JOIN all_cells USING (tab) WHERE is_valid)
    LEFT JOIN parents USING (rule_id, vals))
SELECT rule_id, dimension, check_name, table_name,
       if(is_valid, coalesce(n, 0), NULL) AS total_records,
       if(is_valid, coalesce(failed, 0), NULL) AS failed_records, is_valid
FROM rules
LEFT JOIN (SELECT rule_id, count(*) AS n, count(*) FILTER (fails) AS failed FROM judged GROUP BY 1)
    USING (rule_id)"""

_ORDER_CHECKS = union(
    _check_sql(dimension, f"{table}{name_suffix}", table, table, fail_condition)
    for dimension, table, name_suffix, fail_condition in (
        ("Completeness", "customer", ".c_name not null", is_blank("c_name")),
        *(
            (
                "Validity",
                table,
                f".{c} positive",
                f"({c} > 0 AND NOT isnan({c})) IS NOT TRUE",
            )
            for table, c in (("customer", "c_acctbal"), ("lineitem", "l_discount"))
        ),
        (
            "Validity",
            "orders",
            ".o_orderstatus in (F,O,P)",
            "o_orderstatus NOT IN ('F', 'O', 'P')",
        ),
        (
            "Uniqueness",
            "lineitem",
            " (l_orderkey,l_linenumber) unique",
            _is_duplicate("l_orderkey, l_linenumber"),
        ),
        *(
            (
                "Referential Integrity",
                table,
                f".{c} exists in {parent}",
                _is_missing_from(c, parent, key),
            )
            for table, c, parent, key in (
                ("lineitem", "l_orderkey", "orders", "o_orderkey"),
                ("orders", "o_custkey", "customer", "c_custkey"),
            )
        ),
    )
)

ORDER_TABLE_CHECKS = f"SELECT *, {pass_rate()} AS pass_rate_pct FROM ({_ORDER_CHECKS})"

COLUMN_PROFILE = union(f"""
    WITH commonest AS (
        SELECT {c} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL
        GROUP BY v ORDER BY n DESC, v LIMIT 1)
    SELECT '{table.upper()}' AS table_name, '{c.upper()}' AS column_name, count(*) AS row_count,
           count(*) - count({c}) AS null_count,
           count(*) FILTER (trim({c}, ' ') = '') AS blank_count,
           count(DISTINCT {c}) AS distinct_count, min({c}) AS min_value, max({c}) AS max_value,
           (SELECT v FROM commonest) AS top_value,
           coalesce((SELECT n FROM commonest), 0) AS top_count
    FROM {table}""" for table, c in TEXT_COLUMNS)

VALUE_PATTERNS = union(
    f"""
    SELECT '{table.upper()}' AS table_name, '{c.upper()}' AS column_name,
           {c}.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
              .regexp_replace('[a-z]', 'a', 'g') AS pattern,
           count(*) AS row_count, count(*) / (SELECT count(*) FROM {table}) AS share,
           min({c}) AS example
    FROM {table} GROUP BY pattern"""
    for table, c in TEXT_COLUMNS
    if table.endswith(("mara", "kna1"))
    and c in ("matnr", "ersda", "ntgew", "kunnr", "land1")
)

FAILED_RECORDS = union(
    f"""
    SELECT '{dimension}' AS dimension, '{name}' AS check_name, {padded_key_list(table)},
           {"NULL" if column == "ntgew" else column}::VARCHAR AS text_value,
           {column if column == "ntgew" else "NULL"}::DOUBLE AS weight_value
    FROM {table} WHERE {fail_condition}"""
    for dimension, name, table, column, fail_condition in ROW_CHECKS
)

DEFECT_ORIGIN = union(
    f"""
    SELECT '{name}' AS check_name,
           count(*) FILTER (s AND t) AS inherited, count(*) FILTER (t AND NOT s) AS introduced,
           count(*) FILTER (s AND NOT t) AS mended, count(*) FILTER (NOT s AND NOT t) AS clean
    FROM (SELECT matnr, bool_or({fail_condition}) AS s FROM {TYPED_SOURCE} GROUP BY matnr)
    JOIN (SELECT matnr, bool_or({fail_condition}) AS t FROM mara GROUP BY matnr) USING (matnr)"""
    for name, fail_condition in MATERIAL_CHECKS.items()
)

ORPHAN_CAUSES = f"""
SELECT *, CASE WHEN matnr IS NULL OR {normalize_key("matnr")} = '' THEN 'no_key'
               WHEN {normalize_key("matnr")} IN (SELECT {normalize_key("matnr")} FROM mara) THEN 'key_format'
               WHEN matnr IN (SELECT matnr FROM src_mara) THEN 'parent_not_migrated'
               ELSE 'unknown' END AS cause
FROM (SELECT table_name, matnr, count(*) AS orphan_rows
      FROM (SELECT 'MAKT' AS table_name, matnr FROM makt UNION ALL SELECT 'MARC', matnr FROM marc)
      ANTI JOIN mara USING (matnr)
      GROUP BY ALL)"""

MATERIALS_WITHOUT_CHILDREN = f"""
SELECT *, CASE WHEN description_count + plant_count = 0 THEN 'both'
               WHEN description_count = 0 THEN 'no_description' ELSE 'no_plant' END AS gap
FROM (SELECT matnr,
             (SELECT count(DISTINCT spras) FROM makt
              WHERE makt.matnr = m.matnr AND NOT {is_blank("maktx")}) AS description_count,
             (SELECT count(DISTINCT werks) FROM marc WHERE marc.matnr = m.matnr) AS plant_count
      FROM (SELECT DISTINCT matnr FROM mara WHERE matnr IS NOT NULL) m)
WHERE description_count = 0 OR plant_count = 0"""

PLANT_HOTSPOTS = f"""
SELECT werks,
       row_number() OVER (PARTITION BY werks ORDER BY affected_rows DESC, matkl)::INT AS place,
       matkl, affected_rows, plant_rows
FROM (SELECT werks, matkl, count(*) AS plant_rows,
             count(*) FILTER (defective OR beskz NOT IN ('E', 'F', 'X')) AS affected_rows
      FROM marc
      JOIN (SELECT matnr, min(matkl) AS matkl, bool_or({FAILED_CHECK_COUNT} > 0) AS defective
            FROM mara GROUP BY matnr) USING (matnr)
      WHERE werks IS NOT NULL AND matkl IS NOT NULL
      GROUP BY werks, matkl)
WHERE affected_rows > 0
QUALIFY place <= 3"""

WEIGHT_OUTLIERS = """
WITH considered AS (FROM mara WHERE ntgew > 0 AND isfinite(ntgew))
SELECT matnr, matkl, ntgew, group_median, group_rows,
       if(ntgew > group_median, 'high', 'low') AS direction
FROM considered
JOIN (SELECT matkl, count(*) AS group_rows,
             list(ntgew ORDER BY ntgew)[ceil(count(*) / 2)::BIGINT] AS group_median
      FROM considered GROUP BY matkl) USING (matkl)
WHERE group_rows >= 10 AND (ntgew > 100 * group_median OR 100 * ntgew < group_median)"""

RUN_COMPARISON = f"""
SELECT check_name, b.total_records AS total_before, b.failed_records AS failed_before,
       a.total_records AS total_after, a.failed_records AS failed_after,
       CASE sign(failed_after / nullif(total_after, 0) - failed_before / nullif(total_before, 0))
           WHEN -1 THEN 'better' WHEN 1 THEN 'worse' WHEN 0 THEN 'same' END AS trend
FROM ({_single_side_checks_sql("mara")}) b
JOIN ({_single_side_checks_sql(apply_changes_sql("mara"))}) a USING (check_name)
WHERE b.table_name = 'MARA'"""

DEFECT_EPISODES = f"""
WITH changes AS (
    SELECT *, op != 'D' AND {FAILED_CHECK_COUNT} > 0 AS bad,
           row_number() OVER (PARTITION BY matnr ORDER BY changed_at, change_id) AS n
    FROM (SELECT DISTINCT * FROM mara_changes WHERE {IS_VALID_CHANGE})),
episodes AS (
    SELECT matnr, min(n) AS first_n, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY matnr ORDER BY n) AS island
          FROM changes WHERE bad)
    GROUP BY matnr, island)
SELECT o.change_id AS opened_change_id, e.matnr, o.changed_at AS opened_at,
       c.changed_at AS closed_at, last_n - first_n + 1 AS bad_changes,
       CASE WHEN c.op IS NULL THEN 'open' WHEN c.op = 'D' THEN 'deleted' ELSE 'fixed' END AS ending
FROM episodes e
JOIN changes o ON o.matnr = e.matnr AND o.n = first_n
LEFT JOIN changes c ON c.matnr = e.matnr AND c.n = last_n + 1"""


def _cleansing_outcomes_sql(table: str, orphan_condition: str = "false") -> str:
    def fails_any_check(dimension: str) -> str:
        conditions = [
            fail_condition
            for d, _, t, _, fail_condition in ROW_CHECKS
            if (d, t) == (dimension, table)
        ]
        return " OR ".join(conditions) or "false"

    return f"""
    SELECT '{table.upper()}' AS table_name, {KEYS[table][0]} AS number,
           CASE WHEN NOT ({has_non_null_key(table)}) THEN 'no_key'
                WHEN {fails_any_check("Completeness")} THEN 'incomplete'
                WHEN {fails_any_check("Validity")} THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY {key_list(table)}) > 1 THEN 'duplicate'
                WHEN {orphan_condition} THEN 'orphan'
                ELSE 'clean' END AS outcome
    FROM {table}"""


_IS_ORPHAN = f"matnr NOT IN (SELECT number FROM ({_cleansing_outcomes_sql('mara')}) WHERE outcome = 'clean')"

CLEANSING_OUTCOMES = f"""
SELECT table_name, outcome, count(*) AS row_count
FROM ({union(_cleansing_outcomes_sql(t, _IS_ORPHAN if len(KEYS[t]) == 2 else "false") for t in KEYS)})
GROUP BY ALL"""

DEDUPLICATED_MATERIALS = f"""
SELECT {MATERIAL_SELECT_LIST}, {FAILED_CHECK_COUNT} AS failed_checks,
       count(*) OVER (PARTITION BY matnr) - 1 AS rows_dropped
FROM mara WHERE matnr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY matnr ORDER BY failed_checks, {MATERIAL_SELECT_LIST}) = 1"""


def _scored_lines_sql(table: str) -> str:
    fail_flags = [
        f"({fail_condition})::INT"
        for _, _, check_table, _, fail_condition in ROW_CHECKS
        if check_table == table
    ]
    field_exprs = {
        name: f"fields[{i}]"
        for i, name in enumerate(KEYS[table] + NON_KEY_COLUMNS[table], 1)
    }
    select_list = ", ".join(
        f"{number(expr) if c == 'ntgew' else expr} AS {c}"
        for c, expr in field_exprs.items()
    )
    return f"""
    SELECT file_name, line_no, {len(fail_flags)} AS checks, {" + ".join(fail_flags)} AS failed
    FROM (SELECT file_name, line_no, {select_list} FROM {PARSED_LINES}
          WHERE status = 'loaded' AND table_name = '{table.upper()}')"""


_CHECKS_PER_LINE = "CASE table_name WHEN 'MARA' THEN 4 WHEN 'KNA1' THEN 2 ELSE 1 END"

EXTRACT_FILE_SCORES = f"""
SELECT file_name, table_name, count(checks) AS loaded_lines,
       count(line_no) - count(checks) AS broken_lines,
       {total("checks")} + broken_lines * {_CHECKS_PER_LINE} AS total_records,
       {total("failed")} + broken_lines * {_CHECKS_PER_LINE} AS failed_records,
       {pass_rate()} AS pass_rate_pct, {quality_band("pass_rate_pct")} AS band
FROM (SELECT DISTINCT file_name, table_name FROM extract_lines)
LEFT JOIN {PARSED_LINES} USING (file_name, table_name)
LEFT JOIN ({union(map(_scored_lines_sql, KEYS))}) USING (file_name, line_no)
GROUP BY file_name, table_name"""

FEED_HEALTH = union(
    f"""
    SELECT '{side}' AS side, timezone('UTC', changed_at)::DATE AS change_day,
           count(DISTINCT change_id) AS changes, count(*) - changes AS repeated_deliveries,
           count(DISTINCT change_id) FILTER (NOT ({IS_VALID_CHANGE})) AS unusable_changes,
           count(DISTINCT change_id) FILTER (delay > 24 * 3600) AS late_changes,
           count(DISTINCT change_id) FILTER (delay < 0) AS early_changes,
           max(delay) AS longest_delay_seconds
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM {feed})
    GROUP BY change_day"""
    for side, feed in (("source", "src_mara_changes"), ("target", "mara_changes"))
)

COUNTRY_CONFLICTS = f"""
WITH customers AS (SELECT *, {normalize_text("ort01")} AS city, {normalize_text("land1")} AS country FROM kna1),
cities AS (
    SELECT city, country AS usual, sum(count(*)) OVER (PARTITION BY city)::BIGINT AS city_rows,
           count(*) / city_rows AS usual_share
    FROM customers WHERE country IS NOT NULL GROUP BY city, country)
SELECT kunnr, ort01, land1, upper(usual) AS usual_land1, city_rows, usual_share
FROM customers JOIN cities USING (city)
WHERE city_rows >= 5 AND usual_share >= 0.8e0 AND country IS DISTINCT FROM usual"""
