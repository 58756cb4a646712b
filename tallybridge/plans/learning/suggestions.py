"""Suggest data quality checks by profiling the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, trim, when

from tallybridge.functions.rates import pass_rate
from tallybridge.model import DQ_RULES, MASTER_TABLES, SOURCE_OF, SOURCES, Table
from tallybridge.operators.checks import count_failures
from tallybridge.operators.frames import literal_frame, sum_columns, union_all
from tallybridge.operators.rules import (
    ExistsIn,
    InDomain,
    NotBlank,
    Rule,
    TrimmedLength,
    Unique,
)
from tallybridge.plans.quality.profile import TEXT_COLUMNS, value_counts
from tallybridge.plans.quality.rule_table import serialize_rule
from tallybridge.plans.quality.standard import (
    COMPLETENESS,
    CONSISTENCY,
    INTEGRITY,
    UNIQUENESS,
    VALIDITY,
)
from tallybridge.session import map_concurrently
from tallybridge.sources.inputs import Inputs

Key = tuple[Table, tuple[str, ...]]
ColumnProfiles = Mapping[tuple[Table, str], Row]


@dataclass(frozen=True)
class _CandidateRule:
    """A candidate rule, with its ``failed`` row count if that is already known from the profile."""

    dimension: str
    claim: str
    rule: Rule
    failed: int | None = None

    def as_row(self) -> tuple:
        """Return the candidate as a row of the rules table, without the rule ID."""
        table_name, kind, columns, *parameters = serialize_rule(self.rule)
        column_suffix = (
            f".{columns[0]}" if len(columns) == 1 else f" ({','.join(columns)})"
        )
        check_name = f"{table_name}{column_suffix} {self.claim}"
        return (self.dimension, check_name, table_name, kind, columns, *parameters)


def suggest_checks(
    spark: SparkSession,
    data_dir: str,
    min_pass_pct: float = 95.0,
    min_code_share: float = 0.005,
    min_code_rows: int = 3,
    key_estimate_margin: float = 0.08,
) -> DataFrame:
    """Suggest not-blank, code list, length, uniqueness and foreign key checks with high pass rates.

    Every candidate is evaluated exactly, on the full table. Those with a pass rate of at least
    ``min_pass_pct`` are returned with their counts in the rules table format, so they can be
    appended to it directly.

    A value is a valid code if it occurs in at least ``min_code_share`` of the rows and at least
    ``min_code_rows`` rows; rarer values are treated as errors. Column pairs are evaluated as
    composite keys unless their estimated distinct ratio is more than ``key_estimate_margin`` below
    the required pass rate. The default margin is five standard errors; 1 disables this pruning.
    """
    if min_code_share <= 0:
        raise ValueError(
            "min_code_share must be positive, since it bounds the code lists."
        )
    inputs = Inputs(spark, data_dir)
    tables = {table.name: inputs[table] for table in MASTER_TABLES}
    row_counts = dict(
        zip(tables, map_concurrently(spark, lambda df: df.count(), tables.values()))
    )
    code_thresholds = {
        name: max(min_code_rows, count * min_code_share)
        for name, count in row_counts.items()
    }
    profiles = _profile_columns(inputs, code_thresholds)

    min_ratio = min_pass_pct / 100
    single_keys = [
        (t, (c,))
        for (t, c), p in profiles.items()
        if p.different >= min_ratio * p.total
    ]
    composite_keys = _find_composite_keys(
        inputs, profiles, min_ratio, key_estimate_margin
    )
    candidates = [
        *(
            candidate
            for column, profile in profiles.items()
            for candidate in _column_rules(*column, profile)
        ),
        *(
            _CandidateRule(UNIQUENESS, "unique", Unique(t.name, key))
            for t, key in composite_keys
        ),
        *_reference_rules(single_keys + composite_keys),
    ]

    pending_rules = [
        candidate.rule for candidate in candidates if candidate.failed is None
    ]
    index_by_rule = {rule: index for index, rule in enumerate(pending_rules)}
    candidates_df = literal_frame(
        spark,
        [
            (
                rule_id,
                *c.as_row(),
                row_counts[c.rule.table],
                c.failed,
                index_by_rule.get(c.rule),
            )
            for rule_id, c in enumerate(candidates, 1)
        ],
        f"{DQ_RULES.schema.toDDL()}, total_records long, known_failed long, rule int",
    )
    failed_count_sql = "nvl(known_failed, failed_records) AS failed_records"
    return (
        candidates_df.join(
            count_failures(pending_rules, tables).drop("total_records"), "rule", "left"
        )
        .selectExpr(*DQ_RULES.columns, "total_records", failed_count_sql)
        .withColumn("pass_rate_pct", pass_rate())
        .filter(col("pass_rate_pct") >= min_pass_pct)
    )


def _profile_columns(
    inputs: Inputs, code_thresholds: Mapping[str, float]
) -> ColumnProfiles:
    """Collect counts, the most common length and frequent codes for each text column with rows."""
    min_counts = [float(code_thresholds[table.name]) for table, _ in TEXT_COLUMNS]
    is_frequent = col("value_rows") >= lit(min_counts)[col("column_no")]
    code = when(is_frequent & (trim("value") != ""), col("value"))
    length_stats = (
        value_counts(inputs)
        .groupBy("column_no", expr("length(trim(value)) AS length"), code.alias("code"))
        .agg(*sum_columns("value_rows"), expr("count(*) AS different"))
        .withColumn("coded", expr("IF(code IS NULL, 0, value_rows)"))
        .groupBy("column_no", "length")
        .agg(
            *sum_columns("value_rows", "different", "coded"),
            collect_list("code").alias("codes"),
        )
    )
    metric_exprs = (
        "sum(value_rows) AS total",
        "sum(different) AS different",
        "sum(coded) AS coded",
        "sum(IF(length IS NULL, value_rows, 0)) AS nulls",
        "sum(IF(length > 0, value_rows, 0)) AS filled",
        "max(struct(value_rows, length)) FILTER (WHERE length > 0) AS usual",
        "array_sort(flatten(collect_list(codes) FILTER (WHERE coded > 0))) AS codes",
    )
    column_stats = length_stats.groupBy("column_no").agg(*map(expr, metric_exprs))
    rows = sorted(column_stats.collect(), key=lambda row: row.column_no)
    return {TEXT_COLUMNS[row.column_no]: row for row in rows}


def _column_rules(table: Table, column: str, profile: Row) -> Iterator[_CandidateRule]:
    non_null_count = profile.total - profile.nulls
    not_blank = NotBlank(table.name, column)
    unique = Unique(table.name, (column,))
    yield _CandidateRule(
        COMPLETENESS, "is filled", not_blank, profile.total - profile.filled
    )
    yield _CandidateRule(
        UNIQUENESS, "unique", unique, profile.total - profile.different
    )
    if profile.usual:
        rule = TrimmedLength(table.name, column, profile.usual.length)
        failed_count = non_null_count - profile.usual.value_rows
        yield _CandidateRule(VALIDITY, f"has length {rule.length}", rule, failed_count)
    if profile.codes:
        rule = InDomain(table.name, column, tuple(profile.codes))
        yield _CandidateRule(
            VALIDITY, "is a known code", rule, non_null_count - profile.coded
        )


def _find_composite_keys(
    inputs: Inputs, profiles: ColumnProfiles, min_ratio: float, margin: float
) -> list[Key]:
    """Find column pairs that are approximately unique together, although neither is on its own."""

    def is_candidate_pair(a: Row, b: Row) -> bool:
        return (
            max(a.different, b.different)
            < min_ratio * a.total
            <= a.different * b.different
        )

    candidates = [
        (table, (a, b))
        for (table, a), (other_table, b) in combinations(profiles, 2)
        if table is other_table
        and is_candidate_pair(profiles[table, a], profiles[table, b])
    ]
    if not candidates:
        return []

    def estimate_distinct_ratios(table: Table) -> DataFrame:
        estimate_exprs = (
            f"struct({i}, hll_sketch_estimate(hll_sketch_agg(xxhash64({a}, {b}))) / count(*))"
            for i, (candidate_table, (a, b)) in enumerate(candidates)
            if candidate_table is table
        )
        estimates = inputs[table].selectExpr(
            f"array({', '.join(estimate_exprs)}) AS estimates"
        )
        return estimates.selectExpr("inline(estimates)")

    distinct_ratios = sorted(
        union_all(map(estimate_distinct_ratios, dict(candidates))).collect()
    )
    return [
        candidates[i] for i, ratio in distinct_ratios if ratio >= min_ratio - margin
    ]


def _reference_rules(keys: Sequence[Key]) -> Iterator[_CandidateRule]:
    """Yield foreign key rules for other tables that contain a candidate key's columns.

    Tables on the same side get an integrity rule; a source and its target get a consistency rule.
    """
    for parent, key in keys:
        for child in MASTER_TABLES:
            if child is parent or not set(key) <= set(child.text_columns):
                continue
            description = f"exists in {parent.label}"
            rule = ExistsIn(child.name, key, parent.name)
            if (child in SOURCES) == (parent in SOURCES):
                yield _CandidateRule(INTEGRITY, description, rule)
            elif SOURCE_OF.get(child) is parent or SOURCE_OF.get(parent) is child:
                yield _CandidateRule(CONSISTENCY, description, rule)
