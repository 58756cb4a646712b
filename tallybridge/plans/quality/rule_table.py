"""User-defined checks configured in a rules table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from tallybridge.model import DQ_RULES, MASTER_TABLES, Table
from tallybridge.operators.checks import LABEL_SCHEMA, SCORECARD_COLUMNS, count_failures
from tallybridge.operators.frames import literal_frame, union_all
from tallybridge.operators.rules import (
    ExistsIn,
    InDomain,
    NotBlank,
    RowRule,
    Rule,
    TrimmedLength,
    Unique,
)
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

_COUNTS_SCHEMA = "rule int, total_records long, failed_records long"


def run_rule_table(
    spark: SparkSession, data_dir: str, rules_per_batch: int = 200
) -> DataFrame:
    """Run the checks defined in the rules table and flag invalid rules.

    Supported kinds are ``not_blank``, ``in_domain`` and ``trimmed_length`` on a single text column,
    and ``unique`` and ``exists_in`` on one or more. Table and column names are case-insensitive.
    An invalid rule, including one whose table is missing, has ``is_valid`` set to false and null
    counts. The remaining rules still run.

    Each rule adds to the query plan, so rules run in batches of ``rules_per_batch`` to limit plan
    size. Each batch rescans its tables.
    """
    inputs = Inputs(spark, data_dir)
    tables = {table: inputs[table] for table in MASTER_TABLES if table in inputs}
    batches = batched(inputs[DQ_RULES].toLocalIterator(), rules_per_batch)
    first_batch_df = _run_rule_batch(spark, next(batches, ()), tables)
    return union_all(
        [
            first_batch_df,
            *(materialize(_run_rule_batch(spark, batch, tables)) for batch in batches),
        ]
    )


def _run_rule_batch(
    spark: SparkSession, rule_rows: Sequence[Row], tables: Mapping[Table, DataFrame]
) -> DataFrame:
    parsed_rules = [parse_rule(row, list(tables)) for row in rule_rows]
    index_by_rule = {
        rule: i for i, rule in enumerate(dict.fromkeys(filter(None, parsed_rules)))
    }
    labels_df = literal_frame(
        spark,
        [
            (
                index_by_rule.get(rule),
                row.rule_id,
                row.dimension,
                row.check_name,
                row.table_name,
            )
            for row, rule in zip(rule_rows, parsed_rules)
        ],
        f"rule int, rule_id long, {LABEL_SCHEMA}",
    )
    counts = _count_rule_results(
        list(index_by_rule), {table.name: df for table, df in tables.items()}
    )
    counts = union_all([literal_frame(spark, [], _COUNTS_SCHEMA), *counts])
    return labels_df.join(counts, "rule", "left").select(
        "rule_id", *SCORECARD_COLUMNS, isnotnull("rule").alias("is_valid")
    )


def _count_rule_results(
    rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return counts by ``rule`` index. A table's row-level rules need one scan and no shuffle."""
    row_aggs_by_table = defaultdict(list)
    key_rules = {}
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            agg_exprs = lit(index), count("*"), count_if(rule.fails())
            row_aggs_by_table[rule.table].append(struct(*agg_exprs))
        else:
            key_rules[index] = rule
    count_dfs = [
        tables[table_name]
        .agg(array(agg_exprs).cast(f"array<struct<{_COUNTS_SCHEMA}>>").alias("counts"))
        .select(inline("counts"))
        for table_name, agg_exprs in row_aggs_by_table.items()
    ]
    if key_rules:
        key_counts_df = count_failures(list(key_rules.values()), tables)
        count_dfs.append(
            key_counts_df.withColumn("rule", lit(list(key_rules))[col("rule")])
        )
    return count_dfs


def parse_rule(row: Row, tables: Sequence[Table] = MASTER_TABLES) -> Rule | None:
    """Parse a rules table row into a rule, or return None if it cannot run on ``tables``."""
    columns = tuple((name or "").lower() for name in row.column_names or ())
    table = _find_table_with_columns(row.table_name, columns, tables)
    if table is None or not columns:
        return None
    match row.kind, columns:
        case "not_blank", (column,):
            return NotBlank(table.name, column)
        case "in_domain", (column,) if row.allowed_values is not None:
            allowed_values = tuple(
                value for value in row.allowed_values if value is not None
            )
            return InDomain(table.name, column, allowed_values)
        case "trimmed_length", (column,) if row.char_count is not None:
            return TrimmedLength(table.name, column, row.char_count)
        case "unique", _:
            return Unique(table.name, columns)
        case "exists_in", _ if parent := _find_table_with_columns(
            row.parent_table, columns, tables
        ):
            return ExistsIn(table.name, columns, parent.name)
    return None


def serialize_rule(rule: Rule) -> tuple:
    """Serialize a rule to rules table values from ``table_name`` on. Inverse of ``parse_rule``."""
    allowed_values = length = parent = None
    match rule:
        case NotBlank():
            kind, columns = "not_blank", [rule.column]
        case InDomain():
            kind, columns, allowed_values = (
                "in_domain",
                [rule.column],
                list(rule.allowed),
            )
        case TrimmedLength():
            kind, columns, length = "trimmed_length", [rule.column], rule.length
        case Unique():
            kind, columns = "unique", rule.columns
        case ExistsIn(parent_columns=()):
            kind, columns, parent = "exists_in", rule.columns, rule.parent.upper()
        case _:
            raise ValueError(f"The rules table has no kind for {rule}.")
    return (
        rule.table.upper(),
        kind,
        [name.upper() for name in columns],
        allowed_values,
        length,
        parent,
    )


def _find_table_with_columns(
    table_name: str | None, columns: Sequence[str], tables: Sequence[Table]
) -> Table | None:
    for table in tables:
        if table.name == (table_name or "").lower() and set(columns) <= set(
            table.text_columns
        ):
            return table
    return None
