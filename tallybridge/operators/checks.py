"""Run any mix of data-quality checks in one pass, producing one uniform scorecard row per check.

Rules are arithmetic on row counts per key. Rules that count by the same key share a *counter
group*, and a single aggregation computes all groups: each table is scanned once, and each row
contributes to the groups that count that table. There is no join, so duplicate and hot keys cost no
more than other rows.

For example, "parents are unique" and "children have a parent" share one counter group:

    key   parent rows   child rows   duplicate parents   orphans
    A     2             5            1                   0
    B     0             3            0                   3
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallybridge.operators.frames import literal_frame, quoted, union_all
from tallybridge.operators.rules import Count, Rule, Term
from tallybridge.operators.tally import collapse_duplicates

LABEL_SCHEMA = "dimension string, check_name string, table_name string"
SCORECARD_SCHEMA = f"{LABEL_SCHEMA}, total_records bigint, failed_records bigint"
LABEL_COLUMNS = ["dimension", "check_name", "table_name"]
COUNT_COLUMNS = ["total_records", "failed_records"]
SCORECARD_COLUMNS = LABEL_COLUMNS + COUNT_COLUMNS

# Group size is capped because every shuffled key carries as many counters as the largest group.
COUNTERS_PER_GROUP = 8


@dataclass(frozen=True)
class Check:
    """A rule and the labels that identify it in the scorecard."""

    dimension: str
    name: str
    table_name: str
    rule: Rule

    @property
    def labels(self) -> tuple[str, str, str]:
        return self.dimension, self.name, self.table_name


def failed_count(checks: Sequence[Check]) -> Column:
    """Return the number of row-level checks that each row fails."""
    return reduce(add, (check.rule.fails().cast("int") for check in checks))


def labels_at(index: Column, checks: Sequence[Check]) -> list[Column]:
    """Return the three label columns of the check at ``index``."""
    labels = zip(LABEL_COLUMNS, zip(*(check.labels for check in checks)))
    return [lit(list(values))[index].alias(name) for name, values in labels]


def score(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one scorecard row per check, even for empty tables. Requires at least one check."""
    counts_df = count_failures([check.rule for check in checks], tables)
    return counts_df.select(*labels_at(col("rule"), checks), *COUNT_COLUMNS)


def count_failures(rules: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``total_records`` and ``failed_records`` for each ``rule``, identified by index."""
    if not rules:
        spark = next(iter(tables.values())).sparkSession
        return literal_frame(
            spark, [], "rule int, total_records long, failed_records long"
        )
    groups: list[_CounterGroup] = []
    result_exprs = []
    for index, rule in enumerate(rules):
        assignments = [
            (_assign_counter_group(term, groups, tables), term) for term in rule.terms()
        ]
        total_sql = " + ".join(
            group.sum_of(term.total, term) for group, term in assignments
        )
        failed_sql = " + ".join(
            group.sum_of(term.failed, term) for group, term in assignments
        )
        result_exprs.append(
            f"struct({index} AS rule, {total_sql} AS total, {failed_sql} AS failed)"
        )

    # Collapse keys with identical counts first, so the rule expressions run on few rows.
    collapsed_df = collapse_duplicates(
        _aggregate_counter_groups(groups, tables), "keys"
    )
    # A global aggregation returns one row even when the input is empty.
    summary_df = collapsed_df.selectExpr(f"array({', '.join(result_exprs)}) AS results")
    return summary_df.selectExpr(
        "inline(results) AS (rule, total_records, failed_records)"
    )


@dataclass
class _CounterGroup:
    """Counters that are aggregated together by the same grouping key.

    ``subject`` holds the key columns, or the table name for whole-table counts. ``slots`` maps the
    key's column names in the shared aggregation to their types.
    """

    number: int
    subject: tuple[str, ...]
    slots: dict[str, str]
    counts: list[Count] = field(default_factory=list)

    def sum_of(self, template: str, term: Term) -> str:
        """Build the SQL aggregate that sums one of a term's expressions over this group's keys."""
        counters = (f"counter_{self.counts.index(count)}" for count in term.counts)
        per_key_sql = template.format(
            *counters, keyed=f"filled_slots = {len(self.slots)}"
        )
        return f"nvl(sum(IF(tally = {self.number}, keys * ({per_key_sql}), 0L)), 0)"


def _assign_counter_group(
    term: Term, groups: list[_CounterGroup], tables: Mapping[str, DataFrame]
) -> _CounterGroup:
    """Add a term's counts to a group with the same key and spare capacity, or to a new group."""
    first_count = term.counts[0]
    subject = first_count.columns or (first_count.table,)
    slots = _slots(term, tables)
    for group in groups:
        has_capacity = len({*group.counts, *term.counts}) <= COUNTERS_PER_GROUP
        if has_capacity and (group.subject, list(group.slots)) == (
            subject,
            list(slots),
        ):
            break
    else:
        group = _CounterGroup(len(groups), subject, slots)
        groups.append(group)
    group.counts = list(dict.fromkeys([*group.counts, *term.counts]))
    return group


def _slots(term: Term, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return a term's key columns and types. Groups share columns of equal type and position."""
    keys = dict.fromkeys((count.table, count.columns) for count in term.counts)
    types, *other_types = {
        tuple(dict(tables[t].dtypes)[c] for c in columns) for t, columns in keys
    }
    if other_types:
        key_dfs = (tables[table].select(*columns) for table, columns in keys)
        types = [
            common_type
            for _, common_type in reduce(lambda a, b: a.union(b), key_dfs).dtypes
        ]
    return {
        quoted(f"key_{i}_{data_type}"): data_type for i, data_type in enumerate(types)
    }


def _aggregate_counter_groups(
    groups: Sequence[_CounterGroup], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the counters and number of non-null key columns per group (``tally``) and key."""
    slots = {
        name: data_type for group in groups for name, data_type in group.slots.items()
    }
    table_names = dict.fromkeys(
        count.table for group in groups for count in group.counts
    )
    indices = range(max(len(group.counts) for group in groups))
    non_null_count = " + ".join(["0", *(f"INT({name} IS NOT NULL)" for name in slots)])
    return (
        union_all(_entries(name, tables[name], groups, slots) for name in table_names)
        .groupBy("tally", *slots)
        .agg(
            *(
                expr(f"count_if(getbit(counters, {i}) = 1) AS counter_{i}")
                for i in indices
            )
        )
        .selectExpr(
            "tally",
            f"{non_null_count} AS filled_slots",
            *(f"counter_{i}" for i in indices),
        )
    )


def _entries(
    table_name: str,
    df: DataFrame,
    groups: Sequence[_CounterGroup],
    slots: Mapping[str, str],
) -> DataFrame:
    """For each row and group that counts it, emit the key and a mask of ``counters`` to increment."""
    failure_flags: dict[str, Column] = {}
    entries = []
    for group in groups:
        bits_by_key: dict[tuple[str, ...], list[str]] = defaultdict(list)
        for index, count in enumerate(group.counts):
            if count.table != table_name:
                continue
            condition = "true"
            if count.failing:
                condition = f"_fails_{len(failure_flags)}"
                failure_flags[condition] = count.failing.fails()
            bits_by_key[count.columns].append(f"IF({condition}, {1 << index}, 0)")
        for columns, bit_exprs in bits_by_key.items():
            values = dict(zip(group.slots, map(quoted, columns)))
            key = [
                f"CAST({values.get(slot, 'NULL')} AS {dtype})"
                for slot, dtype in slots.items()
            ]
            entries.append(", ".join([str(group.number), *key, " + ".join(bit_exprs)]))
    aliases = ", ".join(["tally", *slots, "counters"])
    stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS ({aliases})"
    return df.withColumns(failure_flags).selectExpr(stack_expr)
