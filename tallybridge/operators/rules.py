"""Data-quality rule types that apply to any table.

Every rule defines its two metrics, total and failed records, as arithmetic on per-key row counts,
summed over all keys. This lets ``checks.score`` evaluate any mix of rules in one pass. A new rule
type only needs to define its metrics the same way.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, trim

from tallybridge.functions.text import is_blank


class Count(NamedTuple):
    """A table's row count grouped by ``columns``; with ``failing``, only rows that fail that rule."""

    table: str
    columns: tuple[str, ...] = ()
    failing: RowRule | None = None


class Term(NamedTuple):
    """SQL templates for each key's contribution to a rule's ``total`` and ``failed`` counts.

    ``{0}``, ``{1}``, ... are placeholders for the key's ``counts``, and ``{keyed}`` is true if the
    key has no nulls.
    """

    counts: tuple[Count, ...]
    total: str
    failed: str


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for data-quality rules on ``table``."""

    table: str

    @abstractmethod
    def terms(self) -> list[Term]:
        """Return the terms that are summed over all keys to compute the rule's metrics."""

    def tables(self) -> set[str]:
        """Return the names of the tables that the rule reads."""
        return {count.table for term in self.terms() for count in term.counts}

    def moved_to(self, table_mapping: Mapping[str, str]) -> Self:
        """Return a copy of the rule with its table names replaced using an old-to-new mapping."""
        return replace(self, table=table_mapping[self.table])


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level rule that validates a single ``column``."""

    column: str

    @abstractmethod
    def _breaks(self, value: Column) -> Column:
        """Return whether the value violates the rule; a null result counts as passing."""

    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false for all others."""
        return self._breaks(col(self.column)).eqNullSafe(True)

    def terms(self) -> list[Term]:
        return [
            Term((Count(self.table), Count(self.table, failing=self)), "{0}", "{1}")
        ]


@dataclass(frozen=True)
class NotNull(RowRule):
    """Fails on nulls, in a column of any type."""

    def _breaks(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class NotBlank(RowRule):
    """Fails on nulls, empty strings and strings containing only spaces."""

    def _breaks(self, value: Column) -> Column:
        return is_blank(value)


@dataclass(frozen=True)
class Positive(RowRule):
    """Fails on nulls, NaN, zero and negative numbers."""

    def _breaks(self, value: Column) -> Column:
        return value.isNull() | isnan(value) | (value <= 0)


@dataclass(frozen=True)
class InDomain(RowRule):
    """Fails on values with no exact match in ``allowed``. Nulls pass; use NotBlank to catch them."""

    allowed: tuple[str, ...]

    def _breaks(self, value: Column) -> Column:
        return value.isNotNull() & ~value.isin(*self.allowed)


@dataclass(frozen=True)
class TrimmedLength(RowRule):
    """Fails on strings whose length after trimming spaces is not ``length``. Nulls pass."""

    length: int

    def _breaks(self, value: Column) -> Column:
        return F.length(trim(value)) != self.length


@dataclass(frozen=True)
class Unique(Rule):
    """Fails on every row after the first for each key, treating nulls as equal."""

    columns: tuple[str, ...]

    def terms(self) -> list[Term]:
        return [Term((Count(self.table, self.columns),), "{0}", "greatest({0} - 1, 0)")]


@dataclass(frozen=True)
class ExistsIn(Rule):
    """Referential integrity: fails on rows whose key contains a null or is missing from ``parent``.

    ``parent_columns`` defaults to ``columns``.
    """

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ()

    def terms(self) -> list[Term]:
        parent_count = Count(self.parent, self.parent_columns or self.columns)
        child_count = Count(self.table, self.columns)
        return [
            Term((parent_count, child_count), "{1}", "IF({keyed} AND {0} > 0, 0, {1})")
        ]

    def moved_to(self, table_mapping: Mapping[str, str]) -> Self:
        return replace(
            self, table=table_mapping[self.table], parent=table_mapping[self.parent]
        )


@dataclass(frozen=True)
class Matches(Rule):
    """Fails on row pairs from ``table`` and ``source`` that have equal keys but a different
    ``value``. A null value on either side passes.

    Pairs are counted without a join: mismatches are the pairs with two non-null values minus the
    pairs with equal values.
    """

    columns: tuple[str, ...]
    source: str
    value: str

    def terms(self) -> list[Term]:
        sides = (self.source, self.table)
        row_counts = tuple(Count(side, self.columns) for side in sides)
        null_counts = tuple(
            Count(side, self.columns, NotNull(side, self.value)) for side in sides
        )
        value_counts = tuple(Count(side, (*self.columns, self.value)) for side in sides)
        non_null_pairs = "IF({keyed}, ({0} - {2}) * ({1} - {3}), 0)"
        return [
            Term(row_counts + null_counts, "IF({keyed}, {0} * {1}, 0)", non_null_pairs),
            Term(value_counts, "0", "IF({keyed}, -{0} * {1}, 0)"),
        ]

    def moved_to(self, table_mapping: Mapping[str, str]) -> Self:
        return replace(
            self, table=table_mapping[self.table], source=table_mapping[self.source]
        )
