"""Expressions that parse numbers from extract text without raising on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    rlike,
    when,
)

ASCII_WHITE_SPACE = r"[ \t-\r]"
_DECIMAL = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def leading_number(text: Column | str) -> Column:
    """Parse a string's numeric prefix as a double. Return 0 if there is none, null for null input.

    For example, ``4.7 kg`` gives 4.7, ``4,7`` gives 4 and ``unknown`` gives 0. A plain cast would
    raise or return null, and a null would exclude the row from every comparison.
    """
    prefix = regexp_extract(text, rf"\A{ASCII_WHITE_SPACE}*+({_DECIMAL})?+", 1)
    return when(isnotnull(text), coalesce(prefix.try_cast("double"), lit(0.0)))


def is_number(text: Column | str, padding: str = ASCII_WHITE_SPACE) -> Column:
    """Check that the whole string is a decimal number, ignoring surrounding ``padding`` (a regex)."""
    return rlike(text, lit(rf"\A{padding}*+{_DECIMAL}{padding}*+\z"))


def is_finite(number: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN. Return null for null input."""
    return F.abs(number) < float("inf")


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that multiplying counts does not overflow or lose precision."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19,0)")
