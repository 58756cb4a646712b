"""String expressions. "Space" always means U+0020; other whitespace gets no special treatment."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    encode,
    lit,
    lower,
    ltrim,
    nullif,
    reflect,
    replace,
    translate,
    trim,
)


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def folded(text: Column | str) -> Column:
    """Trim and lowercase a name for comparison. Return null if it is blank."""
    return lower(nullif(trim(text), lit("")))


def without_spaces(text: Column | str) -> Column:
    """Remove all spaces and non-breaking spaces."""
    return replace(replace(text, lit(" ")), lit("\N{NO-BREAK SPACE}"))


def plain_key(key: Column | str) -> Column:
    """Normalize key formatting that loads often alter: outer spaces, ASCII case, leading zeros."""
    trimmed_key = ltrim(trim(key), lit("0"))
    return translate(trimmed_key, ascii_lowercase, ascii_uppercase)


def value_pattern(text: Column | str) -> Column:
    """Return a format mask: ASCII digits map to 9, letters to A or a, and the rest is unchanged."""
    return translate(
        text, digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26
    )


def composed(text: Column | str) -> Column:
    """Normalize non-null text to Unicode NFC using the ICU library bundled with Spark."""
    return reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False))


def misread_as_latin1(text: Column | str) -> Column:
    """Return the mojibake produced by decoding the text's UTF-8 bytes as ISO-8859-1."""
    return decode(encode(text, "UTF-8"), "ISO-8859-1")
