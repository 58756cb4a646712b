"""Pass rates and the rating bands (ok, warn, bad) used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, when

from tallybridge.functions.numbers import to_wide_decimal

# Minimum pass rates, in percent, for the "ok" and "warn" bands.
OK_THRESHOLD = 99
WARN_THRESHOLD = 90


def pass_rate(
    total: Column | str = "total_records", failed: Column | str = "failed_records"
) -> Column:
    """Return the pass rate in percent, rounded half up to one decimal, or null if the total is 0.

    Rounding uses integer arithmetic so that floating-point error cannot affect ties.
    """
    total = to_wide_decimal(total)
    failed = to_wide_decimal(failed)
    rate_tenths = call_function("div", (total - failed) * 2000 + total, total * 2)
    return when(total > 0, rate_tenths / 10.0)


def band(rate_col: str) -> Column:
    """Classify a pass rate column as ``ok``, ``warn`` or ``bad``. A null rate is ``bad``."""
    rate = col(rate_col)
    return (
        when(rate >= OK_THRESHOLD, "ok")
        .when(rate >= WARN_THRESHOLD, "warn")
        .otherwise("bad")
    )


def status_from_count(count_col: str) -> Column:
    """Return ``ok`` if the number of findings in ``count_col`` is zero, otherwise ``bad``."""
    return when(col(count_col) == 0, "ok").otherwise("bad")
