"""Row hashes and aggregate checksums. As in comparisons, -0 is treated as equal to 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, md5


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, including null flags because Spark's hash skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})")


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates.

    The checksum sums the row hashes, so the collision probability is negligible.
    """
    hash_sum = F.sum(row_hash(columns).cast("decimal(20,0)"))
    return md5(concat_ws(":", count("*"), hash_sum))
