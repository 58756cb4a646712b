"""Helpers for running NumPy and Arrow code in Spark's Python workers.

This code constantly allocates and frees arrays of a few megabytes. By default each allocation is
requested from the operating system and then released, so every page faults again. On virtual
machines that can cost more than the computation, so these helpers make workers reuse freed memory.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

# Maximum number of free bytes a worker retains at the top of its heap.
SPARE_BYTES = 256 * 2**20

# Parameters of the C library's mallopt.
_TRIM_THRESHOLD, _MMAP_MAX = -1, -4

Batches = Iterator[pa.RecordBatch]


def configure_memory_reuse() -> None:
    """Make NumPy and Arrow share one heap that retains freed blocks, on supported platforms."""
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(_MMAP_MAX, 0)
        mallopt(_TRIM_THRESHOLD, SPARE_BYTES)
        pa.set_memory_pool(pa.system_memory_pool())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, calling ``configure_memory_reuse`` on the worker first."""

    def wrapper(batches):
        configure_memory_reuse()
        return func(batches)

    return df.mapInArrow(wrapper, schema)


def map_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Run ``applyInArrow``, calling ``configure_memory_reuse`` on the worker first."""

    def wrapper(group):
        configure_memory_reuse()
        return func(group)

    return grouped.applyInArrow(wrapper, schema)
