"""Duplicate key detection and filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lit, when, xxhash64

from tallybridge.operators.frames import all_not_null
from tallybridge.operators.skew import KeySample, salt


def mark_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_repeated``, true if the row's key has no nulls and occurs more than once.

    This takes one shuffle. Hot keys are always duplicates and keys containing a null never are, so
    their rows need not be co-located and are salted across partitions instead.
    """
    keys_not_null = all_not_null(keys)
    is_hot = KeySample(keys, df).hot.left
    if is_hot is None:
        is_hot = lit(False)
    partition_key = when(keys_not_null & ~is_hot, xxhash64(*keys)).otherwise(salt(df))
    has_duplicates = count("*").over(Window.partitionBy("_place", *keys)) > 1
    return (
        df.withColumn("_place", partition_key)
        .withColumn("is_repeated", keys_not_null & (has_duplicates | is_hot))
        .drop("_place")
    )


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key has no nulls and occurs exactly once."""
    marked = mark_duplicate_keys(df.filter(all_not_null(keys)), keys)
    return marked.filter("NOT is_repeated").drop("is_repeated")
