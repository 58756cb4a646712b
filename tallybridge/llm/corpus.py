"""Helpers for identifying and filtering rows in document DataFrames.

Ids may be null or non-unique, so the row key combines the id with ``row_hash``, a hash of the id
and text. Rows with the same key are duplicate deliveries of the same document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from tallybridge.sources.scratch import materialize

ROW_KEY = ["key_id", "row_hash"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return col("text").cast("string").alias("text")


def text_or_empty() -> Column:
    return coalesce(text(), lit("")).alias("text")


def key_id() -> Column:
    """Return the id as a non-null join key; ``row_hash`` distinguishes a null id from 0."""
    return coalesce(doc_id(), lit(0)).alias("key_id")


def row_hash() -> Column:
    return xxhash64(doc_id(), text()).alias("row_hash")


def lower_ascii(value: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = octet_length(value) == length(value)
    return when(is_ascii, lower(value)).otherwise(
        translate(value, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids match every fold."""
    return coalesce(crc32(doc_id().cast("string")) % num_folds == fold, lit(True))


def total_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 text size, plus one byte per row so that empty texts still count."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark delete its shuffle files as soon as the table is written.

    Otherwise they remain until garbage collection and add to the next step's disk usage.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def exclude_rows(
    docs: DataFrame, excluded_df: DataFrame, *, once: bool = False
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on id and ``row_hash``, preserving all columns.

    With ``once``, also deduplicate by row key, keeping one row per document.
    """
    keyed_df = docs.select(key_id(), row_hash(), struct("*").alias("row"))
    if once:
        row_number = F.row_number().over(
            Window.partitionBy(ROW_KEY).orderBy("row_hash")
        )
        keyed_df = keyed_df.withColumn("delivery", row_number).filter("delivery = 1")
    return keyed_df.join(
        excluded_df.select(key_id(), "row_hash"), ROW_KEY, "anti"
    ).select("row.*")
