"""Sort-based exact deduplication on the full text, using only DataFrame functions.

Normalised texts are range-partitioned using sampled splitters. Spark's external sort makes
duplicates adjacent within each partition, and each text is compared in full with the previous one,
so hash collisions cannot affect the result.

A splitter consists of a text prefix, a hash to separate texts with the same prefix, and an id. It
can therefore fall inside a duplicate group, spreading a heavily skewed text over as many partitions
as needed. Runs that cross a partition boundary are then merged, again by comparing the full text.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    lag,
    lit,
    lpad,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    split,
    substring,
    when,
    xxhash64,
)

from tallybridge.llm import corpus
from tallybridge.session import shuffle_partitions

SAMPLES_PER_RANGE = 40
SPLITTER_BYTES = 16
# Number of leading hex digits in a splitter that depend only on the text: its prefix and hash.
_CONTENT_DIGITS = 2 * SPLITTER_BYTES + 16

KeepPolicy = Literal["smallest", "largest"]


def mark_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, and mark one row per group to keep.

    For each row, returns ``doc_id``, ``keep_id`` (the smallest or largest id in its group),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``row_hash``.

    Null text is treated as empty. Exactly one row per group is ``kept``, even if rows repeat; all
    count towards ``group_size``. A row with a null id is kept only if all ids in its group are null.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    id_order = asc_nulls_last if keep == "smallest" else desc_nulls_last
    splitters = _sample_splitters(docs, shuffle_partitions(docs.sparkSession))
    partitioned_df = _with_range(_normalised(docs), splitters).repartitionById(
        len(splitters) + 1, "range"
    )

    content_window = Window.partitionBy("range").orderBy("content", id_order("doc_id"))
    flagged_df = partitioned_df.select(
        "*",
        row_number().over(content_window).alias("place"),
        (~lag("content").over(content_window).eqNullSafe(col("content"))).alias(
            "leads"
        ),
    ).select(
        *("range", "place", "leads", "doc_id", "row_hash"),
        when(col("leads"), sha2("content", 256)).alias("text_sha256"),
        when(col("leads") & col("at_splitter"), col("content")).alias("cut_content"),
    )
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    runs = corpus.materialize_with_cleanup(
        flagged_df.withColumn(
            "run", count_if("leads").over(cumulative_window)
        ).withColumns(
            {
                "run_id": F.max(when(col("leads"), col("doc_id"))).over(run_window),
                "run_size": count("*").over(run_window),
                "text_sha256": F.max("text_sha256").over(run_window),
            }
        )
    )

    # Only runs at each partition's two boundaries are included, which bounds the broadcast size.
    boundary_window = Window.partitionBy("cut_content").orderBy(
        id_order("run_id"), "range"
    )
    group_window = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = runs.filter("cut_content IS NOT NULL").select(
        "range",
        "run",
        first("run_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (row_number().over(boundary_window) == 1).alias("is_first_part"),
    )
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").selectExpr(
        "doc_id",
        "nvl(group_id, run_id) AS keep_id",
        "nvl(group_size, run_size) AS group_size",
        "leads AND nvl(is_first_part, true) AS kept",
        "text_sha256",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, preserving all columns."""
    keep_flags = (
        mark_exact_duplicates(docs, keep)
        .groupBy("doc_id", "row_hash")
        .agg(F.max("kept").alias("kept"))
    )
    return corpus.exclude_rows(docs, keep_flags.filter("NOT kept"), once=True)


def _normalised(docs: DataFrame) -> DataFrame:
    """Return each row's normalised ``content`` and the ``sort_key`` used for range partitioning."""
    content = corpus.lower_ascii(corpus.text_or_empty()).cast("binary")
    sort_key = concat(
        rpad(F.hex(substring("content", 1, SPLITTER_BYTES)), 2 * SPLITTER_BYTES, "0"),
        lpad(F.hex(xxhash64("content")), 16, "0"),
        lpad(F.hex(corpus.key_id()), 16, "0"),
        # Salt rows that also share an id. The partition id is stable across task retries.
        lpad(F.hex(spark_partition_id()), 8, "0"),
    )
    df = docs.select(corpus.doc_id(), corpus.row_hash(), content.alias("content"))
    return df.withColumn("sort_key", sort_key)


def _sample_splitters(docs: DataFrame, num_ranges: int) -> list[str]:
    """Sample boundary keys for roughly equal ranges. They affect load balance, not the result."""
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(docs.count(), 1))
    sample_df = _normalised(docs.select("doc_id", "text").sample(fraction, seed=1))
    keys = sorted(row.sort_key for row in sample_df.select("sort_key").collect())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _with_range(df: DataFrame, splitters: list[str]) -> DataFrame:
    """Assign each row's ``range`` by binary search, and flag texts that may span a boundary."""
    # Use a single literal, which Spark splits once at planning time. The outer bounds cover all keys.
    bounds = split(lit(",".join(["", *splitters, "~"])), ",")
    steps = [2**power for power in reversed(range(len(splitters).bit_length() + 1))]
    range_id = aggregate(
        lit(steps),
        lit(0),
        lambda index, step: index
        + when(get(bounds, index + step) <= df.sort_key, step).otherwise(0),
    )
    content_key = substring("sort_key", 1, _CONTENT_DIGITS)
    lower = get(bounds, col("range"))
    upper = get(bounds, col("range") + 1)
    return (
        df.withColumn("range", range_id)
        .withColumn(
            "at_splitter", lower.startswith(content_key) | upper.startswith(content_key)
        )
        .drop("sort_key")
    )
