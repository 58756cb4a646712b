"""Size-balanced sharding that clusters similar documents, using the leaves of a k-d tree as shards.

Each document is a point whose coordinates are its metadata. Each node is split along its widest
dimension at the byte-weighted median, until the leaves reach the target size. All nodes of a level
are split together. Exact medians are found by iterative histogram refinement, so rows are neither
sorted nor shuffled while the tree is built, and only the tree itself is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallybridge.llm import corpus
from tallybridge.operators.frames import literal_frame
from tallybridge.operators.joins import lookup_join
from tallybridge.session import coalesce_summary, shuffle_partitions
from tallybridge.sources.scratch import materialize

# Bytes that each row takes in a shard in addition to its text.
ROW_OVERHEAD = 16
# Duplicate texts are co-located if their total size is at most this fraction of a shard, or at most
# the size of the largest document.
GROUP_SHARE = 0.01
# A position along a dimension packs the coordinate (high bits) and a tiebreaker (low bits).
COORDINATE_BITS, TIE_BITS = 22, 40
# Total bins across all histograms in one pass, and the minimum per histogram.
HISTOGRAM_BINS, MIN_BINS = 2**16, 16


@dataclass
class _MedianSearch:
    """Search state for a node's weighted median, which lies between ``low`` and ``high``."""

    dimension: int
    low: int
    high: int
    total: int
    wanted: float
    below: int = 0

    def narrow(self, lows: np.ndarray, highs: np.ndarray, weights: np.ndarray) -> None:
        """Narrow the search interval to the bin containing the median.

        At a single point, split on the side closer to the target, keeping both halves non-empty.
        """
        ends = self.below + np.cumsum(weights)
        i = np.searchsorted(ends, self.wanted)
        self.low, self.high, self.below = (
            int(lows[i]),
            int(highs[i]),
            int(ends[i] - weights[i]),
        )
        if self.low == self.high:
            is_end_closer = ends[i] - self.wanted < self.wanted - self.below
            if self.below == 0 or (is_end_closer and ends[i] < self.total):
                self.below = int(ends[i])
            else:
                self.low = self.high = self.low - 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign documents to a fixed number of ``shards``, or to shards of about ``target_bytes``.

    Returns each row's ``doc_id``, ``size`` (UTF-8 bytes plus ``ROW_OVERHEAD``), ``text_crc32``,
    ``shard``, ``slot`` (consecutive from 0 in each shard) and ``row_hash``. Consecutive shards are
    adjacent in the tree. Shard sizes deviate from the mean by at most about one document or group.

    ``dimensions`` are the metadata columns to split on. Numeric values are min-max scaled; other
    values are treated as categorical and hashed. Null and non-finite values sort first, and ties
    are broken by a hash of the text. Null text is treated as empty. Identical texts share a shard
    unless that would skew it; duplicate rows always do. Shards are empty only if there are too few
    documents or some are larger than a shard. The result is independent of input partitioning.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("Give either shards or target_bytes, as a positive number.")
    df = _extract_row_metadata(docs, dimensions or [lit(0)])
    axes = range(max(len(dimensions), 1))
    stats = df.agg(
        coalesce(F.sum("size"), lit(0)).alias("total"),
        coalesce(F.max("size"), lit(0)).alias("largest"),
        array(*(F.min(df.point[axis]) for axis in axes)).alias("low"),
        array(*(F.max(df.point[axis]) for axis in axes)).alias("high"),
    ).first()
    shards = shards or max(1, math.ceil(stats.total / target_bytes))
    max_group_bytes = max(stats.largest, GROUP_SHARE * stats.total / shards)
    df = _with_positions(df, stats.low, stats.high, max_group_bytes)

    # Maps each node, identified by its first shard, to the number of shards in its subtree.
    nodes = {0: shards}
    while splits := _find_cuts(df, nodes, axes):
        split_rules = []
        for node, split in splits.items():
            n_left = min(
                max(round(nodes[node] * split.below / split.total), 1), nodes[node] - 1
            )
            nodes[node], nodes[node + n_left] = n_left, nodes[node] - n_left
            split_rules.append((node, split.dimension, split.high, n_left))
        schema = "shard int, axis int, last long, step int"
        split_rules = broadcast(literal_frame(docs.sparkSession, split_rules, schema))
        new_shard = expr("shard + IF(position[axis] > last, step, 0)")
        df = materialize(
            df.join(split_rules, "shard", "left")
            .withColumn("shard", new_shard)
            .select(df.columns)
        )
    return _with_slots(df, shards)


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write one new Parquet file per shard to ``path/shard=N``, with ``slot`` and the full ``doc``.

    ``assignment`` is the result of ``assign_shards`` for the same documents.
    """
    df = docs.select(corpus.key_id(), corpus.row_hash(), struct("*").alias("doc"))
    slots = assignment.select(corpus.key_id(), "row_hash", "shard", "slot")
    occurrence = F.row_number().over(
        Window.partitionBy(corpus.ROW_KEY).orderBy("row_hash")
    )
    df, slots = (side.withColumn("delivery", occurrence) for side in (df, slots))
    assigned = df.join(slots, [*corpus.ROW_KEY, "delivery"]).select(
        "shard", "slot", "doc"
    )
    sorted_df = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.mode("errorifexists").parquet(path, partitionBy="shard")


def _extract_row_metadata(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    """Materialize the per-row metadata needed for sharding, so that texts are read only once."""
    coordinates = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        value = col(dimension) if isinstance(dimension, str) else dimension
        numeric = value if isinstance(field.dataType, NumericType) else F.hash(value)
        numeric = numeric.cast("double")
        coordinates.append(
            when(value.isNotNull() & (F.abs(numeric) < math.inf), numeric)
        )
    text = corpus.text_or_empty()
    return materialize(
        docs.select(
            corpus.doc_id(),
            corpus.row_hash(),
            (octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
            array(*coordinates).alias("point"),
        )
    )


def _with_positions(
    df: DataFrame, lows: list, highs: list, max_group_bytes: float
) -> DataFrame:
    """Add each row's ``position`` along every axis and assign it to the root node.

    Duplicate texts totalling at most ``max_group_bytes`` share one position.
    """
    agg_exprs = ("count(*) AS n", "sum(size) AS bytes", "min(point) AS shared")
    groups = df.groupBy("text_hash").agg(*map(expr, agg_exprs))
    groups = materialize(
        groups.where(f"n > 1 AND bytes <= {max_group_bytes}").drop("n", "bytes")
    )
    point = coalesce("shared", "point")
    tiebreaker = when(col("shared").isNull(), col("row_hash")).otherwise(
        col("text_hash")
    )
    positions = []
    for axis, (low, high) in enumerate(zip(lows, highs)):
        scaled = lit(0) if low == high else (point[axis] - low) / (high - low)
        coordinate = coalesce(floor(scaled * (2**COORDINATE_BITS - 1)) + 1, lit(0))
        positions.append(coordinate * 2**TIE_BITS + pmod(tiebreaker, lit(2**TIE_BITS)))
    return materialize(
        lookup_join(df, groups, ["text_hash"]).select(
            *("doc_id", "row_hash", "size", "text_crc32"),
            array(*positions).alias("position"),
            lit(0).alias("shard"),
        )
    )


def _find_cuts(
    df: DataFrame, nodes: dict[int, int], axes: range
) -> dict[int, _MedianSearch]:
    """Find the weighted median of each node that has multiple shards and distinct points."""
    if max(nodes.values()) == 1:
        return {}
    bounding_boxes = df.groupBy("shard").agg(
        F.sum("size"),
        array(*(F.min(df.position[axis]) for axis in axes)),
        array(*(F.max(df.position[axis]) for axis in axes)),
    )
    splits = {}
    for node, total, lows, highs in coalesce_summary(bounding_boxes).collect():
        axis = max(
            axes, key=lambda axis: (highs[axis] >> TIE_BITS) - (lows[axis] >> TIE_BITS)
        )
        if nodes[node] > 1 and lows[axis] < highs[axis]:
            target_weight = total * (nodes[node] // 2) / nodes[node]
            splits[node] = _MedianSearch(
                axis, lows[axis], highs[axis], total, target_weight
            )

    while pending := {
        node: split for node, split in splits.items() if split.low < split.high
    }:
        for node, bins in _histograms(df, pending).groupby("shard"):
            splits[node].narrow(
                *(bins[name].to_numpy() for name in ("low", "high", "weight"))
            )
    return splits


def _histograms(df: DataFrame, splits: dict[int, _MedianSearch]):
    """Bin each node's search interval, returning sorted bins with min/max position and bytes."""
    num_bins = max(MIN_BINS, HISTOGRAM_BINS // len(splits))
    intervals = literal_frame(
        df.sparkSession,
        (
            (node, split.dimension, split.low, split.high)
            for node, split in splits.items()
        ),
        "shard int, axis int, first long, last long",
    )
    histograms = (
        df.join(broadcast(intervals), "shard")
        .withColumn("at", expr("position[axis]"))
        .where("at BETWEEN first AND last")
        .groupBy(
            "shard",
            expr(f"(at - first) div ((last - first) div {num_bins} + 1) AS bin"),
        )
        .agg(
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            F.sum("size").alias("weight"),
        )
    )
    return coalesce_summary(histograms).toArrow().sort_by("low").to_pandas()


def _with_slots(df: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in sections, so that no task has to hold a whole shard."""
    sections = 2 ** math.ceil(
        math.log2(max(2, 8 * shuffle_partitions(df.sparkSession) / shards))
    )
    # Sections are hash ranges, so slot order does not depend on the number of sections.
    df = df.withColumn("section", shiftright("row_hash", 65 - sections.bit_length()))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("section")) - col(
        "count"
    )
    offsets = coalesce_summary(df.groupBy("shard", "section").count()).withColumn(
        "start", offset
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "section").orderBy("row_hash", "doc_id")
    )
    return df.join(broadcast(offsets), ["shard", "section"]).select(
        *("doc_id", "size", "text_crc32", "shard"),
        (col("start") + row_number - 1).alias("slot"),
        "row_hash",
    )
