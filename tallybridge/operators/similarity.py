"""An exact edit-distance join that uses blocking to avoid all-pairs comparison within a group.

If a string is split into k + 1 segments, k edits leave at least one segment intact, near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Strings are therefore compared
only within a block that shares such a segment. A common segment, such as a company's legal form,
creates an oversized (``crowded``) block; the segment is removed from its strings and they are split
again, until every block is cheap to compare. No candidate is missed.

An oversized block whose strings differ in at most k characters, such as numbered branch names, is
unsplittable (``spent``), because its strings may all match each other. ``nearest_pairs`` keeps two
representatives of it. ``near_pairs`` generates all its pairs without shuffling or storing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from tallybridge.operators.frames import union_all
from tallybridge.operators.joins import skew_join, lookup_join
from tallybridge.sources.scratch import materialize

# A block is split again if it would need more than this many comparisons per string.
COMPARISONS_PER_TEXT = 64


class _SegmentProbe(NamedTuple):
    """Locates a candidate's segment number ``piece`` in a string that is ``longer`` characters
    longer, assuming earlier edits moved the segment by ``shift`` positions."""

    piece: int
    longer: int = 0
    shift: int = 0


def near_pairs(
    left: DataFrame,
    right: DataFrame | None,
    scope: Sequence[str],
    text: str,
    max_edits: int,
) -> DataFrame:
    """Return row pairs with equal ``scope`` and ``text`` within ``max_edits`` code-point edits.

    Both sides must have the same columns, no nulls in ``scope`` or ``text``, and one row per scope
    and text; they are read more than once. The result has the two rows as the structs ``left`` and
    ``right``, and their ``distance``. If ``right`` is None, ``left`` is self-joined, excluding
    self-matches.

    Each pair is emitted once, directly from a join, so a downstream aggregate need not shuffle it.
    """
    is_self_join = right is None
    block_rows = _build_blocks(
        _union_sides(left, right, scope, text), max_edits, is_self_join
    )
    blocks_per_row = block_rows.groupBy("is_left", "row").agg(
        collect_set("block").alias("blocks")
    )
    block_rows = materialize(blocks_per_row).withColumn("block", explode("blocks"))
    left_rows = block_rows.filter("is_left").selectExpr(
        "block", "row AS left", "blocks AS left_blocks"
    )
    right_rows = block_rows.filter("NOT is_left").selectExpr(
        "block", "row AS right", "blocks"
    )
    candidates = skew_join(left_rows, right_rows, ["block"])
    candidates = candidates.filter(
        "block = array_min(array_intersect(left_blocks, blocks))"
    )
    if is_self_join:
        left_is_longer = f"length(left.{text}) > length(right.{text})"
        candidates = candidates.filter(
            f"{left_is_longer} OR left.{text} > right.{text}"
        )
    return _verify_candidates(candidates, scope, text, max_edits)


def nearest_pairs(
    left: DataFrame,
    right: DataFrame | None,
    scope: Sequence[str],
    text: str,
    max_edits: int,
    order: str,
) -> DataFrame:
    """Return a subset of ``near_pairs``, at a cost that stays linear even for oversized blocks.

    For each left row, the result includes the first and last of its nearest right rows, sorted by
    the column ``order``. In a self-join (``right`` is None), it yields the same connected
    components as the full set of pairs. The result may contain duplicates.
    """
    texts = _union_sides(left, right, scope, text)
    block_rows = _build_blocks(texts, max_edits, right is None, stand_ins_by=order)
    left_rows = block_rows.filter("is_left").selectExpr("block", "row AS left")
    right_rows = block_rows.filter("NOT is_left").selectExpr("block", "row AS right")
    candidates = skew_join(left_rows, right_rows, ["block"])
    if right is None:
        candidates = candidates.filter(f"left.{text} != right.{text}")
    return _verify_candidates(candidates, scope, text, max_edits)


def _union_sides(
    left: DataFrame, right: DataFrame | None, scope: Sequence[str], text: str
) -> DataFrame:
    return union_all(
        side.select(
            lit(is_left).alias("is_left"),
            struct(*left.columns).alias("row"),
            xxhash64(lit(0), *scope).alias("block"),
            col(text).alias("rest"),
        )
        for is_left, side in ((True, left), (False, left if right is None else right))
    )


def _verify_candidates(
    candidates: DataFrame, scope: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    distance = levenshtein(f"left.{text}", f"right.{text}", max_edits).alias("distance")
    conditions = [*(f"left.{name} = right.{name}" for name in scope), "distance >= 0"]
    return candidates.select("left", "right", distance).filter(" AND ".join(conditions))


def _build_blocks(
    texts: DataFrame,
    max_edits: int,
    is_self_join: bool,
    stand_ins_by: str | None = None,
) -> DataFrame:
    """Return the rows of all blocks with candidate pairs, fully splitting oversized blocks."""
    # In a self-join every string matches itself, so a block with only one pair can be skipped.
    trivial_pairs = 1 if is_self_join else 0
    stat_exprs = (
        "count_if(is_left) AS m",
        "count_if(NOT is_left) AS n",
        "min(width) AS width",
    )
    state_expr = f"""CASE WHEN DOUBLE(m) * n <= {COMPARISONS_PER_TEXT} * (m + n) THEN 'sparse'
                     WHEN width > 0 THEN 'crowded' ELSE 'spent' END AS state"""
    completed = []
    pending = [_split_blocks_by_segment(texts, max_edits, is_self_join)]
    while pending:
        block_rows, pending = union_all(pending), []
        blocks = materialize(
            block_rows.groupBy("block")
            .agg(*map(expr, stat_exprs))
            .filter(f"DOUBLE(m) * n > {trivial_pairs}")
            .selectExpr("block", state_expr)
        )
        block_rows = materialize(
            lookup_join(block_rows.drop("width"), blocks, ["block"], "inner")
        )
        sparse, oversized, unsplittable = (
            block_rows.filter(col("state") == state).select(texts.columns)
            for state in ("sparse", "crowded", "spent")
        )
        (states,) = blocks.agg(collect_set("state")).first()
        completed.append(sparse.drop("rest"))
        if "crowded" in states:
            pending.append(
                _split_blocks_by_segment(oversized.distinct(), max_edits, is_self_join)
            )
        if "spent" in states and stand_ins_by is None:
            completed.append(unsplittable.drop("rest"))
        elif "spent" in states:
            completed.append(
                materialize(
                    _keep_representatives(unsplittable.drop("rest"), stand_ins_by)
                )
            )
            pending.append(
                _split_blocks_by_character(unsplittable.distinct(), max_edits)
            )
    return union_all(completed)


def _keep_representatives(block_rows: DataFrame, order: str) -> DataFrame:
    """Keep all left rows, and each block's first and last right row by ``order``.

    A block's right strings differ only in their short remainders. A left string that matches no
    character of a candidate's remainder is therefore at least as close to all the others.
    """
    sort_key = struct(f"row.{order}", "row")
    first_and_last = array(F.min(sort_key)["row"], F.max(sort_key)["row"]).alias("ends")
    representatives = (
        block_rows.filter("NOT is_left").groupBy("is_left", "block").agg(first_and_last)
    )
    representatives = representatives.select(
        "is_left", explode("ends").alias("row"), "block"
    )
    return block_rows.filter("is_left").union(representatives)


def _split_blocks_by_character(block_rows: DataFrame, max_edits: int) -> DataFrame:
    """Move one character of ``rest`` into the blocking key, to find pairs that share a character."""
    candidate_positions = f"IF(is_left, sequence(0, {max_edits - 1}), array(own))"
    return (
        block_rows.filter("rest != ''")
        .selectExpr("*", "explode(sequence(0, length(rest) - 1)) AS own")
        .selectExpr("*", f"explode({candidate_positions}) AS place")
        .selectExpr(
            "is_left",
            "row",
            "xxhash64(block, place, substring(rest, own + 1, 1)) AS block",
            "concat(left(rest, own), substring(rest, own + 2)) AS rest",
            "0 AS width",
        )
    )


def _split_blocks_by_segment(
    texts: DataFrame, max_edits: int, is_self_join: bool
) -> DataFrame:
    """Move one segment of ``rest`` into the blocking key, emitting a row per possible alignment.

    Right strings are split at fixed positions, left strings wherever a candidate's segment could
    occur. In a self-join, only the longer string of a pair needs to probe for the shorter.
    """
    num_segments = max_edits + 1
    right_probes = [_SegmentProbe(segment) for segment in range(num_segments)]
    left_probes = [
        _SegmentProbe(segment, length_diff, shift)
        for segment in range(num_segments)
        for length_diff in range(0 if is_self_join else -max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]

    def to_sql_array(probes: Sequence[_SegmentProbe]) -> str:
        return f"array({', '.join(f'struct{tuple(probe)}' for probe in probes)})"

    probe_expr = f"inline(IF(is_left, {to_sql_array(left_probes)}, {to_sql_array(right_probes)})) AS (piece, longer, shift)"
    return (
        texts.selectExpr("*", "length(rest) AS own_length")
        .selectExpr("*", probe_expr)
        .selectExpr(
            "*",
            "own_length - longer AS size",
            f"INT(piece * size DIV {num_segments}) + shift AS start",
            f"INT((piece + 1) * size DIV {num_segments}) + shift - start AS width",
        )
        .filter("size >= 0 AND start >= 0 AND start + width <= own_length")
        .selectExpr(
            "is_left",
            "row",
            "xxhash64(block, size, piece, substring(rest, start + 1, width)) AS block",
            "concat(left(rest, start), substring(rest, start + width + 1)) AS rest",
            "width",
        )
    )
