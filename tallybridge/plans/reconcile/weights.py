"""Root cause analysis of weight mismatches between source and target.

Column ``text`` is the raw source weight, ``s`` its parsed value and ``t`` the target weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from tallybridge.functions.numbers import is_finite, is_number, leading_number
from tallybridge.model import MARA, SRC_MARA
from tallybridge.operators.frames import sum_columns, union_all
from tallybridge.operators.joins import skew_join, lookup_join
from tallybridge.operators.pairing import RowPairs
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

# Rounding to one decimal changes a weight by at most 0.05; the margin covers floating-point error.
ROUNDING_TOLERANCE = 0.051
FACTOR_TOLERANCE = 0.000001


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weight mismatches by likely cause and unit, separating rounding from real defects.

    The first matching rule applies: ``bad_source_text``, ``zeroed``, ``sign``, ``factor_1000``,
    then ``rounding``. Remaining mismatches and infinite weights are classified as ``other``.
    """
    inputs = Inputs(spark, data_dir)
    source_df = (
        inputs[SRC_MARA]
        .selectExpr("matnr", "meins", "ntgew AS text")
        .dropna(subset="text")
    )
    target_df = inputs[MARA].selectExpr("matnr", "ntgew AS t").dropna()
    pairs_df, skewed_dfs = RowPairs(source_df, target_df, ["matnr"]).split()
    mismatches_df = _classify_mismatches(
        pairs_df.withColumn("s", leading_number("text"))
    )
    if skewed_dfs:
        mismatches_df = mismatches_df.unionByName(
            _classify_mismatches_bucketed(*skewed_dfs)
        )
    return mismatches_df.groupBy("cause", "meins").agg(
        F.sum("pairs").alias("pairs"), count_distinct("matnr").alias("materials")
    )


def _classify_mismatches(pairs_df: DataFrame) -> DataFrame:
    """Return the pairs whose weights differ, labelled with a ``cause``."""
    source, target = col("s"), col("t")

    def is_scaled_by_1000(scaled: Column, base: Column) -> Column:
        return F.abs(scaled - 1000 * base) <= FACTOR_TOLERANCE * F.abs(scaled)

    cause = (
        when(~is_number("text"), "bad_source_text")
        .when(~(is_finite(source) & is_finite(target)), "other")
        .when(target == 0, "zeroed")
        .when(target == -source, "sign")
        .when(
            is_scaled_by_1000(target, source) | is_scaled_by_1000(source, target),
            "factor_1000",
        )
        .when(F.abs(target - source) < ROUNDING_TOLERANCE, "rounding")
        .otherwise("other")
    )
    return pairs_df.filter(source != target).select(
        "matnr", "meins", cause.alias("cause"), "pairs"
    )


def _classify_mismatches_bucketed(
    source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Classify mismatches for materials skewed on both sides, avoiding a full many-to-many join.

    The target weight affects the cause only if its magnitude is near that of 0, ``s``, ``s * 1000``
    or ``s / 1000``, so only those candidate pairs are joined. The remaining pairs are counted by
    subtracting the candidates from the total and are classified from the source text alone.
    """
    source_df = materialize(
        collapse_duplicates(source_df, "m").withColumn("s", leading_number("text"))
    )
    target_df = materialize(
        collapse_duplicates(target_df, "n").withColumn(
            "cell", expr(_weight_bucket_sql("t"))
        )
    )
    probe_weights = ("0", "s", "s * 1000", "s / 1000")
    buckets_sql = ", ".join(
        f"{_weight_bucket_sql(weight)} + {offset}"
        for weight in probe_weights
        for offset in (-1, 0, 1)
    )
    probes_df = materialize(
        source_df.selectExpr(
            "*", f"explode(array_distinct(array({buckets_sql}))) AS cell"
        )
    )
    candidates_df = skew_join(probes_df, target_df, ["matnr", "cell"]).withColumn(
        "pairs", expr("m * n")
    )

    target_counts_df = target_df.groupBy("matnr").agg(*sum_columns("n"))
    pair_counts_df = lookup_join(source_df, target_counts_df, ["matnr"], "inner")
    default_cause = (
        when(is_number("text"), "other").otherwise("bad_source_text").alias("cause")
    )
    partial_counts = [
        pair_counts_df.select("matnr", "meins", default_cause, expr("m * n AS pairs")),
        candidates_df.select("matnr", "meins", default_cause, expr("-pairs AS pairs")),
        _classify_mismatches(candidates_df),
    ]
    totals_df = (
        union_all(partial_counts)
        .groupBy("matnr", "meins", "cause")
        .agg(*sum_columns("pairs"))
    )
    return totals_df.filter("pairs > 0")


def _weight_bucket_sql(weight: str) -> str:
    """Return a SQL expression that buckets a weight by magnitude.

    Buckets are wider than both tolerances. The scale is linear near zero and logarithmic for large
    magnitudes.
    """
    relative_width = 4 * FACTOR_TOLERANCE
    absolute_width = 2 * ROUNDING_TOLERANCE
    return f"rint(log1p(abs({weight}) * {relative_width / absolute_width}D) / {relative_width}D)"
