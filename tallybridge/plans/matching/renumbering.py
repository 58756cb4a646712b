"""Find customers that appear to be missing because they were migrated under a new number.

Customers are never compared individually. A *spelling* is a normalized (city, name) pair, and only
distinct spellings are compared. *Peers* are customers on one side with the same set of spellings,
and are matched as a group. A placeholder name shared by a million customers therefore costs a
single comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallybridge.functions.text import folded
from tallybridge.model import KNA1
from tallybridge.operators.frames import union_all
from tallybridge.operators.joins import skew_join, lookup_join, with_size_statistics
from tallybridge.operators.similarity import near_pairs
from tallybridge.plans.reconcile.keys import key_counts
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize


def renumbered_customers(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the most likely new number for each customer missing from the target.

    Candidates are target-only customers in the same city whose name is at most ``max_edits``
    edits away. The closest match is chosen, with ties broken by the smallest customer number.
    """
    unmatched = materialize(
        _with_spelling_fingerprint(
            materialize(_get_unmatched_spellings(Inputs(spark, data_dir)))
        )
    )
    missing = unmatched.filter("is_missing")
    extra = unmatched.filter("NOT is_missing")
    best_matches = _summarize_candidates(
        missing, materialize(_find_candidate_groups(missing, extra, max_edits))
    )
    customers = missing.select("kunnr", "peers").distinct()
    return lookup_join(customers, best_matches, ["peers"], sampled=missing).selectExpr(
        "kunnr AS source_kunnr",
        "nearest.first_kunnr AS target_kunnr",
        "nearest.distance",
        "nvl(candidates, 0) AS candidates",
    )


def _get_unmatched_spellings(inputs: Inputs) -> DataFrame:
    """Return each distinct ``spelling`` per customer that exists on only one side."""
    unmatched_keys = (
        key_counts(inputs, KNA1)
        .filter("0 IN (source_rows, target_rows)")
        .selectExpr("kunnr", "target_rows = 0 AS is_missing")
    )
    all_customers = union_all(
        df.select("kunnr", "ort01", "name1") for df in inputs.both_sides(KNA1)
    )
    spelling = struct(folded("ort01").alias("city"), folded("name1").alias("name"))
    return (
        lookup_join(
            all_customers, with_size_statistics(unmatched_keys), ["kunnr"], "inner"
        )
        .select("kunnr", "is_missing", spelling.alias("spelling"))
        .distinct()
    )


def _with_spelling_fingerprint(spellings: DataFrame) -> DataFrame:
    """Add ``peers``, a 128-bit fingerprint of the customer's spellings, and ``has_several``."""
    fingerprint_expr = "struct(bit_xor(xxhash64(0, spelling)), bit_xor(xxhash64(1, spelling))) AS peers"
    fingerprints = spellings.groupBy("kunnr").agg(
        expr(fingerprint_expr), expr("count(*) > 1 AS has_several")
    )
    return lookup_join(spellings, fingerprints, ["kunnr"], "inner")


def _find_candidate_groups(
    missing: DataFrame, extra: DataFrame, max_edits: int
) -> DataFrame:
    """Find groups of similar target-only customers for each missing ``spelling``.

    Each group is identified by ``first_kunnr`` and has a ``customers`` count and an edit
    ``distance``. A candidate can be counted twice only if either customer has multiple spellings.
    All other matches are pooled into one group as they are found, so many similar names produce
    one row per spelling instead of one per pair.
    """
    agg_exprs = (
        "min(kunnr) first_kunnr",
        "count(*) customers",
        "max(has_several) has_several",
    )
    spellings_by_side = (
        materialize(
            df.groupBy("spelling.city", "spelling.name").agg(*map(expr, agg_exprs))
        )
        for df in (missing, extra)
    )
    unpooled_key_expr = "IF(left.has_several OR right.has_several, struct(right.city, right.name), NULL)"
    matches = materialize(
        near_pairs(
            *(df.dropna() for df in spellings_by_side), ["city"], "name", max_edits
        )
        .groupBy(
            expr("struct(left.city, left.name) AS spelling"),
            expr(f"{unpooled_key_expr} AS near"),
        )
        .agg(
            expr("min(struct(distance, right.first_kunnr)) AS nearest"),
            expr("sum(right.customers) AS customers"),
        )
    )
    peer_groups = extra.groupBy("peers", col("spelling").alias("near")).agg(
        *map(expr, agg_exprs)
    )
    unpooled = matches.filter("near IS NOT NULL").select(
        "spelling", "near", "nearest.distance"
    )
    return (
        skew_join(unpooled, peer_groups, ["near"])
        .groupBy("spelling", "first_kunnr", "customers")
        .agg(F.min("distance").alias("distance"))
        .unionByName(
            matches.filter("near IS NULL").select("spelling", "customers", "nearest.*")
        )
    )


def _summarize_candidates(missing: DataFrame, candidate_groups: DataFrame) -> DataFrame:
    """Return the ``candidates`` count and ``nearest`` match for each missing ``peers`` group.

    Groups without candidates are omitted. Candidates of the ``main`` spelling (the one with the
    most) are counted without being enumerated. Only those of the other spellings are enumerated,
    then anti-joined to find the ones the main spelling does not cover.
    """
    per_spelling = candidate_groups.groupBy("spelling").agg(
        expr("min(struct(distance, first_kunnr)) AS nearest"),
        expr("sum(customers) customers"),
    )
    spellings = missing.select("peers", "spelling").distinct()
    best_matches = materialize(
        lookup_join(spellings, per_spelling, ["spelling"], "inner", sampled=missing)
        .groupBy("peers")
        .agg(
            F.min("nearest").alias("nearest"),
            expr("max(struct(customers, spelling)) AS main"),
        )
    )

    spellings_with_main = lookup_join(
        spellings, best_matches, ["peers"], "inner", sampled=missing
    )
    secondary_candidates = skew_join(
        spellings_with_main.filter("spelling != main.spelling"),
        candidate_groups,
        ["spelling"],
    )
    additional_candidates = (
        secondary_candidates.select(
            "peers", "main.spelling", "first_kunnr", "customers"
        )
        .distinct()
        .join(candidate_groups, ["spelling", "first_kunnr"], "anti")
    )
    partial_counts = [
        best_matches.select("peers", "nearest", "main.customers"),
        additional_candidates,
    ]
    return (
        union_all(partial_counts, fill_missing=True)
        .groupBy("peers")
        .agg(F.min("nearest").alias("nearest"), F.sum("customers").alias("candidates"))
    )
