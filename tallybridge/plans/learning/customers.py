"""Record linkage of source to target customers by name and location, never by customer number.

A match rule (the ``clue`` column) yields a candidate only if it identifies exactly one target
customer; values shared by several, such as a placeholder name, are ignored. A source therefore has
at most one candidate per rule, and groups of similar records are never expanded into all pairs.
Customers that kept their number provide the labels for estimating the precision of each combination
of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, struct, substring, when

from tallybridge.functions.hashes import row_hash
from tallybridge.functions.text import folded
from tallybridge.model import DECLARED_LENGTHS, KNA1, SRC_KNA1
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.similarity import nearest_pairs
from tallybridge.operators.tally import pick_per_key
from tallybridge.plans.learning.training import TRAIN, role
from tallybridge.plans.reconcile.keys import key_counts
from tallybridge.session import run_concurrently
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

TO_LINK = "to_link"
CONFIDENCE_THRESHOLD = 0.5

# The field combinations used as join keys for exact matching.
EXACT_MATCH_KEYS = (("as_written",), ("stored_name", "city"), ("name",))
_UNIQUE_CUSTOMER_SQL = "IF(min(kunnr) = max(kunnr), min(kunnr), NULL) AS target"


def link_customers(spark: SparkSession, data_dir: str, max_edits: int = 3) -> DataFrame:
    """Link unmatched source customers to target records, learning from those that kept their key.

    A candidate's ``score`` is the smoothed precision of the training candidates that matched on the
    same rules. The best candidate is linked if it is not tied and scores above 0.5.
    A fuzzy match requires the same city and a name within an edit distance of ``max_edits``.
    """
    inputs = Inputs(spark, data_dir)
    roles = (
        key_counts(inputs, KNA1)
        .filter("source_rows = 1")
        .select("kunnr", role("kunnr", col("target_rows") > 0, TO_LINK))
    )
    sources = materialize(
        _normalise_match_fields(
            lookup_join(inputs[SRC_KNA1], roles, ["kunnr"], "inner")
        )
    )
    targets = _normalise_match_fields(inputs[KNA1].dropna(subset="kunnr"))
    exact_matches, fuzzy_matches = run_concurrently(
        spark,
        lambda: _exact_match_candidates(sources, targets),
        lambda: _fuzzy_match_candidates(sources, targets, max_edits),
    )
    candidates = materialize(
        exact_matches.unionByName(fuzzy_matches)
        .groupBy("kunnr", "role", "target")
        .agg(expr("bit_or(shiftleft(1, clue)) AS clues"))
    )
    needs_prediction = col("role") != TRAIN
    scored = _with_learned_score(
        candidates.filter(needs_prediction), candidates.filter(~needs_prediction)
    )
    links = pick_per_key(
        scored.filter(col("score") > CONFIDENCE_THRESHOLD),
        ["kunnr"],
        _unique_best_match("target", -col("score")),
        F.max("score").alias("score"),
    )
    return (
        sources.filter(needs_prediction)
        .join(links.dropna(), "kunnr", "left")
        .selectExpr("kunnr AS source_kunnr", "role", "target AS target_kunnr", "score")
    )


def _normalise_match_fields(customers: DataFrame) -> DataFrame:
    """Replace the customer attributes with a row hash and normalised name and city fields.

    ``as_written`` hashes the raw attributes, including missing values. ``stored_name`` is the name
    truncated as it would be by a target that enforces the declared length.
    """
    fields = {
        "as_written": row_hash(KNA1.attributes),
        "name": folded("name1"),
        "stored_name": folded(substring("name1", 1, DECLARED_LENGTHS["name1"])),
        "city": folded("ort01"),
    }
    return customers.withColumns(fields).drop(*KNA1.attributes)


def _exact_match_candidates(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's unambiguous ``target`` per match key; ``clue`` is the key's index."""

    def build_fingerprint_sql(key_index: int, fields: tuple[str, ...]) -> str:
        all_non_null = " AND ".join(f"{field} IS NOT NULL" for field in fields)
        return f"{key_index}, IF({all_non_null}, xxhash64({key_index}, {', '.join(fields)}), NULL)"

    stack_args = ", ".join(
        build_fingerprint_sql(*indexed_key)
        for indexed_key in enumerate(EXACT_MATCH_KEYS)
    )
    source_fingerprints, target_fingerprints = (
        df.selectExpr(
            *columns, f"stack({len(EXACT_MATCH_KEYS)}, {stack_args}) AS (clue, print)"
        ).dropna()
        for df, columns in ((sources, ["kunnr", "role"]), (targets, ["kunnr"]))
    )
    unique_targets = materialize(
        target_fingerprints.groupBy("print").agg(expr(_UNIQUE_CUSTOMER_SQL)).dropna()
    )
    return lookup_join(source_fingerprints, unique_targets, ["print"], "inner").drop(
        "print"
    )


def _fuzzy_match_candidates(
    sources: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return the same-city ``target`` with the nearest name, for sources with no exact match there.

    Each edit distance gets its own ``clue`` index, numbered after the exact match keys.
    """
    join_keys = ["city", "name"]
    target_names = materialize(
        pick_per_key(
            targets.dropna(subset=join_keys), join_keys, expr(_UNIQUE_CUSTOMER_SQL)
        )
    )
    source_names = sources.select("kunnr", "role", *join_keys).dropna()
    unmatched = materialize(
        lookup_join(source_names, target_names.select(join_keys), join_keys, "anti")
    )
    unmatched_names = unmatched.selectExpr(
        *join_keys, "STRING(NULL) AS target"
    ).distinct()
    nearest = (
        nearest_pairs(
            unmatched_names, target_names, ["city"], "name", max_edits, order="target"
        )
        .groupBy("left.city", "left.name")
        .agg(
            _unique_best_match("right.target", col("distance")),
            (F.min("distance") + len(EXACT_MATCH_KEYS)).alias("clue"),
        )
    )
    return lookup_join(unmatched, nearest.dropna(), join_keys, "inner").drop(*join_keys)


def _with_learned_score(candidates: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``score``, the training precision of each candidate's combination of match rules.

    The overall precision acts as a prior worth one example, which smooths rare combinations.
    """
    outcomes = train_df.selectExpr("clues", "INT(kunnr = target) AS is_right")
    prior = outcomes.agg(avg("is_right")).scalar()
    # One row per combination of the few match rules, so it is safe to broadcast.
    match_stats = outcomes.groupBy("clues").agg(
        expr("sum(is_right) AS hits"), expr("count(*) AS n")
    )
    score = (expr("nvl(hits, 0)") + prior) / expr("nvl(n, 0) + 1")
    return candidates.join(broadcast(match_stats), "clues", "left").select(
        "kunnr", "target", score.alias("score")
    )


def _unique_best_match(id_column: str, cost: Column) -> Column:
    """Return the ``target`` aggregate: the ID with the lowest cost, or null if several IDs tie."""
    cost_and_id = struct(cost.alias("cost"), col(id_column).alias("number"))
    gain_and_id = struct((-cost).alias("gain"), col(id_column).alias("number"))
    min_best_id = F.min(cost_and_id)["number"]
    max_best_id = F.max(gain_and_id)["number"]
    return when(min_best_id == max_best_id, min_best_id).alias("target")
