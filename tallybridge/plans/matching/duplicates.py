"""Find duplicate materials and customers that were entered under different numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.functions.text import folded
from tallybridge.model import KNA1, MAKT
from tallybridge.operators.components import find_connected_components
from tallybridge.operators.joins import lookup_join, with_size_statistics
from tallybridge.operators.similarity import nearest_pairs
from tallybridge.operators.tally import pick_per_key
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize


def _aggregate_match_groups(
    df: DataFrame, id_column: str, match_columns: Sequence[str]
) -> DataFrame:
    """Return each group's smallest ID (``head``) and whether it has several IDs (``is_shared``)."""
    has_multiple_ids = F.min(id_column) != F.max(id_column)
    return pick_per_key(
        df,
        match_columns,
        F.min(id_column).alias("head"),
        has_multiple_ids.alias("is_shared"),
    )


def _build_representative_edges(
    df: DataFrame, groups: DataFrame, id_column: str, match_columns: Sequence[str]
) -> DataFrame:
    """Connect each ID to its group's ``head``, giving one edge per row instead of one per pair."""
    joined = lookup_join(
        df, with_size_statistics(groups.filter("is_shared")), match_columns, "inner"
    )
    return joined.selectExpr(f"{id_column} AS a", "head AS b")


def material_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate materials by matching descriptions, transitively across languages.

    Two materials match if they have the same description in the same language, ignoring case and
    leading or trailing spaces. Each cluster is a connected component of the match graph.
    """
    match_columns = ["spras", "text"]
    descriptions = (
        Inputs(spark, data_dir)[MAKT]
        .filter("matnr IS NOT NULL AND spras IS NOT NULL AND trim(maktx) != ''")
        .select("matnr", "spras", folded("maktx").alias("text"))
    )
    edges = _build_representative_edges(
        descriptions,
        _aggregate_match_groups(descriptions, "matnr", match_columns),
        "matnr",
        match_columns,
    )
    return find_connected_components(edges).withColumnRenamed("node", "matnr")


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Return each ``kunnr`` that has a duplicate, with its ``cluster_id`` and ``cluster_size``."""
    blocking_columns = ["land1", "ort01"]
    match_columns = KNA1.attributes
    normalized = customers.select(
        "kunnr", *(folded(column).alias(column) for column in match_columns)
    ).dropna()
    groups = materialize(_aggregate_match_groups(normalized, "kunnr", match_columns))
    representatives = groups.drop("is_shared")
    fuzzy_matches = nearest_pairs(
        representatives, None, blocking_columns, "name1", max_edits=1, order="head"
    )
    edges = _build_representative_edges(
        normalized, groups, "kunnr", match_columns
    ).unionByName(fuzzy_matches.selectExpr("left.head AS a", "right.head AS b"))
    return find_connected_components(edges).withColumnRenamed("node", "kunnr")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customers that have different numbers and identical or similar names.

    Two customers match if they share a country and city and their names are at most one edit
    apart, ignoring case and leading or trailing spaces. Each cluster is a connected component of
    the match graph.
    """
    return cluster_customers(Inputs(spark, data_dir)[KNA1])
