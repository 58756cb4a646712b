"""Outlier detection for values that may pass every check but conflict with related records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallybridge.functions.numbers import is_finite
from tallybridge.functions.text import folded
from tallybridge.model import KNA1, MARA
from tallybridge.operators.joins import lookup_join, with_size_statistics
from tallybridge.operators.ordering import lower_median
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize


def weight_outliers(
    spark: SparkSession, data_dir: str, factor: float = 100.0, min_group_rows: int = 10
) -> DataFrame:
    """Flag positive weights that are outliers in their group, such as grams entered as kilograms.

    A weight is flagged if it is more than ``factor`` times above or below the group's median.
    """
    weights_df = (
        Inputs(spark, data_dir)[MARA]
        .select("matnr", "matkl", "ntgew")
        .filter(expr("matkl IS NOT NULL AND ntgew > 0") & is_finite("ntgew"))
    )
    medians_df = materialize(
        lower_median(weights_df, "matkl", "ntgew")
        .filter(col("group_rows") >= min_group_rows)
        .withColumnRenamed("median", "group_median")
    )
    weight = col("ntgew")
    median = col("group_median")
    direction = when(weight > factor * median, "high").when(
        factor * weight < median, "low"
    )
    return (
        lookup_join(weights_df, medians_df, ["matkl"], "inner")
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def country_conflicts(
    spark: SparkSession, data_dir: str, min_share: float = 0.8, min_city_rows: int = 5
) -> DataFrame:
    """Return customers whose country is blank or differs from their city's most frequent country.

    That country is returned as ``usual_land1``. A city is checked only if it has at least
    ``min_city_rows`` rows with a country and at least ``min_share`` of them agree. Comparisons
    ignore case and leading or trailing spaces. Ties are broken by the lowest country code.
    """
    customers_df = Inputs(spark, data_dir)[KNA1].select(
        "kunnr",
        "ort01",
        "land1",
        folded("ort01").alias("city"),
        folded("land1").alias("country"),
    )
    agg_exprs = (
        "min_by(country, struct(-country_rows, country)) AS usual",
        "sum(country_rows) AS city_rows",
        "max(country_rows) / sum(country_rows) AS usual_share",
    )
    city_stats_df = (
        collapse_duplicates(
            customers_df.select("city", "country").dropna(), "country_rows"
        )
        .groupBy("city")
        .agg(*map(expr, agg_exprs))
        .filter((col("city_rows") >= min_city_rows) & (col("usual_share") >= min_share))
    )
    return (
        lookup_join(
            customers_df, with_size_statistics(city_stats_df), ["city"], "inner"
        )
        .filter("NOT country <=> usual")
        .selectExpr(
            "kunnr",
            "ort01",
            "land1",
            "upper(usual) AS usual_land1",
            "city_rows",
            "usual_share",
        )
    )
