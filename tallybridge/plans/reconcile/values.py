"""Value-level reconciliation of records present in both source and target.

Each source row is compared with every target row that has the same join key. Keys containing a
null never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, substring, when

from tallybridge.functions.rates import pass_rate
from tallybridge.functions.text import composed, misread_as_latin1, without_spaces
from tallybridge.model import DECLARED_LENGTHS, KNA1, MAKT, MARA, MARC, TARGETS, Table
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.pairing import VALUE_PAIR, ColumnPairs, RowPairs
from tallybridge.plans.shared import padded_key_columns
from tallybridge.session import map_concurrently
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

CODED_COLUMNS = {
    MARA: ("mtart", "mbrsh", "meins"),
    MARC: ("dismm", "beskz"),
    KNA1: ("land1",),
}


def field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between source and target text columns.

    ``kind`` is ``mismatch``, ``lost`` (null only in the target) or ``gained`` (null only in the
    source).
    """
    inputs = Inputs(spark, data_dir)
    kind_expr = """CASE WHEN target_value IS NULL THEN 'lost'
                   WHEN source_value IS NULL THEN 'gained'
                   ELSE 'mismatch' END AS kind"""

    def diff_table(table: Table) -> DataFrame:
        columns = [name for name in table.attributes if name in table.text_columns]
        changes_df = ColumnPairs(
            *inputs.both_sides(table), table.key, columns
        ).changes()
        diff_df = changes_df.distinct().select(*padded_key_columns(table), *VALUE_PAIR)
        return labelled(diff_df, table_name=table.label)

    return union_all(map_concurrently(spark, diff_table, TARGETS)).selectExpr(
        "*", kind_expr
    )


def column_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the source-to-target match rate for every non-key column of the four tables.

    As in the weight consistency check, a pair with one null value passes. These pairs are counted
    in ``one_side_null``.
    """
    inputs = Inputs(spark, data_dir)

    def count_matches(table: Table) -> DataFrame:
        counts_df = ColumnPairs(
            *inputs.both_sides(table), table.key, table.attributes
        ).agreement()
        return labelled(counts_df, table_name=table.label)

    return union_all(map_concurrently(spark, count_matches, TARGETS)).withColumn(
        "pass_rate_pct", pass_rate()
    )


def code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source-to-target code mappings to help detect incorrect conversions.

    ``share`` is the mapping's fraction of all pairs with that source value, and ``is_usual`` flags
    the most frequent mapping. Null is treated as a distinct value.
    """
    inputs = Inputs(spark, data_dir)
    group_keys = ["table_name", "column_name", "source_value"]

    def count_transitions(table: Table) -> DataFrame:
        pairs = ColumnPairs(*inputs.both_sides(table), table.key, CODED_COLUMNS[table])
        return labelled(pairs.transitions(), table_name=table.label)

    transitions_df = materialize(
        union_all(map_concurrently(spark, count_transitions, CODED_COLUMNS))
    )
    totals_df = transitions_df.groupBy(group_keys).agg(
        F.sum("pairs").alias("all_pairs"), F.max("pairs").alias("most_pairs")
    )
    return lookup_join(
        transitions_df, totals_df, group_keys, "inner", nulls_equal=True
    ).selectExpr(
        *transitions_df.columns,
        "pairs / all_pairs AS share",
        "pairs = most_pairs AS is_usual",
    )


def description_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify description mismatches: truncation, spacing, case, Unicode form, encoding or other.

    Each rule is applied to the original strings, so a mismatch with multiple causes is usually
    classified as ``other``.
    """
    source_df, target_df = Inputs(spark, data_dir).both_sides(MAKT)
    source_text = col("source_text")
    target_text = col("target_text")
    cause = (
        when(
            target_text == substring(source_text, 1, DECLARED_LENGTHS["maktx"]),
            "truncated",
        )
        .when(without_spaces(source_text) == without_spaces(target_text), "spacing")
        .when(lower(source_text) == lower(target_text), "case")
        .when(composed(source_text) == composed(target_text), "unicode_form")
        .when(target_text == misread_as_latin1(source_text), "encoding")
        .otherwise("other")
    )
    pairs = RowPairs(
        source_df.withColumnRenamed("maktx", "source_text"),
        target_df.withColumnRenamed("maktx", "target_text"),
        MAKT.key,
    )
    return (
        pairs.counted()
        .filter(source_text != target_text)
        .drop("pairs")
        .distinct()
        .withColumns(
            {"cause": cause, "length_change": length(target_text) - length(source_text)}
        )
    )
