"""Reconciliation follow-up: build a reload extract and audit untraceable target changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tallybridge.model import MARA_CHANGES, SOURCE_OF, SRC_MARA_CHANGES, TARGETS, Table
from tallybridge.operators.changes import CHANGE_ORDER
from tallybridge.operators.frames import all_not_null, labelled, union_all
from tallybridge.operators.grouping import summarise_by_key
from tallybridge.operators.joins import lookup_join, with_size_statistics
from tallybridge.operators.pairing import find_unmatched_rows
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.session import map_concurrently
from tallybridge.sources.formats import read_files, write_files
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder


def reload_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Extract all source rows whose key is missing from the target, for a follow-up load.

    The rows of all four tables are written unchanged to a folder named after the format, which any
    job can use as input. Rows with a null key column cannot be matched and are excluded. Returns
    the number of rows and keys written, and the number of excluded rows as ``keyless_rows``.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "reload_extract", output_dir) / file_format

    def write_extract(target: Table) -> DataFrame:
        source = SOURCE_OF[target]
        keyed_df = inputs[source].filter(all_not_null(target.key))
        path = (folder / f"{source.name}.{file_format}").path
        write_files(
            find_unmatched_rows(keyed_df, inputs[target], target.key), path, file_format
        )
        written_df = read_files(spark, path, file_format, source.schema)
        counts_df = summarise_by_key(
            written_df.select(*target.key),
            target.key,
            lambda df: collapse_duplicates(df, "key_rows"),
        ).selectExpr("nvl(sum(key_rows), 0) AS row_count", "count(*) AS key_count")
        null_key_count = inputs[source].filter(~all_not_null(target.key)).count()
        counts_df = counts_df.withColumn(
            "keyless_rows", lit(null_key_count).cast("long")
        )
        return labelled(counts_df, table_name=target.label)

    return union_all(map_concurrently(spark, write_extract, TARGETS))


def untraced_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List target material changes that cause drift by lacking or replaying a source change.

    The ``finding`` is ``hand_edit`` (no source change ID), ``unknown_source`` (the ID is not in
    the source feed) or ``applied_again`` (an earlier target change already has that source ID).
    """
    inputs = Inputs(spark, data_dir)
    sort_key = struct(*CHANGE_ORDER)
    changes_df = inputs[MARA_CHANGES].select(
        "change_id", "src_change_id", "op", "matnr", "changed_at"
    )
    change_id_dfs = [
        inputs[SRC_MARA_CHANGES].selectExpr(
            "change_id AS src_change_id", "true AS in_source"
        ),
        changes_df.filter("src_change_id IS NOT NULL").select(
            "src_change_id", sort_key.alias("copy")
        ),
    ]
    agg_exprs = (
        "count(in_source) = 0 AS is_unknown",
        "min(copy) AS first",
        "max(copy) AS last",
    )
    anomalies_df = (
        union_all(change_id_dfs, fill_missing=True)
        .groupBy("src_change_id")
        .agg(*map(expr, agg_exprs))
        .filter("is_unknown OR first != last")
    )
    finding = (
        when(isnull("src_change_id"), "hand_edit")
        .when(col("is_unknown"), "unknown_source")
        .when(sort_key != col("first"), "applied_again")
    )
    return (
        lookup_join(changes_df, with_size_statistics(anomalies_df), ["src_change_id"])
        .select(*changes_df.columns, finding.alias("finding"))
        .filter("finding IS NOT NULL")
        .distinct()
    )
