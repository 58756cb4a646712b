"""The three findings of every report: missing materials, weight mismatches and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallybridge.model import KNA1, MAKT, MARA, SOURCE_OF, SRC_MARA
from tallybridge.operators.frames import labelled, union_all
from tallybridge.operators.pairing import RowPairs, find_unmatched_rows
from tallybridge.operators.tally import count_by_key
from tallybridge.plans.shared import weights_differ
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.outputs import output_folder, publish
from tallybridge.sources.scratch import materialize

COUNTED_TABLES = (MARA, MAKT, KNA1)


def missing_materials(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the material number and type of each source row with no match in the target."""
    return find_unmatched_rows(source_df.select("matnr", "mtart"), target_df, ["matnr"])


def weight_mismatches(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each source/target row pair with the same material number and different weights."""
    pairs = RowPairs(
        source_df.selectExpr("matnr", "ntgew AS source_weight").dropna(),
        target_df.selectExpr("matnr", "ntgew AS target_weight").dropna(),
        ["matnr"],
    )
    return pairs.listed(weights_differ("source_weight", "target_weight"))


def defect_lists(source_df: DataFrame, target_df: DataFrame) -> dict[str, DataFrame]:
    """Return the ``missing`` materials and weight ``mismatches``, computed with a single join."""
    pairs = RowPairs(
        source_df.selectExpr("matnr", "mtart", "ntgew AS source_weight"),
        target_df.selectExpr("matnr", "ntgew AS target_weight", "true AS arrived"),
        ["matnr"],
        keep_unpaired=True,
    )
    is_missing = isnull("arrived")
    defects_df = pairs.listed(
        is_missing | weights_differ("source_weight", "target_weight")
    )
    defects_df = materialize(defects_df)
    return {
        "missing": defects_df.filter(is_missing).select("matnr", "mtart"),
        "mismatches": defects_df.filter(~is_missing).select(
            "matnr", "source_weight", "target_weight"
        ),
    }


def count_rows(inputs: Inputs) -> DataFrame:
    """Count source and target rows for materials, descriptions and customers."""
    return union_all(
        labelled(
            count_by_key(
                [], source_count=inputs[SOURCE_OF[table]], target_count=inputs[table]
            ),
            table_name=table.label,
        )
        for table in COUNTED_TABLES
    )


def missing_in_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the source materials that are missing from the target.

    Keys are compared exactly. Rows with a null key are always listed, and duplicates are preserved.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "missing_in_target", output_dir)
    return publish(missing_materials(inputs[SRC_MARA], inputs[MARA]), folder, "missing")


def value_mismatches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the materials whose net weight in the target differs from the source.

    The source weight is parsed from the string's numeric prefix. There is no tolerance, and a null
    weight on either side is not a mismatch.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(inputs, "value_mismatches", output_dir)
    return publish(
        weight_mismatches(inputs[SRC_MARA], inputs[MARA]), folder, "mismatches"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts per table, without filtering or deduplication."""
    return count_rows(Inputs(spark, data_dir))
