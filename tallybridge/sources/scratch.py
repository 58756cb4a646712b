"""Materialize intermediate results as scratch tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallybridge.sources.folders import shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a new scratch table.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for deciding whether to broadcast the result in a later join. The table has a unique name and
    is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_folder = shared_folder(spark) / "scratch" / uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(scratch_folder.path)
    file_system, path = scratch_folder.hadoop()
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_folder.path)
