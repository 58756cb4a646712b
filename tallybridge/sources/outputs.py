"""Resolve job output folders and publish datasets, overwriting those of the previous run."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybridge.model import Table
from tallybridge.session import map_concurrently
from tallybridge.sources.folders import Folder, shared_folder
from tallybridge.sources.inputs import Inputs


def output_folder(inputs: Inputs, job_name: str, output_dir: str | None) -> Folder:
    """Return the output folder: ``output_dir``, or a fixed default per job and input location."""
    if output_dir is not None:
        return _claim_output_folder(inputs, job_name, output_dir)
    input_id = hashlib.sha256(inputs.location.encode()).hexdigest()[:12]
    return shared_folder(inputs.spark) / job_name / input_id


def state_folder(inputs: Inputs, job_name: str, output_dir: str | None) -> Folder:
    """Return the folder for a job's resumable state: ``output_dir``, or a new unique folder."""
    if output_dir is not None:
        return _claim_output_folder(inputs, job_name, output_dir)
    return shared_folder(inputs.spark) / job_name / uuid.uuid4().hex


def _claim_output_folder(inputs: Inputs, job_name: str, output_dir: str) -> Folder:
    """Claim a new, empty or already owned folder, so the job only overwrites its own output."""
    folder = Folder(inputs.spark, output_dir)
    marker = f"_made_by_{job_name}"
    if inputs.lie_in(folder):
        raise ValueError(
            f"The inputs lie in the output folder {folder.path}; choose another."
        )
    if not (folder / marker).exists():
        if folder.names("*"):
            raise FileExistsError(
                f"{folder.path} holds files that {job_name} did not write."
            )
        folder.write_text(marker)
    return folder


def publish(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Overwrite the Parquet dataset ``name`` in ``folder`` and read it back.

    The result is backed by the published files, so it is only valid until they are overwritten.
    """
    path = (folder / name).path
    df.write.mode("overwrite").parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)


def publish_partitioned(
    df: DataFrame,
    folder: Folder,
    name: str,
    partition_col: str,
    partition_values: Sequence[str],
) -> DataFrame:
    """Write rows to ``name/<partition_col>=<value>`` in a single pass and read the dataset back.

    Accepted and quarantined rows are therefore overwritten together and classified only once.
    A folder is created for every partition value, even if the partition is empty.
    """
    dataset_folder = folder / name
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(dataset_folder.path, partitionBy=partition_col)
    for value in partition_values:
        (dataset_folder / f"{partition_col}={value}").create()
    return folder.spark.read.schema(df.schema).parquet(dataset_folder.path)


def publish_tables(inputs: Inputs, tables: Sequence[Table], folder: Folder) -> Inputs:
    """Copy tables unchanged into ``folder`` and return them as ``Inputs`` for any job."""
    map_concurrently(
        folder.spark, lambda t: publish(inputs[t], folder, f"{t.name}.parquet"), tables
    )
    return Inputs(folder.spark, folder.path)
