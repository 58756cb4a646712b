"""Folder abstraction for file system operations that Spark's readers and writers lack."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallybridge.session import is_local_mode


class Folder:
    """A folder on local disk, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` of this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every application."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.qualified_path()}/".startswith(f"{self.qualified_path()}/")

    def create(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def names(self, pattern: str) -> list[str]:
        """Return the entry names matching a glob, or an empty list if the folder is missing."""
        file_system, path = Folder(
            self.spark, f"{escape_glob(self.path)}/{pattern}"
        ).hadoop()
        return [
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, such as a marker or a summary page."""
        file_system, path = (self / name).hadoop()
        stream = file_system.create(path)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def shared_folder(spark: SparkSession) -> Folder:
    """This application's own place in the folder that the cluster names in spark.checkpoint.dir.

    Only a session on a single machine, whose tasks all see the same disk, may leave that unset. It
    then works in that machine's temporary folder; no setting of the session is changed for it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors reach."
        )
    root = root or Path(tempfile.gettempdir()).as_uri()
    return Folder(spark, root) / f"tallybridge-{sc.applicationId}"
