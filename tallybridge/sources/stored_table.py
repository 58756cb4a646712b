"""A versioned Parquet table whose next version is computed from the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallybridge.sources.folders import Folder

_SLOTS = ("blue", "green")
_VERSION_MARKER_PREFIX = "_version_"


class VersionedTable:
    """A table that supports merges, although Spark cannot overwrite a path it is reading.

    Writes alternate between two folders, and a version is committed by writing its marker file.
    An interrupted run therefore leaves the current version intact, and at most two copies are
    stored. Until the first commit, reads return ``initial_df``, which can be omitted when reading
    a table written by another run.
    """

    def __init__(self, folder: Folder, initial_df: DataFrame | None = None) -> None:
        self.folder = folder
        self.initial = initial_df
        committed_versions = [
            (int(name.removeprefix(_VERSION_MARKER_PREFIX)), slot)
            for slot in _SLOTS
            for name in (folder / slot).names(f"{_VERSION_MARKER_PREFIX}*")
        ]
        self.version, self._slot = max(committed_versions, default=(-1, None))

    @property
    def is_written(self) -> bool:
        return self._slot is not None

    @property
    def current_folder(self) -> Folder:
        """The plain Parquet folder of the current version."""
        if not self.is_written:
            raise FileNotFoundError(
                f"No version of {self.folder.path} has been written yet."
            )
        return self.folder / self._slot

    def read(self) -> DataFrame:
        if self.initial is None:
            return self.folder.spark.read.parquet(self.current_folder.path)
        if not self.is_written:
            return self.initial
        return self.folder.spark.read.schema(self.initial.schema).parquet(
            self.current_folder.path
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as the next version, or as the given later version, and read it back."""
        version = self.version + 1 if version is None else version
        if version <= self.version:
            raise ValueError(
                f"Version {version} does not follow version {self.version}."
            )
        inactive_slot = next(slot for slot in _SLOTS if slot != self._slot)
        df.write.mode("overwrite").parquet((self.folder / inactive_slot).path)
        (self.folder / inactive_slot).write_text(f"{_VERSION_MARKER_PREFIX}{version}")
        self.version, self._slot = version, inactive_slot
        return self.read()
