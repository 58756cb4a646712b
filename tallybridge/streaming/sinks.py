"""Idempotent table sinks that apply each micro-batch exactly once, even if it is replayed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallybridge.operators.changes import latest_per_key
from tallybridge.operators.frames import sum_columns
from tallybridge.operators.joins import lookup_join
from tallybridge.sources.folders import Folder
from tallybridge.sources.stored_table import VersionedTable

MAX_PENDING_BATCHES = 32


def _drain_batch(batch_df: DataFrame) -> None:
    """Evaluate an already stored batch with a no-op write, so Spark still commits its state."""
    batch_df.write.format("noop").mode("overwrite").save()


class RunningTotals:
    """A small table of running totals per key, versioned by the last applied batch ID.

    ``add_derived_columns`` adds columns computed from the totals, such as rates, before each write.
    """

    def __init__(
        self,
        folder: Folder,
        initial_df: DataFrame,
        keys: Sequence[str],
        add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._table = VersionedTable(folder, add_derived_columns(initial_df))
        self._keys = list(keys)
        self._sums = [name for name in initial_df.columns if name not in keys]
        self._derive = add_derived_columns

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._table.version:
            return _drain_batch(deltas_df)
        combined_df = (
            self.read().select(*self._keys, *self._sums).unionByName(deltas_df)
        )
        totals_df = combined_df.groupBy(self._keys).agg(*sum_columns(*self._sums))
        self._table.replace(self._derive(totals_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class UpsertTable:
    """A merge-on-read table where each batch replaces or deletes all rows for its keys (null-safe).

    Rewriting a large table for every batch would be too expensive, so updates are logged in
    ``_updates`` alongside the current version and merged by ``read``. The log is compacted into a
    new version once it is as large as the table or reaches ``MAX_PENDING_BATCHES`` batches.
    """

    def __init__(
        self, folder: Folder, key: str, initial_df: DataFrame | None = None
    ) -> None:
        self._table = VersionedTable(folder, initial_df)
        self._key = key
        if (
            initial_df is not None
            and not self._table.is_written
            and not initial_df.isEmpty()
        ):
            self._table.replace(initial_df, version=0)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply a batch with one row per key: the table's columns and a ``removed`` delete flag."""
        version = batch_id + 1
        if version <= self._table.version or version in self._pending():
            return _drain_batch(updates_df)
        if not self._table.is_written:
            self._table.replace(self._kept(updates_df), version)
            return
        log_folder = self._log()
        updates_df.write.mode("overwrite").parquet(
            (log_folder / f"version={version}").path
        )
        log_folder.write_text(f"_done_{version}")
        is_log_too_large = 2 * log_folder.size() >= self._table.current_folder.size()
        if is_log_too_large or len(self._pending()) >= MAX_PENDING_BATCHES:
            self._table.replace(self.read(), version)

    def read(self) -> DataFrame:
        base_df = self._table.read()
        pending_versions = self._pending()
        if not pending_versions:
            return base_df
        log_folder = self._log()
        updates_df = (
            log_folder.spark.read.schema(
                f"{base_df.schema.toDDL()}, removed boolean, version long"
            )
            .option("basePath", log_folder.path)
            .parquet(
                *(
                    (log_folder / f"version={version}").path
                    for version in pending_versions
                )
            )
        )
        key = [self._key]
        unchanged_df = lookup_join(
            base_df, updates_df.select(key).distinct(), key, "anti", nulls_equal=True
        )
        return unchanged_df.unionByName(
            self._kept(latest_per_key(updates_df, key, ["version"]))
        )

    def _kept(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.filter("NOT removed").select(self._table.read().columns)

    def _log(self) -> Folder:
        return self._table.current_folder / "_updates"

    def _pending(self) -> list[int]:
        if not self._table.is_written:
            return []
        return [
            int(name.removeprefix("_done_")) for name in self._log().names("_done_*")
        ]
