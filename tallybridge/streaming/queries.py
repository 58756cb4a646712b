"""Helpers for running streaming queries and deduplicating their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from tallybridge.model import Table
from tallybridge.session import is_local_mode
from tallybridge.sources.folders import Folder
from tallybridge.sources.inputs import Inputs

Sink = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings for micro-batches of at most ``files_per_batch`` files per table.

    The query stops after processing all available input, unless ``poll_seconds`` is set.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def read(self, inputs: Inputs, table: Table) -> DataFrame:
        return inputs.stream(table, self.files_per_batch)

    def run(self, stream_df: DataFrame, folder: Folder, sink: Sink) -> None:
        """Run the query, passing each batch's new and updated rows and its ID to ``sink``.

        After a restart, the last batch may be replayed with the same batch ID.
        """
        trigger = {"availableNow": True}
        if self.poll_seconds is not None:
            trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        with _apply_state_settings(stream_df.sparkSession):
            query = (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(sink)
                .option("checkpointLocation", (folder / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and 200 is excessive on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse; otherwise every action would update the streaming state again."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the batch timestamp that ``is_new`` requires. It is stable across batch replays."""
    return stream_df.withColumn("_batch_time", current_timestamp())


def is_new() -> Column:
    """Return the ``is_new`` aggregate, which is true for groups first seen in the current batch."""
    return expr("min(_batch_time) = max(_batch_time) AS is_new")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row (null-safe) in its first batch, with its count there as ``copies``.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side.
    """
    grouped_df = (
        with_batch_time(stream_df)
        .groupBy(stream_df.columns)
        .agg(is_new(), expr("count(*) copies"))
    )
    return grouped_df.filter("is_new").drop("is_new")
