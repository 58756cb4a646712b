"""High-cardinality aggregation with a bounded amount of data per task.

Spark sizes tasks by compressed bytes, both when it splits files and when it coalesces shuffle
partitions, but a key takes about thirty times as much space in an aggregate's hash table. Large
tables are therefore repartitioned by key before aggregation, with a task count based on their size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallybridge.operators.frames import quoted, union_all
from tallybridge.operators.skew import KeySample
from tallybridge.session import input_bytes, shuffle_partitions

# Target input file size per aggregation task.
FILE_BYTES_PER_TASK = 2 * 2**20
# Cap on the size-based task count; the session's shuffle partition count is the cap if higher.
MAX_TASKS = 20_000


def summarise_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)`` for an aggregation whose grouping columns always include ``keys``.

    Hot keys are few, so they are pre-aggregated map-side instead of being sent to a single task. A
    large table is eagerly sampled for hot keys, and scanned once more if it has any, so ``df``
    should be cheap to compute and must be deterministic. Streams and small tables are aggregated
    directly.
    """
    if not keys or df.isStreaming or (num_tasks := _task_count(df)) == 1:
        return aggregate(df)
    is_hot = KeySample(keys, df).hot.left
    non_hot_df, *hot_dfs = (
        [df] if is_hot is None else [df.filter(~is_hot), df.filter(is_hot)]
    )
    return union_all(
        map(
            aggregate, [non_hot_df.repartition(num_tasks, *map(quoted, keys)), *hot_dfs]
        )
    )


def _task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    if size_bytes is None:
        return shuffle_partitions(spark)
    if size_bytes <= FILE_BYTES_PER_TASK:
        return 1
    num_tasks = max(
        math.ceil(size_bytes / FILE_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return min(num_tasks, max(MAX_TASKS, shuffle_partitions(spark)))
