"""Test that repartitioning by key preserves aggregates, scales with table size and avoids skew."""

import pytest

from tallybridge.operators import grouping
from tallybridge.operators.tally import collapse_duplicates
from tallybridge.session import shuffle_partitions
from tests.support import assert_same_rows, max_partition_fraction

ROWS_PER_TASK = 5000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "FILE_BYTES_PER_TASK", 8 * ROWS_PER_TASK)


def copies(rows):
    return collapse_duplicates(rows, "copies")


@pytest.mark.parametrize("size", [50_000, 200_000])
def test_keys_per_task_do_not_grow_with_table_size(spark, size):
    counts_df = grouping.summarise_by_key(spark.range(size), ["id"], copies)
    assert max_partition_fraction(counts_df) * size < 1.1 * ROWS_PER_TASK


@pytest.mark.parametrize("hot", ["7D", "NULL", "IF(id % 2 = 0, 0D, -0D)"])
def test_hot_key_is_aggregated_correctly_without_partition_skew(spark, hot):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        f"IF(id % 3 = 0, {hot}, id DIV 2) AS key"
    )
    assert_same_rows(grouping.summarise_by_key(df, ["key"], copies), copies(df))
    assert (
        max_partition_fraction(grouping.summarise_by_key(df, ["key"], lambda x: x))
        < 0.15
    )


def test_unknown_table_size_falls_back_to_shuffle_partitions(spark):
    df = spark.sparkContext.parallelize([(1,), (2,), (2,)], 1).toDF("key long")
    counts_df = grouping.summarise_by_key(df, ["key"], copies)
    assert counts_df.rdd.getNumPartitions() == shuffle_partitions(spark)
    assert_same_rows(counts_df, [(1, 1), (2, 2)])
