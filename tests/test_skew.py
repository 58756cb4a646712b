"""Test that joins and windows return the same rows for every strategy and avoid partition skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallybridge.operators import joins, skew
from tallybridge.operators.pairing import ColumnPairs, RowPairs, find_unmatched_rows
from tallybridge.operators.repeats import mark_duplicate_keys
from tallybridge.operators.tally import collapse_duplicates, expand_duplicates
from tests.support import (
    assert_same_rows,
    executed_plan,
    max_partition_fraction,
    to_sorted_rows,
)

ROWS = 30_000
PARTITIONS = 12


@pytest.fixture(scope="module")
def wide(spark):
    """A session with broadcast joins and AQE disabled, and enough partitions to expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    return session


@pytest.fixture(params=[2**30, 0], ids=["hashed", "merged"])
def either_strategy(request, monkeypatch):
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", request.param)


def make_skewed_df(session, hot="'hot'"):
    """Build rows where a third have the key ``hot``. Other keys include duplicates and nulls."""
    other_key_expr = "IF(id % 1000 = 1, NULL, STRING(id DIV 2))"
    return session.range(0, ROWS, 1, 4).selectExpr(
        f"IF(id % 3 = 0, {hot}, {other_key_expr}) AS key", "id"
    )


def make_lookup_df(session):
    key_expr = "CASE id WHEN 0 THEN 'hot' WHEN 3 THEN NULL ELSE STRING(id) END AS key"
    return session.range(0, ROWS // 2, 3).selectExpr(key_expr, "id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join_and_is_balanced(wide, either_strategy, how):
    joined_df = joins.lookup_join(
        make_skewed_df(wide), make_lookup_df(wide), ["key"], how
    )
    assert_same_rows(
        joined_df, make_skewed_df(wide).join(make_lookup_df(wide), "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("nulls_equal", [False, True])
def test_lookup_join_handles_null_hot_key(wide, either_strategy, nulls_equal):
    df = make_skewed_df(wide, hot="NULL")
    joined_df = joins.lookup_join(
        df, make_lookup_df(wide), ["key"], nulls_equal=nulls_equal
    )
    values = {value for key, _, value in to_sorted_rows(joined_df) if key is None}
    assert values == {3 if nulls_equal else None}
    assert max_partition_fraction(joined_df) < 0.2


def test_join_strategy_depends_on_lookup_size(spark, wide, monkeypatch):
    def get_join_plan(session):
        return executed_plan(
            joins.lookup_join(make_skewed_df(session), make_lookup_df(session), ["key"])
        )

    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "ShuffledHashJoin" in get_join_plan(low_threshold_session)
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", 1000)
    assert "SortMergeJoin" in get_join_plan(wide)


def test_broadcast_threshold_is_respected_when_other_side_is_much_larger(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    joined_df = joins.lookup_join(
        session.range(10**5), session.range(1000), ["id"], "semi"
    )
    assert "BroadcastHashJoin" not in executed_plan(joined_df)


def test_large_anti_join_shuffles_each_side_once(wide, either_strategy):
    left_df, right_df = (
        wide.range(0, 900, step).selectExpr("STRING(id) AS key") for step in (1, 2)
    )
    assert (
        executed_plan(find_unmatched_rows(left_df, right_df, ["key"])).count("Exchange")
        == 2
    )


def test_high_fanout_key_is_balanced_in_broadcast_join(spark):
    left_df, right_df = (
        spark.range(0, 4000, 1, 1).selectExpr("id DIV 4000 key", f"id AS {n}")
        for n in "ab"
    )
    partition_counts_df = (
        RowPairs(left_df, right_df, ["key"])
        .counted()
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert "BroadcastHashJoin" in executed_plan(partition_counts_df)
    assert sum(sizes) == 4000**2 and max(sizes) < 0.3 * sum(sizes)


def test_skewed_left_join_keeps_each_unmatched_row_once(wide):
    left_df = make_lookup_df(wide)
    right_df = make_skewed_df(wide).selectExpr("key", "id % 2 AS id")
    pairs_df = RowPairs(left_df, right_df, ["key"], keep_unpaired=True).listed(
        lit(True)
    )
    assert_same_rows(pairs_df, left_df.join(right_df, "key", "left"))


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(ValueError, match="same types"):
        joins.lookup_join(
            spark.range(3), spark.range(3).selectExpr("INT(id) AS id"), ["id"]
        )


def test_skew_join_handles_hot_keys_on_either_or_both_sides(wide, either_strategy):
    def make_join_input(side: str):
        key_expr = f"CASE WHEN id < 2500 THEN 'both' WHEN id < 6000 THEN '{side}' ELSE STRING(id) END"
        extra_keys_df = wide.sql("SELECT explode(array('a', 'b')) AS key, -1L AS id")
        return (
            wide.range(7000)
            .selectExpr(f"{key_expr} AS key", "id")
            .union(extra_keys_df)
            .toDF("key", side)
        )

    joined_df = joins.skew_join(make_join_input("a"), make_join_input("b"), ["key"])
    expected_df = make_join_input("a").join(make_join_input("b"), "key")
    assert_same_rows(
        *(df.selectExpr("count(*)", "sum(a * b)") for df in (joined_df, expected_df))
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.25 * sum(sizes)


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_duplicate_keys_are_marked_without_partition_skew(wide, hot):
    rows = to_sorted_rows(make_skewed_df(wide, hot))
    counts = Counter(key for key, _ in rows)
    marked_df = mark_duplicate_keys(make_skewed_df(wide, hot), ["key"])
    assert_same_rows(
        marked_df, [(key, n, key is not None and counts[key] > 1) for key, n in rows]
    )
    assert max_partition_fraction(marked_df) < 0.2


@pytest.mark.parametrize(
    ("keys", "copies"),
    [(1, 200_000), (2000, 300)],
    ids=["one hot key", "every key repeated"],
)
def test_duplicates_are_aggregated_before_join(wide, keys, copies):
    df = wide.range(keys * copies).selectExpr(f"id % {keys} AS key", "'same' AS value")
    pairs_df = RowPairs(df.toDF("key", "was"), df.toDF("key", "now"), ["key"]).counted()
    assert pairs_df.selectExpr("count(*)", "sum(pairs)").first() == (
        keys,
        keys * copies**2,
    )


def test_preaggregation_is_skipped_for_few_duplicates(wide):
    df = wide.range(300_000).selectExpr("greatest(id, 3000) AS key", "'same' AS was")
    pairs = RowPairs(
        df, wide.range(300_000).selectExpr("id AS key", "'x' AS now"), ["key"]
    )
    assert pairs.counted().selectExpr("count(*)", "sum(pairs)").first() == (
        300_000,
        300_000,
    )


def test_all_keys_are_treated_as_frequent_when_limit_is_exceeded(wide, monkeypatch):
    monkeypatch.setattr(skew, "MAX_FREQUENT_KEYS", 0)
    df = wide.range(600_000).selectExpr("id % 200 AS key", "'same' AS was")
    pairs = RowPairs(df, wide.range(200).selectExpr("id AS key", "'x' AS now"), ["key"])
    assert pairs.counted().selectExpr("count(*)", "sum(pairs)").first() == (
        200,
        600_000,
    )


def test_hot_key_rows_are_compared_column_by_column(wide):
    """Joining these tables as whole rows would produce ten billion distinct pairs."""
    df = wide.range(100_000).selectExpr(
        "1 AS key", "STRING(id) AS a", "STRING(id % 2) AS b"
    )
    agreement_df = ColumnPairs(df, df, ["key"], ["a", "b"]).agreement()
    assert_same_rows(
        agreement_df, [("A", 10**10, 10**10 - 10**5, 0), ("B", 10**10, 10**10 // 2, 0)]
    )


def test_expand_reverses_collapse_without_partition_skew(wide):
    df = wide.range(1_200_001).selectExpr("least(id, 3) AS key")
    restored_df = expand_duplicates(collapse_duplicates(df, "copies"), "copies")
    assert_same_rows(
        collapse_duplicates(restored_df, "copies"), collapse_duplicates(df, "copies")
    )
    assert max_partition_fraction(restored_df) < 0.3
