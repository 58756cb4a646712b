"""Tests that shards are balanced, contiguously numbered and co-locate similar documents."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tallybridge.llm import queries
from tallybridge.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import documents, ids_and_texts, odd_rows
from tests.support import assert_same_rows


def shard_bytes(assignment_df, rows) -> Counter:
    """Validate row sizes, checksums and slot numbering, then return the total bytes per shard."""
    actual = assignment_df.collect()
    sizes = Counter()
    slots = defaultdict(list)
    ids, texts = ids_and_texts(rows)
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 16, crc32(data)) for doc_id, data in zip(ids, encoded)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for row in actual:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )
    return sizes


def test_sample_is_balanced_across_forty_shards(spark, sample_dir, sample_rows):
    assignment_df = queries.document_shards(spark, sample_dir)
    sizes = shard_bytes(assignment_df, sample_rows)
    max_doc_bytes = max(len(row["text"].encode()) for row in sample_rows)
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sizes.total() / 40) <= max_doc_bytes for size in sizes.values()
    )
    groups_df = assignment_df.groupBy("text_crc32").agg(
        F.sum("size"), count_distinct("shard")
    )
    assert all(
        shards == 1 for _, size, shards in groups_df.collect() if size <= max_doc_bytes
    )


def test_edge_case_rows_round_trip_through_shards_of_target_size(
    spark, odd_docs, tmp_path
):
    nonfinite = when(col("doc_id") == 1, float("nan")).when(
        col("doc_id") == 2, float("inf")
    )
    assignment_df = assign_shards(
        odd_docs, ["lang", "doc_id", nonfinite], target_bytes=100_000
    )
    sizes = shard_bytes(assignment_df, odd_rows())
    assert 1 < len(sizes) and max(sizes) < sizes.total() / 100_000
    write_shards(odd_docs, assignment_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc.*"), odd_docs
    )


def test_splits_on_widest_dimension_and_divides_oversized_groups(spark):
    rows = [
        (n, "same text", "de" if n % 2 else "fr", f"site {n % 4 // 2}")
        for n in range(800)
    ]
    assignment_df = assign_shards(documents(spark, rows), ["lang", "source"], shards=8)
    assert set(shard_bytes(assignment_df, rows).values()) == {100 * 25}
    assert assignment_df.select("shard", col("doc_id") % 4).distinct().count() == 8


@pytest.mark.parametrize(
    "sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 10}]
)
def test_requires_either_shard_count_or_target_size(no_docs, sizes):
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_docs, ["lang"], **sizes)
