"""Corpus-wide counting of high-cardinality features that far outnumber the documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tallybridge.llm import arrays, tasks
from tallybridge.llm.corpus import total_bytes
from tallybridge.session import coalesce_summary

# Approximate number of text bytes a task processes at a time.
BLOCK_BYTES = 3 * 2**20
# Number of independently aggregated slices in a count table.
TABLE_SLICES = 64


def with_corpus_counts(
    docs: DataFrame,
    extract_features: Callable[[pa.Table], arrays.Ragged],
    process_block: Callable[[pa.Table, arrays.Ragged, np.ndarray], pa.Table],
    schema: str,
    *,
    upper_bounds: bool = False,
) -> DataFrame:
    """Look up the frequency of each document's features across all rows marked ``is_counted``.

    ``extract_features`` returns the features of a block of rows as 64-bit hashes. ``process_block``
    receives the block, its features and their counts, and returns rows matching ``schema``.

    Nothing is broadcast, so feature cardinality is unbounded. The texts are shuffled once, into
    blocks by ``row_hash``. Each block sends its distinct features to their hash buckets and
    receives the totals, so a feature shared by all documents costs one entry per block. With
    ``upper_bounds``, only half of each hash is sent. Collisions then inflate a few counts, but
    consistently for all documents.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(total_bytes(docs) / BLOCK_BYTES))
    key_type = np.uint32 if upper_bounds else np.uint64

    def count_block_features(block: pa.Table) -> pa.Table:
        hashes, offsets = extract_features(block)
        keys, counts = np.unique(hashes, return_counts=True)
        excluded_hashes = hashes[
            np.repeat(~block["is_counted"].to_numpy(), np.diff(offsets))
        ]
        excluded_hashes, excluded_counts = np.unique(
            excluded_hashes, return_counts=True
        )
        counts[np.searchsorted(keys, excluded_hashes)] -= excluded_counts
        buckets = ((keys >> 32) * num_blocks >> 32).astype(np.int64)
        starts = arrays.run_starts(buckets)
        bucket_offsets = np.append(starts, len(keys))
        lookup_keys = (keys >> 8).astype(key_type) if upper_bounds else keys
        return pa.table(
            {
                "asker": np.full(len(starts), block["block"][0].as_py()),
                "bucket": buckets[starts],
                "keys": arrays.to_binary_column(lookup_keys, bucket_offsets),
                "counts": arrays.to_binary_column(
                    counts.astype(np.uint32), bucket_offsets
                ),
            }
        )

    def sum_bucket_counts(bucket: pa.Table) -> pa.Table:
        keys, offsets = arrays.from_binary_column(bucket["keys"], key_type)
        counts, _ = arrays.from_binary_column(bucket["counts"], np.uint32)
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = arrays.to_binary_column(
            np.bincount(key_indices, counts).astype(np.int64)[key_indices], offsets
        )
        return bucket.select(["asker", "bucket"]).append_column("totals", totals)

    def apply_totals(block: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        tasks.configure_memory_reuse()
        features = extract_features(block)
        totals = np.zeros(0, np.int64)
        if bucket_totals.num_rows:
            # Buckets are hash ranges, so sorting by bucket aligns the totals with the sorted hashes.
            totals, _ = arrays.from_binary_column(
                bucket_totals.sort_by("bucket")["totals"], np.int64
            )
        return process_block(
            block, features, totals[np.unique(features[0], return_inverse=True)[1]]
        )

    by_block = docs.withColumn("block", pmod("row_hash", lit(num_blocks))).groupBy(
        "block"
    )
    partial_counts_df = tasks.map_groups(
        by_block,
        count_block_features,
        "asker long, bucket long, keys binary, counts binary",
    )
    by_bucket = partial_counts_df.groupBy("bucket")
    totals_df = tasks.map_groups(
        by_bucket, sum_bucket_counts, "asker long, bucket long, totals binary"
    )
    return by_block.cogroup(totals_df.groupBy("asker")).applyInArrow(
        apply_totals, schema
    )


def aggregate_count_table(
    df: DataFrame,
    size: int,
    update_counts: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Build a table of ``size`` counters by applying ``update_counts`` to every batch of ``df``.

    Each task fills a partial table. Executors sum these by slice, so only one table is collected.
    """
    slice_width = math.ceil(size / TABLE_SLICES)

    def compress_counters(counters: np.ndarray) -> bytes:
        return pa.compress(counters, "zstd", asbytes=True)

    def decompress_counters(data: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, 8 * slice_width, "zstd"), np.int64)

    def count_partition(batches):
        table = np.zeros((TABLE_SLICES, slice_width), np.int64)
        for batch in batches:
            update_counts(batch, table.reshape(-1)[:size])
        nonzero_slices = np.flatnonzero(table.any(axis=1))
        counters = pa.array(
            [compress_counters(table[slice_id]) for slice_id in nonzero_slices],
            pa.binary(),
        )
        yield pa.record_batch({"slice": nonzero_slices, "counters": counters})

    def sum_slice_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slice_width, np.int64)
        for batch in batches:
            for counters in batch["counters"]:
                total += decompress_counters(counters.as_py())
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "counters": [compress_counters(total)]}
        )

    schema = "slice long, counters binary"
    table = np.zeros((TABLE_SLICES, slice_width), np.int64)
    slices_df = (
        tasks.map_batches(df, count_partition, schema)
        .groupBy("slice")
        .applyInArrow(sum_slice_counts, schema)
    )
    for slice_id, counters in coalesce_summary(slices_df).collect():
        table[slice_id] = decompress_counters(counters)
    return table.reshape(-1)[:size]
