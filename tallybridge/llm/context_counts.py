"""Exact next-byte counts per context, stored in a distributed table.

A gram is a byte n-gram packed into an integer: the most significant byte is the next symbol and the
lower bytes are its context. A context key is a bijective hash of the context's order and all its
bytes, so keys never collide.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, shiftrightunsigned

from tallybridge.llm import arrays, corpus, tasks

# Approximate maximum number of count table rows handled by one lookup task.
ROWS_PER_BUCKET = 500_000


class ContextCounts:
    """Task-local subset of the count table: sorted ``contexts`` with ``sizes`` sorted symbols each."""

    def __init__(
        self,
        contexts: np.ndarray,
        sizes: np.ndarray,
        symbols: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self._contexts = contexts
        self._entries = np.repeat(np.arange(len(contexts)) << 8, sizes) | symbols
        self._before = arrays.lengths_to_offsets(counts)
        self._bounds = self._before[arrays.lengths_to_offsets(sizes)]

    def of_bits(self, grams: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
        """Return 0 and 1 counts per order, gram and bit. All contexts must be in this subset."""
        context_indices = np.searchsorted(
            self._contexts, extract_contexts(grams, orders)
        )
        keys, inverse = np.unique(
            context_indices << 8 | (grams >> 56).astype(np.intp), return_inverse=True
        )
        low = self._bounds[keys >> 8]
        high = self._bounds[(keys >> 8) + 1]
        bit_counts = np.empty((2, len(keys), 8), np.int64)
        # Symbols that share a bit prefix are contiguous, so each successive bit splits the range.
        for bit_index, shift in enumerate(range(7, -1, -1)):
            mid = self._before[
                np.searchsorted(self._entries, (keys >> shift | 1) << shift)
            ]
            bit_counts[0, :, bit_index], bit_counts[1, :, bit_index] = (
                mid - low,
                high - mid,
            )
            is_one = keys >> shift & 1
            low = np.where(is_one, mid, low)
            high = np.where(is_one, high, mid)
        return bit_counts.take(inverse.reshape(context_indices.shape), axis=1)


def extract_contexts(grams: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
    """Return the context key for each order and gram."""
    context_bytes = grams << 8 >> 8
    return arrays.mix64(
        np.stack([(context_bytes >> 56 - 8 * order) * 8 + order for order in orders])
    )


def count_contexts(grams: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Aggregate per-``gram`` counts into a ``count`` per ``context`` and next ``symbol``."""

    def explode_contexts(batches):
        for batch in batches:
            batch_grams = batch["gram"].to_numpy().view(np.uint64)
            common_cols = {
                "symbol": (batch_grams >> 56).astype(np.int16),
                "count": batch["count"],
            }
            for contexts in extract_contexts(batch_grams, tuple(set(orders))):
                yield pa.record_batch(
                    {"context": contexts.view(np.int64)} | common_cols
                )

    contexts_df = tasks.map_batches(
        grams, explode_contexts, "context long, symbol short, count long"
    )
    return corpus.materialize_with_cleanup(
        contexts_df.groupBy("context", "symbol").agg(F.sum("count").alias("count"))
    )


def with_context_counts(
    df: DataFrame,
    num_blocks: int,
    table: DataFrame,
    orders: tuple[int, ...],
    parse_block: Callable[[pa.Table], tuple],
    process_block: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Process each ``block`` of ``df`` (``num_blocks`` in total) with its counts from ``table``.

    ``parse_block`` returns a tuple that starts with the block's grams. ``process_block`` takes the
    block, the grams' ``ContextCounts`` and the unpacked tuple, and returns rows matching ``schema``.

    Nothing is collected or broadcast. Each block requests its distinct contexts from the buckets
    that hold them, so a context shared by all documents costs only one response per block.
    """
    num_buckets = max(num_blocks, math.ceil(table.count() / ROWS_PER_BUCKET))

    def get_distinct_contexts(grams: np.ndarray) -> np.ndarray:
        return arrays.distinct(extract_contexts(grams, orders).ravel())

    def build_requests(block: pa.Table) -> pa.Table:
        contexts = get_distinct_contexts(parse_block(block)[0])
        bucket_ids = ((contexts >> 32) * num_buckets >> 32).astype(np.int64)
        starts = arrays.run_starts(bucket_ids)
        return pa.table(
            {
                "asker": np.full(len(starts), block["block"][0].as_py()),
                "bucket": bucket_ids[starts],
                "contexts": arrays.to_binary_column(
                    contexts, np.append(starts, len(contexts))
                ),
            }
        )

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        tasks.configure_memory_reuse()
        parsed = parse_block(block)
        # Contexts are range-partitioned, so sorting by bucket aligns responses with the contexts.
        responses = responses.sort_by("bucket")
        dtypes = {"sizes": np.uint16, "symbols": np.uint8, "counts": np.int64}
        columns = (
            arrays.from_binary_column(responses[name], dtype)[0]
            for name, dtype in dtypes.items()
        )
        return process_block(
            block, ContextCounts(get_distinct_contexts(parsed[0]), *columns), *parsed
        )

    by_block = df.groupBy("block")
    requests_df = tasks.map_groups(
        by_block, build_requests, "asker long, bucket long, contexts binary"
    )
    bucket_id = shiftright(shiftrightunsigned("context", 32) * num_buckets, 32)
    cogrouped = requests_df.groupBy("bucket").cogroup(
        table.withColumn("bucket", bucket_id).groupBy("bucket")
    )
    responses_df = cogrouped.applyInArrow(
        _lookup_counts,
        "asker long, bucket long, sizes binary, symbols binary, counts binary",
    )
    return by_block.cogroup(responses_df.groupBy("asker")).applyInArrow(
        apply_responses, schema
    )


def _lookup_counts(asked: pa.Table, owned: pa.Table) -> pa.Table:
    """Look up the symbols and counts for each requested context. Unseen contexts have no entries."""
    tasks.configure_memory_reuse()
    contexts, request_offsets = arrays.from_binary_column(asked["contexts"], np.uint64)
    bucket_contexts = owned["context"].to_numpy().view(np.uint64)
    symbols = owned["symbol"].to_numpy()
    sort_indices = np.lexsort((symbols, bucket_contexts))
    starts = np.searchsorted(bucket_contexts[sort_indices], contexts)
    sizes = np.searchsorted(bucket_contexts[sort_indices], contexts, "right") - starts
    entry_indices = sort_indices[arrays.concat_ranges(starts, sizes)]
    response_offsets = arrays.lengths_to_offsets(sizes)[request_offsets]
    return pa.table(
        {
            "asker": asked["asker"],
            "bucket": asked["bucket"],
            "sizes": arrays.to_binary_column(sizes.astype(np.uint16), request_offsets),
            "symbols": arrays.to_binary_column(
                symbols.astype(np.uint8)[entry_indices], response_offsets
            ),
            "counts": arrays.to_binary_column(
                owned["count"].to_numpy()[entry_indices], response_offsets
            ),
        }
    )
