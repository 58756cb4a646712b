"""Substring deduplication with a sparse suffix array, built by distributed merge sort.

Each task sorts the suffixes that ``suffix_sampling`` selects from its texts and sends them as
front-coded runs to merge nodes, partitioned by their leading bytes. Each node merges its runs with
a loser tree, which also yields the longest common prefix (LCP) of adjacent suffixes, and derives
the duplicates from those. Bytes are compared rather than hashes, so the result is exact.

Both the suffixes per node and the fan-out are bounded, so a large corpus needs several shuffle
levels: with the defaults, one up to about 3 GB, two up to 1.4 TB and three up to 700 TB. Identical
suffixes are reported as soon as they are co-located and only one is forwarded, so even a passage
with billions of copies causes no skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    length,
    octet_length,
    sort_array,
    struct,
    substring,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybridge.llm import arrays, corpus, tasks
from tallybridge.llm.corpus import ROW_KEY
from tallybridge.llm.suffix_runs import encode_run, merge_runs
from tallybridge.llm.suffix_sampling import SuffixSampler
from tallybridge.session import shuffle_partitions

SUFFIXES_PER_NODE = 2**16
MAX_FAN_OUT = 512
# Sets the sampling fraction: a seed that would fill a node is sampled about this many times.
HOT_SEED_SAMPLES = 512

_BATCH_BYTES = 2**20
# A message to a node holds either a run of suffixes or a known duplicate span.
_MESSAGE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "run": pa.binary(),
        "key_id": pa.int64(),
        "row_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    suffixes_per_node: int = SUFFIXES_PER_NODE,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start``
    and exclusive ``end`` in UTF-8 bytes) and ``kept`` (the remaining bytes). ``kept`` is binary
    because a span boundary can fall inside a character.

    All occurrences are removed, including overlapping ones and those within one text, but matches
    never cross documents. Null text is treated as empty. A duplicate row counts as another
    occurrence of its text. The keyword-only arguments bound task memory and do not affect the result.
    """
    if not 16 <= min_bytes <= 4096 or max_fan_out < 2:
        raise ValueError(
            "min_bytes must be from 16 to 4096, and max_fan_out at least 2."
        )
    df = docs.select(
        corpus.doc_id(), corpus.key_id(), corpus.row_hash(), corpus.text_or_empty()
    )
    raw_spans = _find_duplicate_spans(
        df.drop("doc_id"), min_bytes, suffixes_per_node, max_fan_out
    )
    spans = corpus.materialize_with_cleanup(_merge_spans(raw_spans))
    return (
        df.join(spans, ROW_KEY, "left")
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            coalesce("spans", array()).alias("spans"),
            col("text").cast("binary").alias("data"),
        )
        .withColumn("kept", _remove_spans(col("data"), col("spans")))
        .drop("data")
    )


def _find_duplicate_spans(
    df: DataFrame, window: int, per_node: int, max_fan_out: int
) -> DataFrame:
    """Return spans that cover all duplicate windows, at most one per sampled suffix."""
    sampler = SuffixSampler(
        window, _find_hot_seeds(df, SuffixSampler(window), per_node)
    )
    estimated_suffixes = 2 * corpus.total_bytes(df) / (sampler.reach + 2)
    num_nodes = max(math.ceil(estimated_suffixes / per_node), 2)
    num_levels = math.ceil(math.log(num_nodes, max_fan_out))
    num_nodes = max(
        num_nodes, min(shuffle_partitions(df.sparkSession), max_fan_out**num_levels)
    )
    sorter = _MergeSort(
        sampler, per_node, math.ceil(num_nodes ** (1 / num_levels)), num_levels
    )

    # Sort for determinism, so that a retried task sends the same runs to the same nodes.
    df = df.sortWithinPartitions("row_hash", "key_id")
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    messages = tasks.map_batches(df, sorter.form_runs, schema)
    for level in range(1, num_levels + 1):
        messages = tasks.map_groups(
            messages.groupBy("node"), partial(sorter.merge, level), schema
        )
    return messages


def _find_hot_seeds(df: DataFrame, sampler: SuffixSampler, per_node: int) -> np.ndarray:
    """Return hashes of the seeds with enough distinct contexts to fill at least half a node.

    There are at most two per node. They affect only how work is distributed, not the result.
    """

    def hash_batches(batches):
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            for records in sampler.records(batch):
                seeds = sampler.seed_hashes(records)
                contents = sampler.content_hashes(records)
                yield pa.record_batch(
                    {"seed": seeds.view("i8"), "content": contents.view("i8")}
                )

    fraction = min(1.0, HOT_SEED_SAMPLES / per_node)
    hot_seeds = (
        df.sample(fraction, seed=1)
        .mapInArrow(hash_batches, "seed long, content long")
        .groupBy("seed")
        .agg(count_distinct("content").alias("surroundings"))
        .where(col("surroundings") >= fraction * per_node / 2)
    )
    return hot_seeds.toArrow()["seed"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _MergeSort:
    """Executor-side steps of the merge sort. Node ids have ``levels`` digits in base ``fan_out``.

    Each level replaces one digit with the corresponding digit of the suffix's routing hash, so
    every suffix reaches its target node by the last level.
    """

    sampler: SuffixSampler
    per_node: int
    fan_out: int
    levels: int

    def form_runs(self, batches):
        for block in self._blocks(batches):
            node = int(block["row_hash"][0]) + int(block["position"][0])
            yield from self._send(
                block, node % self.fan_out**self.levels, 0
            ).to_batches()

    def merge(self, level: int, messages: pa.Table) -> pa.Table:
        """Merge a node's runs, then forward them or, at the last level, emit duplicate spans."""
        known_spans = messages.filter(messages["run"].is_null())
        runs = messages["run"].drop_null().to_pylist()
        if not runs:
            return known_spans
        records, lcps = merge_runs(runs, self.sampler.dtype)
        if level < self.levels:
            output = self._send(records, messages["node"][0].as_py(), level)
        else:
            backward, forward = self.sampler.matches(records, lcps)
            output = self._spans(
                records[forward > 0], backward[forward > 0], forward[forward > 0]
            )
        return pa.concat_tables([known_spans, output])

    def _blocks(self, batches):
        chunks, size = [], 0
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            for records in self.sampler.records(batch):
                chunks.append(records)
                size += len(records)
                if size >= self.per_node:
                    block = np.concatenate(chunks)
                    chunks = []
                    size = 0
                    yield block
        if size:
            yield np.concatenate(chunks)

    def _send(self, records: np.ndarray, node: int, level: int) -> pa.Table:
        """Build one sorted, deduplicated run per target node, plus spans for duplicate records."""
        # The stable sort takes linear time on merged records, where only ties are out of order.
        records = records.take(
            np.argsort(records.view(f"S{records.itemsize}"), kind="stable")
        )
        is_duplicate = np.zeros(len(records) + 1, bool)
        ties = np.flatnonzero(records["suffix"][1:] == records["suffix"][:-1])
        is_duplicate[ties + 1] = records["before"][ties] == records["before"][ties + 1]
        duplicates = records[is_duplicate[:-1] | is_duplicate[1:]]
        lengths = (
            np.strings.str_len(duplicates[side]) for side in ("before", "suffix")
        )

        stride = self.fan_out**level
        digits = (self.sampler.routes(records) // stride % self.fan_out).astype(
            np.int64
        )
        targets = node + (digits - node // stride % self.fan_out) * stride
        unique_idx = np.flatnonzero(~is_duplicate[:-1])
        unique_idx = unique_idx[np.argsort(targets[unique_idx], kind="stable")]
        starts = arrays.run_starts(targets[unique_idx])
        runs = [
            encode_run(records.take(run)) for run in np.split(unique_idx, starts[1:])
        ]
        return pa.concat_tables(
            [
                _build_messages(node=targets[unique_idx[starts]], run=runs),
                self._spans(duplicates, *lengths),
            ]
        )

    def _spans(
        self, records: np.ndarray, backward: np.ndarray, forward: np.ndarray
    ) -> pa.Table:
        """Build span messages, merging any number of consecutive windows into a single span."""
        order = np.lexsort(
            (records["position"] - backward, records["key_id"], records["row_hash"])
        )
        ids, hashes, positions = (
            records[name][order] for name in (*ROW_KEY, "position")
        )
        starts = positions - backward[order]
        ends = positions + forward[order]
        is_continuation = np.zeros(len(order), bool)
        is_continuation[1:] = (ids[1:] == ids[:-1]) & (hashes[1:] == hashes[:-1])
        is_continuation[1:] &= starts[1:] <= ends[:-1] - self.sampler.window + 1
        first_idx = np.flatnonzero(~is_continuation)
        return _build_messages(
            node=(hashes + starts)[first_idx] % self.fan_out**self.levels,
            key_id=ids[first_idx],
            row_hash=hashes[first_idx],
            start=starts[first_idx],
            end=np.maximum.reduceat(ends, first_idx),
        )


def _build_messages(**columns) -> pa.Table:
    nulls = pa.nulls(len(columns["node"]))
    return pa.table(
        {name: columns.get(name, nulls) for name in _MESSAGE_SCHEMA.names}
    ).cast(_MESSAGE_SCHEMA)


def _merge_spans(raw_spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans into one sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        raw_spans.select(*ROW_KEY, "start", "end")
        .distinct()
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(doc_window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. ``array_join`` needs strings; the casts are lossless."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
