"""Cluster linked records into connected components by iterative graph contraction.

Each iteration splits the edges into chunks of bounded size. Within a chunk, every node is assigned
a root: the lowest-ranked node reachable in that chunk. A node with different roots in different
chunks creates edges between those roots, and only these edges enter the next iteration. Ranks are
rehashed each time, so the graph is expected to shrink by a constant factor whatever its shape, and
a chain takes a logarithmic number of iterations (Lacki, Mirrokni and Wlodarczyk, "Connected
Components at Scale via Local Contractions", 2018). Each iteration is written to shared storage.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, row_number

from tallybridge.operators.joins import lookup_join
from tallybridge.operators.tally import pick_per_key
from tallybridge.sources.scratch import materialize

# Approximate maximum number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each linked ``node``'s cluster, given edges in the non-null columns ``a`` and ``b``.

    ``cluster_id`` is the cluster's smallest node and ``cluster_size`` is its node count.
    Self-loops are ignored.
    """
    representatives = find_representatives(edges, links_per_chunk)
    cluster_stats = pick_per_key(
        representatives,
        ["to"],
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(representatives, cluster_stats, ["to"], "inner").drop("to")


def find_representatives(
    edges: DataFrame,
    links_per_chunk: int = LINKS_PER_CHUNK,
    link_count: int | None = None,
) -> DataFrame:
    """Map each linked ``node`` to its component's representative node, in column ``to``.

    Fuller chunks contract further, so partitions are coalesced as the edge count drops. Pass
    ``link_count``, if it is cheap to compute, to coalesce the first iteration too.
    """
    # Each node has one row per chunk in this window, regardless of its degree.
    node_window = Window.partitionBy(F.hash("node"), "node").orderBy("rank", "root")
    edges = edges.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    mappings = []
    for seed in count():
        edges = edges.distinct()
        if link_count:
            edges = edges.coalesce(math.ceil(2 * link_count / links_per_chunk))
        contracted = materialize(
            _roots_within_chunks(edges, seed, links_per_chunk)
            .select(
                "node",
                "root",
                first("root").over(node_window).alias("to"),
                (row_number().over(node_window) == 1).alias("is_move"),
            )
            .filter("is_move OR root != to")
        )
        mappings.append(contracted.filter("is_move").select("node", "to"))
        edges = contracted.filter("NOT is_move").selectExpr("root AS a", "to AS b")
        if not (link_count := edges.count()):
            break

    representatives = mappings.pop()
    while mappings:
        joined = lookup_join(
            mappings.pop(), representatives.toDF("to", "final"), ["to"]
        )
        representatives = materialize(joined.selectExpr("node", "nvl(final, to) AS to"))
    return representatives


def _roots_within_chunks(
    edges: DataFrame, seed: int, links_per_chunk: int
) -> DataFrame:
    """Find the lowest-ranked ``root`` reachable from each ``node`` within each chunk of edges."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        def find_roots(chunk):
            # Index the chunk's nodes from 0 in rank order.
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [table["rank_a"], table["rank_b"]]
            )
            rank_order = np.argsort(ranks)
            a, b = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)

            # Union-find: merge each edge's higher root into its lower until no edge joins two roots.
            root = np.arange(len(ranks))
            while len(a):
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(root[root], root):
                    root = root[root]
                roots_differ = root[a] != root[b]
                a = root[a[roots_differ]]
                b = root[b[roots_differ]]
            nodes = endpoints.dictionary.take(rank_order)
            columns = {
                "node": nodes,
                "root": nodes.take(root),
                "rank": ranks[rank_order][root],
            }
            return pa.table(columns).to_batches(max_chunksize=65_536)

        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            n_rows += batch.num_rows
            if n_rows >= links_per_chunk:
                yield from find_roots(chunk)
                chunk, n_rows = [], 0
        if n_rows:
            yield from find_roots(chunk)

    node_type = dict(edges.dtypes)["a"]
    ranked_edges = edges.selectExpr(
        "*", *(f"xxhash64({c}, {seed}) AS rank_{c}" for c in "ab")
    )
    # Sort so that a task retried after executor loss produces the same chunks.
    sorted_edges = ranked_edges.sortWithinPartitions("rank_a", "a", "b")
    return sorted_edges.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}, rank long"
    )
