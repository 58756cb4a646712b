"""Find cliques of provable near-duplicates without pairwise comparisons.

Two sets that contain ``a`` and ``b`` of a centre's ``c`` tokens share at least ``a + b - c``
tokens. The overlap required for a match is also a sum of one term per set. Each set can therefore
be tested independently against its half of the bound, and all sets that pass form a clique. The
centre of an oversized cell consists of the tokens found in a majority of its sets, which
approximates the original text that the near-duplicates derive from.

The choice of centre affects only performance. A clique never contains a false positive, and sets
outside it are compared as usual.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from tallybridge.llm import arrays, corpus, tasks
from tallybridge.llm.prefix_filter import required_overlap
from tallybridge.operators.joins import lookup_join


def find_cliques(
    sets_df: DataFrame, oversized_cells_df: DataFrame, percent: int
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``clique`` for each clique member. Cliques are disjoint.

    ``oversized_cells_df`` lists the sets in each oversized ``cell`` and its number of size-bounded
    ``slices``. Each set is tested against its largest cell, whose centre is computed from one slice.
    """
    largest_cell = F.max(struct("slices", col("cell").alias("clique"))).alias("home")
    assignments_df = (
        oversized_cells_df.groupBy("set_id")
        .agg(largest_cell)
        .select("set_id", "home.*")
    )
    assignments_df = corpus.materialize_with_cleanup(assignments_df)
    sets_df = lookup_join(
        sets_df.select("set_id", "copies", "size", "tokens"),
        assignments_df,
        ["set_id"],
        "inner",
    )

    sample_by_clique = sets_df.filter(pmod(xxhash64("set_id"), "slices") == 0).groupBy(
        "clique"
    )
    centres_df = tasks.map_groups(
        sample_by_clique, _majority_centre, "clique long, centre binary"
    )
    sets_df = lookup_join(
        sets_df,
        corpus.materialize_with_cleanup(centres_df),
        ["clique"],
        "inner",
        sampled=assignments_df,
    )
    filter_members = partial(_filter_near_centre, percent)
    return corpus.materialize_with_cleanup(
        tasks.map_batches(
            sets_df, filter_members, "set_id long, copies long, clique long"
        )
    )


def clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return each ``set_id``, its clique's ``root``, and its ``links`` count to other members' rows."""
    agg_exprs = F.min("set_id").alias("root"), F.sum("copies").alias("total")
    totals_df = cliques_df.groupBy("clique").agg(*agg_exprs)
    link_count = (col("total") - col("copies")).alias("links")
    return lookup_join(cliques_df, totals_df, ["clique"], "inner").select(
        "set_id", "root", link_count
    )


def _majority_centre(voters: pa.Table) -> pa.Table:
    tokens, counts = np.unique(
        arrays.from_binary_column(voters["tokens"], np.int64)[0], return_counts=True
    )
    centre = tokens[2 * counts > voters.num_rows].tobytes()
    return pa.table({"clique": voters["clique"][:1], "centre": [centre]})


def _filter_near_centre(percent: int, batches: tasks.Batches) -> tasks.Batches:
    def meets_overlap_bound(size: pa.Scalar, *token_lists: pa.Scalar) -> bool:
        set_tokens, centre = (
            np.frombuffer(tokens.as_py(), np.int64) for tokens in token_lists
        )
        overlap = len(np.intersect1d(set_tokens, centre, assume_unique=True))
        return 2 * overlap - len(centre) >= required_overlap(2 * size.as_py(), percent)

    for batch in batches:
        is_member = pa.array(
            map(meets_overlap_bound, batch["size"], batch["tokens"], batch["centre"]),
            "bool",
        )
        yield batch.select(["set_id", "copies", "clique"]).filter(is_member)
