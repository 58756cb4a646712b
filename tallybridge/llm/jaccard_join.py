"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and sort each document's shingles by ascending frequency. A
   document whose prefix contains only unique shingles cannot match, which prunes most of a corpus.
   Matching documents that differ only in unique shingles are collapsed into one set.
2. Join sets on their prefix shingles. Sets that share a shingle are grouped in a cell keyed by
   their smallest set id, so near-duplicates land in one cell instead of one per shingle.
3. In an oversized cell, ``cliques`` verifies in bulk all pairs of sets close to the cell's centre.
4. Partition the remaining pairs into tiles of bounded size. ``prefix_filter`` verifies each pair in
   exactly one tile and returns link counts and a spanning forest, so pairs are never materialized.
5. Merge the cliques and the forests of all tiles into connected components.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallybridge.llm import arrays, corpus, tasks
from tallybridge.llm.cliques import clique_links, find_cliques
from tallybridge.llm.counting import with_corpus_counts
from tallybridge.llm.prefix_filter import link_tile, required_overlap, prefix_lengths
from tallybridge.operators.components import find_representatives
from tallybridge.operators.frames import sum_columns, union_all
from tallybridge.operators.joins import lookup_join
from tallybridge.sources.scratch import materialize

# Target shingle count and approximate maximum set count for each slice of an oversized cell.
SHINGLES_PER_SLICE = 400_000
SETS_PER_SLICE = 512
# A token is a frequency bucket followed by this many bits of the shingle's hash.
HASH_BITS = 56


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    is treated as a single shingle. Shingles are compared on ``HASH_BITS`` bits of their hash.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component), ``n_links`` (the number of other rows linked to it), ``is_first``
    (whether it has that smallest id) and ``row_hash``.

    Null text and text without words are never linked. Duplicate rows are linked like any other
    copies and share ``is_first``. ``component_id`` is null only if all ids in the component are.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("Shingles need a word, and min_percent must be from 1 to 100.")
    shingled_docs = corpus.materialize_with_cleanup(
        with_corpus_counts(
            docs.select(
                corpus.doc_id(),
                corpus.row_hash(),
                corpus.text(),
                lit(True).alias("is_counted"),
            ),
            partial(_shingle_sets, shingle_words),
            partial(_build_prefixes, min_percent),
            "doc_id long, row_hash long, size long, digest binary, prefix array<long>, "
            "tokens binary",
            upper_bounds=True,
        )
    )
    candidates = shingled_docs.filter("digest IS NOT NULL")
    sets = corpus.materialize_with_cleanup(
        candidates.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(expr("struct(doc_id IS NULL AS is_last, doc_id, row_hash)")).alias(
                "first"
            ),
            *(first(name).alias(name) for name in ("size", "prefix", "tokens")),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    forests = _build_spanning_forests(sets, min_percent, sets_per_slice)

    candidate_keys = candidates.select("doc_id", "row_hash", "size", "digest")
    linked = lookup_join(
        candidate_keys, _connected_components(sets, forests), ["digest"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "n_links",
        "first.doc_id <=> doc_id AND first.row_hash = row_hash AS is_first",
        "row_hash",
    )
    singletons = shingled_docs.filter("digest IS NULL")
    return linked.union(
        singletons.selectExpr("doc_id", "size", "doc_id", "0L", "true", "row_hash")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all columns unchanged."""
    duplicates = near_duplicates(docs, shingle_words, min_percent).filter(
        "NOT is_first"
    )
    return corpus.exclude_rows(docs, duplicates, once=True)


def _shingle_sets(shingle_words: int, block: pa.Table) -> arrays.Ragged:
    words, offsets = arrays.word_hashes(block["text"])
    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.insert(words, np.repeat(offsets[1:], shingle_words), 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for pos in range(shingle_words):
        shingles = shingles * arrays.GOLDEN_RATIO_64 + padded[pos : pos + len(shingles)]
    shingles = arrays.mix64(shingles) >> (64 - HASH_BITS) << (64 - HASH_BITS)

    lengths = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - shingle_words + 1, lengths > 0)
    sets = [arrays.distinct(shingles[start:end]) for start, end in zip(starts, ends)]
    return np.concatenate(sets), arrays.lengths_to_offsets(
        [len(hashes) for hashes in sets]
    )


def _build_prefixes(
    percent: int, block: pa.Table, sets: arrays.Ragged, counts: np.ndarray
) -> pa.Table:
    """Return each row's set size, plus its digest, prefix and tokens if it is a match candidate."""
    shingles, offsets = sets
    sizes = np.diff(offsets)
    lengths = prefix_lengths(sizes, arrays.row_sums(counts > 1, offsets), percent)
    digests, prefixes, tokens = ([None] * block.num_rows for _ in range(3))
    for row in np.flatnonzero(lengths):
        hashes, freqs = (
            values[offsets[row] : offsets[row + 1]] for values in (shingles, counts)
        )
        buckets = np.minimum(3 * np.log2(freqs), 127).astype(np.int64)
        ordered = (buckets << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64))[
            freqs > 1
        ]
        ordered.sort()
        # Sets with the same size and non-unique tokens have the same matches. Treat them as copies
        # if those tokens alone meet the required overlap.
        can_collapse = len(ordered) >= required_overlap(2 * len(hashes), percent)
        dedup_key = np.append(ordered, len(hashes)) if can_collapse else hashes
        digests[row] = hashlib.sha256(dedup_key).digest()[:16]
        prefixes[row], tokens[row] = ordered[: lengths[row]], ordered.tobytes()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row_hash": block["row_hash"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(tokens, pa.binary()),
        }
    )


def _build_spanning_forests(
    sets: DataFrame, percent: int, sets_per_slice: int
) -> DataFrame:
    """Return a ``root`` and a ``links`` count for each linked ``set_id`` in each tile or clique."""
    members = _cell_members(sets)
    num_slices = _slice_count(count("*"), F.sum("size"), sets_per_slice).alias("slices")
    oversized_cells = materialize(
        members.groupBy("cell").agg(num_slices).filter("slices > 1")
    )
    cliques = find_cliques(
        sets, lookup_join(members, oversized_cells, ["cell"], "inner"), percent
    )

    members = lookup_join(members, cliques.drop("copies"), ["set_id"])
    tiles = _tiles(members, sets, sets_per_slice).groupBy("cell", "low", "high")
    link_fn = partial(link_tile, percent=percent)
    tile_links = tasks.map_groups(tiles, link_fn, "set_id long, root long, links long")
    return corpus.materialize_with_cleanup(tile_links.union(clique_links(cliques)))


def _cell_members(sets: DataFrame) -> DataFrame:
    """Return the sets in each ``cell``, with the prefix positions ``owned`` by that cell."""
    postings = sets.select(
        "set_id", "size", posexplode("prefix").alias("place", "token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("set_id").alias("cell"), count("*").alias("sets")
    )
    cells = materialize(token_stats.filter("sets > 1").drop("sets"))
    by_member = lookup_join(postings, cells, ["token"], "inner").groupBy(
        "cell", "set_id", "size"
    )
    return corpus.materialize_with_cleanup(
        by_member.agg(collect_list("place").alias("owned"))
    )


def _slice_count(sets: Column, shingles: Column, sets_per_slice: int) -> Column:
    return least(
        ceil(greatest(sets / sets_per_slice, shingles / SHINGLES_PER_SLICE)), sets
    )


def _plan_cell_layouts(members: DataFrame, sets_per_slice: int) -> DataFrame:
    """Plan the slices of each cell that contains a clique or needs more than one tile.

    The largest clique, ``core``, is split into ``inner`` slices and the rest into ``outer`` slices.
    """
    clique_stats = members.groupBy("cell", "clique").agg(
        count("*").alias("sets"), F.sum("size").alias("shingles")
    )
    largest = F.max(when(isnotnull("clique"), struct("sets", "shingles", "clique")))
    cells = clique_stats.groupBy("cell").agg(
        largest.alias("main"), *sum_columns("sets", "shingles")
    )
    inner_counts = [
        coalesce(f"main.{metric}", lit(0)) for metric in ("sets", "shingles")
    ]
    outer_counts = col("sets") - inner_counts[0], col("shingles") - inner_counts[1]
    layouts = cells.select(
        "cell",
        col("main.clique").alias("core"),
        _slice_count(*inner_counts, sets_per_slice).alias("inner"),
        _slice_count(*outer_counts, sets_per_slice).alias("outer"),
    )
    return materialize(layouts.filter((col("inner") > 0) | (col("outer") > 1)))


def _tiles(members: DataFrame, sets: DataFrame, sets_per_slice: int) -> DataFrame:
    """Explode members into one row per tile (pair of slices), skipping pairs of core slices."""
    inner = col("inner")
    outer = col("outer")
    in_core = col("clique") == col("core")
    set_hash = xxhash64("set_id")
    slice_id = when(in_core, outer + pmod(set_hash, inner)).otherwise(
        pmod(set_hash, outer)
    )
    paired_slices = sequence(lit(0), when(in_core, outer).otherwise(outer + inner) - 1)
    return (
        lookup_join(members, _plan_cell_layouts(members, sets_per_slice), ["cell"])
        .fillna({"inner": 0, "outer": 1})
        .filter(outer > 0)
        .join(sets.select("set_id", "copies", "tokens"), "set_id")
        .withColumn("slice", slice_id)
        .withColumn("opposite", explode(paired_slices))
        .withColumns(
            {"low": least("slice", "opposite"), "high": greatest("slice", "opposite")}
        )
        .drop("core", "inner", "outer", "opposite")
    )


def _connected_components(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Map each set's ``digest`` to its component's ``first`` row and its ``n_links`` per copy."""
    roots = find_representatives(
        forests.selectExpr("set_id a", "root b"), link_count=forests.count()
    )
    set_attributes = [
        sets.selectExpr("set_id", "digest", "first", "copies - 1 AS links"),
        forests.select("set_id", "links"),
        roots.toDF("set_id", "component"),
    ]
    agg_exprs = (
        "max(digest) AS digest",
        "max(first) AS first",
        "nvl(max(component), set_id) AS component",
        "sum(links) AS n_links",
    )
    members = (
        union_all(set_attributes, fill_missing=True)
        .groupBy("set_id")
        .agg(*map(expr, agg_exprs))
    )
    members = materialize(members)
    first_rows = members.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(members.drop("first"), first_rows, ["component"])
