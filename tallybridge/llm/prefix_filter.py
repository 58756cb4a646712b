"""Find matching pairs in one tile of a set-similarity join, following PPJoin+ (Xiao et al., 2008).

A set is represented by its ``size`` and its non-unique ``tokens``, rarest first. Two sets that meet
the similarity threshold must share a prefix token. Each candidate pair is considered only for its
first shared token, and must pass length, positional and suffix filters before it is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallybridge.llm import arrays

# Number of times the suffix filter bisects each set.
SUFFIX_DEPTH = 3

_NO_CLIQUE = -1


def prefix_lengths(
    sizes: np.ndarray, token_counts: np.ndarray, percent: int
) -> np.ndarray:
    """Return how many of each set's non-unique tokens are in its prefix (unique ones sort first)."""
    return np.where(
        sizes > 0, np.maximum(token_counts - (percent * sizes + 99) // 100 + 1, 0), 0
    )


def required_overlap(summed_sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum number of tokens that two sets must share to be linked."""
    return -(-percent * summed_sizes // (100 + percent))


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the component ``root`` and ``links`` count of each linked ``set_id`` within a tile.

    A tile either self-joins one ``slice`` or joins its ``low`` slice to its ``high`` slice. Each
    link is weighted by the matching set's ``copies``. Links within a ``clique`` are already known
    and are skipped.
    """
    tile = tile.sort_by([("slice", "ascending"), ("set_id", "ascending")])
    sets = _IndexedSets(tile, percent)
    copies = tile["copies"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    low_count = int(
        np.searchsorted(tile["slice"].to_numpy(), tile["low"][0].as_py(), "right")
    )

    links = np.zeros(tile.num_rows, np.int64)
    root = np.arange(tile.num_rows)
    for probe in range(1 if is_diagonal else low_count, tile.num_rows):
        matches = sets.partners(probe, min(probe, low_count))
        if len(matches):
            links[matches] += copies[probe]
            links[probe] += copies[matches].sum()
            should_merge = np.zeros(tile.num_rows, bool)
            should_merge[root[matches]] = should_merge[probe] = True
            root[should_merge[root]] = should_merge.argmax()
    ids, linked = tile["set_id"].to_numpy(), links > 0
    return pa.table(
        {"set_id": ids[linked], "root": ids[root[linked]], "links": links[linked]}
    )


class _IndexedSets:
    """A tile's sets with an inverted index of their prefixes. An entry is one token of one set."""

    def __init__(self, tile: pa.Table, percent: int) -> None:
        self.percent, self.count = percent, tile.num_rows
        self.sizes = tile["size"].to_numpy()
        self.owned = tile["owned"].combine_chunks()
        self.cliques = tile["clique"].fill_null(_NO_CLIQUE).to_numpy()
        tokens, self.offsets = arrays.from_binary_column(tile["tokens"], np.int64)
        distinct, self.tokens = np.unique(tokens, return_inverse=True)
        self.universe, token_counts = len(distinct), np.diff(self.offsets)
        self.set_of = np.repeat(np.arange(self.count), token_counts)
        self.by_set = self.set_of * self.universe + self.tokens
        self.prefixes = prefix_lengths(self.sizes, token_counts, percent)
        entries = arrays.concat_ranges(self.offsets[:-1], self.prefixes)
        self.postings = entries[np.argsort(self.tokens[entries], kind="stable")]
        self.by_token = (
            self.tokens[self.postings] * self.count + self.set_of[self.postings]
        )
        self.is_probed = np.zeros(self.universe, bool)

    def partners(self, probe: int, limit: int) -> np.ndarray:
        """Return the set indices below ``limit`` that match ``probe``, for pairs this tile owns."""
        probe_tokens = self.tokens[self.offsets[probe] : self.offsets[probe + 1]]
        entries, positions = self._first_meetings(
            probe_tokens[: self.prefixes[probe]], limit
        )
        candidates = self.set_of[entries]
        size = self.sizes[probe]
        sizes = self.sizes[candidates]
        min_overlap = required_overlap(size + sizes, self.percent)

        is_owned = np.zeros(self.prefixes[probe], bool)
        is_owned[self.owned[probe].values.to_numpy()] = True
        outside_clique = (self.cliques[candidates] != self.cliques[probe]) | (
            self.cliques[probe] == _NO_CLIQUE
        )
        length_ok = 100 * np.minimum(size, sizes) >= self.percent * np.maximum(
            size, sizes
        )
        position_ok = (
            np.minimum(
                len(probe_tokens) - positions, self.offsets[candidates + 1] - entries
            )
            >= min_overlap
        )
        passing = np.flatnonzero(
            is_owned[positions] & outside_clique & length_ok & position_ok
        )
        if len(passing):
            passing = passing[
                self._suffix_bounds(probe_tokens, entries[passing], positions[passing])
                >= min_overlap[passing]
            ]
            passing = passing[
                self._overlaps(probe_tokens, entries[passing]) >= min_overlap[passing]
            ]
        return candidates[passing]

    def _first_meetings(
        self, prefix: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry and position in ``prefix`` of each candidate's first shared token."""
        starts = np.searchsorted(self.by_token, prefix * self.count)
        lengths = np.searchsorted(self.by_token, prefix * self.count + limit) - starts
        hits = self.postings[arrays.concat_ranges(starts, lengths)]
        first_hits = np.full(limit, len(self.tokens))
        np.minimum.at(first_hits, self.set_of[hits], hits)
        entries = first_hits[first_hits < len(self.tokens)]
        return entries, np.searchsorted(prefix, self.tokens[entries])

    def _suffix_bounds(
        self, probe_tokens: np.ndarray, entries: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap: split both suffixes at the same pivots and sum the smaller lengths."""
        splits = np.arange(2**SUFFIX_DEPTH + 1) * len(probe_tokens) >> SUFFIX_DEPTH
        pivots = np.append(probe_tokens[splits[:-1]], probe_tokens[-1] + 1)
        candidate_splits = np.searchsorted(
            self.by_set, self.set_of[entries, None] * self.universe + pivots
        )
        candidate_lengths = np.diff(np.maximum(candidate_splits, entries[:, None]))
        probe_lengths = np.diff(np.maximum(splits, positions[:, None]))
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)

    def _overlaps(self, probe_tokens: np.ndarray, entries: np.ndarray) -> np.ndarray:
        lengths = self.offsets[self.set_of[entries] + 1] - entries
        self.is_probed[probe_tokens] = True
        is_shared = self.is_probed[self.tokens[arrays.concat_ranges(entries, lengths)]]
        self.is_probed[probe_tokens] = False
        return arrays.row_sums(is_shared, arrays.lengths_to_offsets(lengths))
