"""Minimizer-based suffix sampling, and duplicate detection over the sorted suffixes.

A window is a substring of the minimum duplicate length. Each window selects the suffix within it
whose leading bytes have the smallest hash (its minimizer), so identical windows select
corresponding suffixes regardless of position. Adjacent windows usually select the same one, so
about one suffix in 85 is sampled for 200-byte windows. Each suffix stores only the context that its
windows cover. A window is a duplicate if and only if its suffix matches another for a full window
length, counting forward and backward matches together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallybridge.llm import arrays
from tallybridge.llm.suffix_runs import byte_matrix, common_prefix_lengths, record_type

# Text is scanned in chunks whose offsets fit in the low 16 bits of a 32-bit integer.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for windows of ``window`` bytes.

    Suffixes can match only if their first ``seed`` bytes do, and must then go to the same task.
    ``crowded`` holds the hashes of hot seeds, which have too many distinct contexts for one task.
    Their suffixes are emitted once per window, so only identical records need to be co-located.
    """

    window: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @property
    def seed(self) -> int:
        return max(8, self.window // 6)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its sampled suffix."""
        return self.window - self.seed

    @property
    def dtype(self) -> np.dtype:
        return record_type(self.window, self.reach)

    def records(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the sampled suffix records of a batch's texts, in chunks of bounded size."""
        data, offsets = arrays.from_binary_column(batch["text"])
        # UTF-8 never uses the highest byte values, so adding one reserves zero for padding.
        padding = np.zeros(self.window, np.uint8)
        data = np.concatenate([padding, np.minimum(data, 254) + np.uint8(1), padding])
        offsets = offsets + self.window
        words = arrays.sliding_uint64(data)
        suffix_view, before_view = (
            sliding_window_view(data, n) for n in (self.window, self.reach)
        )
        masks = np.tri(self.window + 1, self.window, -1, np.uint8) * np.uint8(255)

        stop = offsets[-1] - self.window + 1
        for low in range(self.window, stop, _CHUNK_SIZE - self.reach):
            high = min(low + _CHUNK_SIZE - self.reach, stop)
            pos, first, last = self._picks(words, offsets, low, high)
            if len(self.crowded):
                seeds = _hash_rows(suffix_view[pos][:, : self.seed])
                is_hot = np.isin(seeds, self.crowded)
                copies = np.where(is_hot, last - first + 1, 1)
                pos = np.repeat(pos, copies)
                first = arrays.concat_ranges(first, copies)
                last = np.where(
                    np.repeat(is_hot, copies), first, np.repeat(last, copies)
                )
            records = np.empty(len(pos), self.dtype)
            byte_matrix(records["suffix"])[:] = (
                suffix_view[pos] & masks[last + self.window - pos]
            )
            before = before_view[pos - self.reach][:, ::-1]
            byte_matrix(records["before"])[:] = (
                before & masks[pos - first, : self.reach]
            )
            row_idx = np.searchsorted(offsets, pos, "right") - 1
            records["position"] = pos - offsets[row_idx]
            for name in ("key_id", "row_hash"):
                records[name] = batch[name].to_numpy()[row_idx]
            yield records

    def seed_hashes(self, records: np.ndarray) -> np.ndarray:
        return _hash_rows(byte_matrix(records["suffix"])[:, : self.seed])

    def content_hashes(self, records: np.ndarray) -> np.ndarray:
        return _hash_rows(byte_matrix(records)[:, : self.window + self.reach])

    def routes(self, records: np.ndarray) -> np.ndarray:
        """Return routing hashes, which are equal for any two records that can match."""
        hashes = self.seed_hashes(records)
        is_hot = np.isin(hashes, self.crowded)
        hashes[is_hot] = self.content_hashes(records[is_hot])
        return hashes

    def matches(
        self, records: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far duplicate windows extend backward and forward from each sorted suffix.

        ``lcps`` holds each suffix's longest common prefix (LCP) with the previous one, in bytes.
        LCP intervals are visited top-down, shortest prefix first. Within an interval, sorting by
        the preceding bytes makes the suffixes with the longest backward match adjacent.
        """
        backward, forward = np.zeros((2, len(records)), np.int32)
        link_lcps = np.where(lcps >= self.seed, lcps, 0)
        active = _linked_positions(link_lcps)
        link_lcps = link_lcps[active]
        before = records["before"]
        rank = np.zeros(len(records), np.int64)
        rank[active[np.argsort(before[active])]] = np.arange(len(active))
        while len(active):
            interval_ids = np.cumsum(link_lcps == 0) - 1
            linked_idx = np.flatnonzero(link_lcps)
            lengths = np.where(link_lcps > 0, link_lcps, self.window)
            depth = np.minimum.reduceat(lengths, np.flatnonzero(link_lcps == 0))[
                interval_ids
            ]
            order = active[np.lexsort((rank[active], interval_ids))]
            pair = order[linked_idx - 1], order[linked_idx]
            before_lcps = common_prefix_lengths(before[pair[0]], before[pair[1]])
            is_match = before_lcps + depth[linked_idx] >= self.window
            for idx in pair:
                backward[idx[is_match]] = np.maximum(
                    backward[idx[is_match]], before_lcps[is_match]
                )
                forward[idx[is_match]] = depth[linked_idx][is_match]
            link_lcps[link_lcps == depth] = 0
            remaining = _linked_positions(link_lcps)
            active = active[remaining]
            link_lcps = link_lcps[remaining]
        return backward, forward

    def _picks(
        self, words: np.ndarray, offsets: np.ndarray, low: int, high: int
    ) -> tuple:
        """Select the minimizers of the windows that start in ``[low, high)``.

        Returns each sampled suffix's position and the starts of its first and last windows.
        """
        hashes = (words[low : high + self.reach] * arrays.GOLDEN_RATIO_64 >> 48).astype(
            np.uint32
        )
        minimizers = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        boundaries = np.concatenate([offsets, offsets - self.window + 1])
        boundaries = boundaries[(boundaries >= low) & (boundaries < high)]
        first = arrays.distinct(
            np.concatenate([arrays.run_starts(minimizers) + low, boundaries])
        )
        last = np.append(first[1:], high) - 1
        in_bounds = (
            first + self.window <= offsets[np.searchsorted(offsets, first, "right")]
        )
        first, last = first[in_bounds], last[in_bounds]
        return (
            (minimizers[first - low] % _CHUNK_SIZE).astype(np.int64) + low,
            first,
            last,
        )


def _linked_positions(lcps: np.ndarray) -> np.ndarray:
    """Return the indices of entries that have a nonzero LCP with the previous or next entry."""
    return np.flatnonzero((lcps > 0) | (np.append(lcps[1:], 0) > 0))


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    n_rows, width = matrix.shape
    return arrays.hash_slices(
        matrix.reshape(-1), np.arange(n_rows) * width, np.full(n_rows, width)
    )
