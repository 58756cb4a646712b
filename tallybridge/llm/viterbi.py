"""Streaming Viterbi search for the best segmentation of a text into subword pieces.

The search reads one byte at a time. Its window holds only the boundaries where an incomplete piece
may start, all within the maximum piece length, and the best path to each. Once all those paths
converge on one boundary, the pieces up to it are committed.

In a unigram model any piece may follow any other. In a BPE model ``merges`` allows only one path to
each boundary, so in both cases the best path is the only history that must be kept.

Short words are vectorised in batches, with one array lane per word. Long words are too rare to
amortise that overhead and are searched individually. Both implementations return the same ids:
ties go to the path with the longer last piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallybridge.llm import arrays
from tallybridge.llm.merges import Merges

# Maximum bytes per lane, limited because a path is stored as a bitmask with one bit per boundary.
LANE_BYTES = 62
LANES = 16_384
# Sentinel id for a piece that produces no output, or for a byte at which no piece ends.
NO_ID = -1

_NO_PIECE = (NO_ID, -(2**60))


class Trie:
    """A byte trie of pieces, each with an id and integer score. Every single byte must be a piece.

    If ``merges`` is given, it restricts which pieces a multi-byte piece may follow.
    """

    def __init__(
        self, pieces: dict[bytes, tuple[int, int]], merges: Merges | None = None
    ) -> None:
        self.pieces, self.merges = pieces, merges
        self.prefixes = {piece[:end] for piece in pieces for end in range(len(piece))}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(self.prefixes | set(pieces)))
        }
        self.ids, self.scores = np.array(
            [pieces.get(p, _NO_PIECE) for p in nodes]
        ).T.copy()
        self.has_children = np.array([prefix in self.prefixes for prefix in nodes])
        self.parents = np.array(
            [nodes[prefix[:-1]] if prefix else -1 for prefix in nodes]
        )

        # Children are stored in one transition table, indexed by the parent's base plus the byte.
        # Gaps and both ends hold the root as a sentinel, since it is never a child.
        children_by_node, table = defaultdict(dict), [0]
        for prefix in filter(None, nodes):
            children_by_node[nodes[prefix[:-1]]][prefix[-1]] = nodes[prefix]
        self.bases = np.zeros(len(nodes), np.int64)
        for node, children in children_by_node.items():
            self.bases[node] = len(table) - min(children)
            table += (
                children.get(byte, 0)
                for byte in range(min(children), max(children) + 1)
            )
        self.table = np.array([*table, 0])

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes with a child for their next byte, and those children."""
        children = self.table.take(self.bases[nodes] + next_bytes, mode="clip")
        matched = np.flatnonzero(self.parents[children] == nodes)
        return matched, children[matched]


def segment(trie: Trie, data: np.ndarray, offsets: np.ndarray) -> arrays.Ragged:
    """Return the piece ids of each word's best segmentation."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = np.full(len(data), NO_ID, np.int32)
    for word in np.flatnonzero(lengths > LANE_BYTES):
        piece_ids = list(stream(trie, data[starts[word] : offsets[word + 1]].tobytes()))
        ids[starts[word] : starts[word] + len(piece_ids)] = piece_ids
    short_words = np.flatnonzero(lengths <= LANE_BYTES)
    short_words = short_words[
        np.argsort(-lengths[short_words].astype(np.int8), kind="stable")
    ]
    for batch_start in range(0, len(short_words), LANES):
        batch = short_words[batch_start : batch_start + LANES]
        for positions, committed_ids in _stream_lanes(
            trie, data, starts[batch], lengths[batch]
        ):
            ids[positions] = committed_ids
    return ids[ids != NO_ID], arrays.lengths_to_offsets(
        arrays.row_sums(ids != NO_ID, offsets)
    )


@dataclass(slots=True, eq=False)
class _Boundary:
    """A lattice node between bytes: the best path's ``score`` and last piece from ``parent``."""

    position: int
    score: int
    piece_id: int
    parent: _Boundary | None
    children: list[_Boundary]
    is_open: bool = True


def stream(trie: Trie, data: bytes) -> Iterator[int]:
    """Yield each piece id on the best path as soon as all candidate paths agree on it."""
    root = latest = _Boundary(0, 0, NO_ID, None, [])
    window = [root]
    for end in range(1, len(data) + 1):
        best, next_window, closed = None, [], []
        for boundary in window:
            candidate = data[boundary.position : end]
            piece = trie.pieces.get(candidate)
            if piece and (best is None or boundary.score + piece[1] > best[0]):
                is_unconstrained = trie.merges is None or boundary is latest
                if is_unconstrained or trie.merges.may_follow(
                    boundary.piece_id, piece[0]
                ):
                    best = boundary.score + piece[1], piece[0], boundary
            can_extend = end < len(data) and candidate in trie.prefixes
            (next_window if can_extend else closed).append(boundary)
        latest = _Boundary(end, *best, [])
        latest.parent.children.append(latest)
        window = [*next_window, latest]

        for boundary in closed:
            boundary.is_open = False
            while not (boundary.is_open or boundary.children):
                boundary.parent.children.remove(boundary)
                boundary = boundary.parent
        while not root.is_open and len(root.children) == 1:
            root = root.children[0]
            root.parent = None
            yield root.piece_id


def _stream_lanes(
    trie: Trie, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search words sorted longest first. Yield committed pieces' last-byte positions and ids."""
    score, path, committed = np.zeros((3, len(starts)), np.int64)
    last_piece = np.zeros((lengths[0], len(starts)), np.int64)
    window = []
    for step in range(lengths[0]):
        n_active, n_continuing = np.searchsorted(-lengths, [-step, -step - 1])
        next_bytes = data[starts[:n_active] + step]
        window.append(
            (step, np.arange(n_active), np.zeros(n_active, np.int64), score, path)
        )
        score = np.full(n_active, _NO_PIECE[1] // 2)
        path = np.zeros(n_active, np.int64)
        on_all_paths = np.full(n_active, -1)
        next_window = []
        for position, lanes, nodes, scores, paths in window:
            matched, nodes = trie.follow(nodes, next_bytes[lanes])
            lanes = lanes[matched]
            total = scores[lanes] + trie.scores[nodes]
            better = np.flatnonzero(total > score[lanes])
            if trie.merges and 0 < position < step:
                prev_ids = trie.ids[last_piece[position - 1][lanes[better]]]
                better = better[
                    trie.merges.each_may_follow(prev_ids, trie.ids[nodes[better]])
                ]
            updated = lanes[better]
            score[updated], path[updated], last_piece[step][updated] = (
                total[better],
                paths[updated],
                nodes[better],
            )
            extendable = np.flatnonzero(
                trie.has_children[nodes] & (lanes < n_continuing)
            )
            if len(extendable):
                lanes = lanes[extendable]
                on_all_paths[lanes] &= paths[lanes]
                next_window.append((position, lanes, nodes[extendable], scores, paths))
        window = next_window
        path |= 1 << step

        converged = on_all_paths & path & ~committed[:n_active]
        committed[:n_active] |= converged
        lanes = np.arange(n_active)
        while len(pending := np.flatnonzero(converged != 0)):
            lanes = lanes[pending]
            converged = converged[pending]
            offset = np.bitwise_count(~converged & converged - 1)
            yield starts[lanes] + offset, trie.ids[last_piece[offset, lanes]]
            converged &= converged - 1
