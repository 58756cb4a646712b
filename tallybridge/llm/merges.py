"""Valid transitions between adjacent pieces in the Viterbi lattice of a BPE model.

BPE repeatedly merges the best-ranked adjacent pair, leftmost first, which requires the whole word.
However, its output is the only segmentation in which every adjacent pair of pieces is unchanged
when re-encoded in isolation (Berglund and van der Merwe, 2023). A left-to-right search restricted
to those transitions therefore reproduces the model's token ids.

Whether two pieces stay separate depends on their boundary. As a piece is built from its characters,
the symbol at each end passes through a sequence of states, each ended by a merge of some rank. The
pieces stay separate unless the two boundary symbols can merge with each other first.
"""

from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np
import pandas as pd

# Sentinel rank for a merge that is not in the model.
NO_MERGE_RANK = 2**31 - 1


class Merges:
    """Boundary merge tables for ``pieces``, a mapping from piece text to (id, merge rank).

    Other ids below ``size``, and -1, never merge. ``reachable`` holds the ids that BPE merging
    can produce.
    """

    def __init__(self, pieces: dict[str, tuple[int, int]], size: int) -> None:
        if not set("".join(pieces)) <= pieces.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        self.width, self.reachable = size + 1, set()
        self.pair_ranks = {
            pieces[text[:split]][0] * self.width + pieces[text[split:]][0]: rank
            for text, (_, rank) in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self.pairs = pd.Index(self.pair_ranks, dtype=np.int64)
        self.ranks = np.array([*self.pair_ranks.values(), NO_MERGE_RANK], np.int32)

        # The states for each end of a piece are contiguous. State 0 is a sentinel that never merges.
        states = [(size, NO_MERGE_RANK)]
        self.heads, self.tails = np.zeros((2, self.width), np.int64)
        for text, (piece_id, _) in pieces.items():
            if not (steps := _replay_merges(text, pieces)):
                continue
            self.reachable.add(piece_id)
            for start_states, side in ((self.heads, 0), (self.tails, -1)):
                start_states[piece_id] = len(states)
                for symbol, symbol_steps in groupby(steps, lambda step: step[0][side]):
                    states.append(
                        (pieces[symbol][0], max(rank for _, rank in symbol_steps))
                    )
        self.symbols, self.ends = np.array(states).T.copy()

    def may_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE keeps these two adjacent pieces separate."""
        tail = self.tails.item(left_id)
        head = self.heads.item(right_id)
        while True:
            left_rank = self.ends.item(tail)
            right_rank = self.ends.item(head)
            pair_key = self.symbols.item(tail) * self.width + self.symbols.item(head)
            boundary_rank = self.pair_ranks.get(pair_key, NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == NO_MERGE_RANK:
                return True
            tail = tail + (left_rank <= right_rank)
            head = head + (left_rank > right_rank)

    def each_may_follow(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Vectorized version of ``may_follow`` for arrays of ids."""
        allowed = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        tail = self.tails[left_ids]
        head = self.heads[right_ids]
        while len(pending):
            left_rank = self.ends[tail]
            right_rank = self.ends[head]
            pair_key = self.symbols[tail] * self.width + self.symbols[head]
            boundary_rank = self.ranks[self.pairs.get_indexer(pair_key)]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            allowed[pending[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            )
            tail = (tail + (left_rank <= right_rank))[active]
            head = (head + (left_rank > right_rank))[active]
            pending = pending[active]
        return allowed


def _replay_merges(
    text: str, pieces: dict[str, tuple[int, int]]
) -> list[tuple[list[str], int]]:
    """Return (symbols, next merge rank) for each BPE step, or [] if the piece is unreachable."""
    symbols, steps = list(text), []
    while len(symbols) > 1:
        joined = enumerate(map("".join, pairwise(symbols)))
        candidates = [
            (pieces[symbol][1], pos, symbol)
            for pos, symbol in joined
            if symbol in pieces
        ]
        if not candidates:
            return []
        rank, pos, symbol = min(candidates)
        steps.append((symbols, rank))
        symbols = [*symbols[:pos], symbol, *symbols[pos + 2 :]]
    return [*steps, (symbols, NO_MERGE_RANK)]
