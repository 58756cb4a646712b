"""Sorted suffix runs: front coding for the shuffle, and longest common prefix (LCP) aware merging.

A suffix record holds ``suffix`` (its leading bytes), ``before`` (the preceding bytes, reversed) and
its corpus location. Neither string contains a zero byte, so zero serves as padding and terminator.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

LOCATION_FIELDS = [("key_id", "<i8"), ("row_hash", "<i8"), ("position", "<i4")]
ZSTD_LEVEL = 4

_HEADER = np.dtype([("count", "<i4"), ("size", "<i4")])
_NUMERIC_FIELDS = [("shared", "<u2"), *LOCATION_FIELDS]
# Sentinel for an exhausted run: its LCP with the last output is lower than any real string's.
_END_OF_RUN = (-1, b"")


def record_type(suffix_bytes: int, before_bytes: int) -> np.dtype:
    return np.dtype(
        [
            ("suffix", f"S{suffix_bytes}"),
            ("before", f"S{before_bytes}"),
            *LOCATION_FIELDS,
        ]
    )


def byte_matrix(strings: np.ndarray) -> np.ndarray:
    """Return a view of fixed-width strings as a byte matrix with one row per string."""
    return strings[:, None].view(np.uint8)


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of strings."""
    left = byte_matrix(left)
    right = byte_matrix(right)
    stop_mask = np.ones((len(left), left.shape[1] + 1), bool)
    np.logical_or(left != right, left == 0, out=stop_mask[:, :-1])
    return stop_mask.argmax(axis=1)


def encode_run(records: np.ndarray) -> bytes:
    """Serialize sorted records, omitting each suffix's common prefix with the previous one."""
    suffixes = records["suffix"]
    lcps = np.append(0, common_prefix_lengths(suffixes[:-1], suffixes[1:])).astype(
        "<u2"
    )
    tails = [suffix[lcp:] for suffix, lcp in zip(suffixes.tolist(), lcps.tolist())]
    # Restore the preceding bytes to text order so that they compress well with the tails.
    strings = b"\0".join([*tails, b"\0".join(records["before"].tolist())[::-1]])
    data = b"".join(
        [
            lcps.tobytes(),
            *(records[name].tobytes() for name, _ in LOCATION_FIELDS),
            strings,
        ]
    )
    header = np.array((len(records), len(data)), _HEADER)
    return header.tobytes() + pa.Codec("zstd", ZSTD_LEVEL).compress(data, asbytes=True)


def merge_runs(
    encoded: Sequence[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Merge encoded runs, returning the sorted records and each suffix's LCP with the previous."""
    runs = [_decode_run(data) for data in encoded]
    suffixes, lcps, run_ids = merge_front_coded([entries for entries, _, _ in runs])
    # Merging preserves each run's order, so a stable sort by run gives each record's output index.
    output_idx = np.argsort(run_ids, kind="stable")
    records = np.empty(len(suffixes), dtype)
    records["suffix"] = suffixes
    records["before"][output_idx] = [
        before for _, contexts, _ in runs for before in contexts
    ]
    for name, _ in LOCATION_FIELDS:
        records[name][output_idx] = np.concatenate(
            [columns[name] for _, _, columns in runs]
        )
    return records, np.array(lcps)


def merge_front_coded(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> tuple[list[bytes], list[int], list[int]]:
    """Merge sorted runs of (LCP, tail) pairs with an LCP-aware loser tree.

    Returns the zero-terminated strings, each string's LCP with the previous one, and its source
    run. Each node stores the LCP of its loser with the string that beat it. Along the path of the
    last output, all LCPs are relative to that output, so the longer LCP wins without a string
    comparison, and ties are compared from that offset onward (Ng and Kakehi, 2008).
    """
    n_leaves = 1 << (len(runs) - 1).bit_length()
    runs = [*runs, *[iter(())] * (n_leaves - len(runs))]
    # Start each run with an empty string, which makes any initial tree valid and is output first.
    heads = [b"\0"] * n_leaves
    node_lcps = [0] * n_leaves
    depth = n_leaves.bit_length()
    losers = [
        ((2 * n + 1) << (depth - 1 - n.bit_length())) - n_leaves
        for n in range(n_leaves)
    ]

    strings, lcps, run_ids = [], [], []
    winner = lcp = 0
    while lcp >= 0:
        string = heads[winner]
        strings.append(string)
        lcps.append(lcp)
        run_ids.append(winner)
        lcp, tail = next(runs[winner], _END_OF_RUN)
        heads[winner] = string[:lcp] + tail + b"\0"
        node = n_leaves + winner
        while node := node >> 1:
            loser_lcp = node_lcps[node]
            if loser_lcp > lcp:
                node_lcps[node], lcp = lcp, loser_lcp
                losers[node], winner = winner, losers[node]
            elif loser_lcp == lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                i = lcp
                while winner_head[i] == loser_head[i] != 0:
                    i += 1
                node_lcps[node] = i
                if loser_head[i] < winner_head[i]:
                    losers[node], winner = winner, losers[node]
    return strings[n_leaves:], lcps[n_leaves:], run_ids[n_leaves:]


def _decode_run(
    encoded: bytes,
) -> tuple[Iterator[tuple[int, bytes]], list[bytes], dict]:
    count, size = np.frombuffer(encoded, _HEADER, 1)[0].tolist()
    data = pa.decompress(encoded[_HEADER.itemsize :], size, "zstd", asbytes=True)
    columns, offset = {}, 0
    for name, dtype in _NUMERIC_FIELDS:
        columns[name] = np.frombuffer(data, dtype, count, offset).copy()
        offset += columns[name].nbytes
    *tails, contexts = data[offset:].split(b"\0", count)
    return zip(columns["shared"].tolist(), tails), contexts[::-1].split(b"\0"), columns
