"""Ragged NumPy array helpers for Spark tasks: flat ``values`` split into rows by ``offsets``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Odd hash multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> Ragged:
    """Reinterpret a string or binary column as a ragged ``dtype`` array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array as binary, which Spark transfers far more cheaply than numeric arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``text``, not counting its last row."""
    for batch in batches:
        _, offsets = from_binary_column(batch["text"])
        boundaries = [*run_starts(offsets[:-1] // max_bytes), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice. Slices can be any length."""
    chunk_counts = (lengths + 7) >> 3
    chunk_starts = concat_ranges(0, chunk_counts) << 3
    chunk_ends = np.minimum(np.repeat(lengths, chunk_counts), chunk_starts + 8)
    excess_bits = ((chunk_starts + 8 - chunk_ends) << 3).view(np.uint64)
    chunks = (
        sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_starts]
        << excess_bits
    )
    return row_sums(
        mix64(chunks ^ chunk_ends.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts),
        np.uint64,
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Split each text on ASCII whitespace and hash the words, ignoring ASCII case."""
    data, offsets = from_binary_column(texts)
    is_word_byte = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte > continues_word[1:])
    hashes = hash_slices(lower_ascii(data), starts, inclusive_ends + 1 - starts)
    return hashes, np.searchsorted(starts, offsets)


def normalised_code_points(
    text: str, is_word_char: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the text's lowercased words as code points, with a single space around each word."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    word_mask = is_word_char(code_points.view("<U1"))
    code_points = np.where(word_mask, code_points, np.uint32(ord(" ")))
    return code_points[word_mask | np.concatenate([[True], word_mask[:-1]])]
