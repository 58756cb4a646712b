"""Brute-force reference implementations that compute each operator's expected output."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def remove_repeated_spans(
    texts: list, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[pos : pos + window] for d in encoded for pos in range(len(d) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                mask[pos : pos + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def similarity_graph(
    texts: list, shingle_size: int = 5, percent: int = 80
) -> list[tuple[int, int, set]]:
    """Return each text's shingle count, degree and connected component (as row indices)."""
    shingle_sets = [
        {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in map(words, texts)
    ]
    degrees = Counter()
    components = [{row} for row in range(len(texts))]
    for row, shingles in enumerate(shingle_sets):
        for other in range(row):
            overlap = len(shingles & shingle_sets[other])
            if overlap and 100 * overlap >= percent * (
                len(shingles) + len(shingle_sets[other]) - overlap
            ):
                degrees.update((row, other))
                if other not in components[row]:
                    merged = components[row] | components[other]
                    for member in merged:
                        components[member] = merged
    return [
        (len(shingles), degrees[row], components[row])
        for row, shingles in enumerate(shingle_sets)
    ]


def find_keyword_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def benchmark_hits(
    texts: list, items: list, window: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, matched word count and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for pos in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tokens[pos : pos + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for pos in range(len(tokens) - length + 1):
                if tokens[pos : pos + length] in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + length))
                    matched_ids |= item_ids_by_ngram[tokens[pos : pos + length]]
        results.append((len(tokens), len(matched_positions), sorted(matched_ids)))
    return results


def unigram_scores(
    texts: list, training_texts: list
) -> list[tuple[int, int, int, float]]:
    """Return (token count, in-vocabulary count, training token count, log10 prob) per text."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total, results = counts.total(), []
    for tokens in ([*words(text), None] for text in texts):
        probs = [
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        ]
        in_vocab_count = sum(token in counts for token in tokens)
        results.append(
            (len(tokens), in_vocab_count, total, sum(map(math.log10, probs)))
        )
    return results


def viterbi_encode(pieces: dict[bytes, tuple[int, int]], data: bytes) -> list[int]:
    """Return the token IDs on the Viterbi path through the text's full lattice."""
    max_piece_length = max(map(len, pieces))
    best = [(0, None, None)]
    for end in range(1, len(data) + 1):
        candidates = (
            (
                best[start][0] + pieces[data[start:end]][1],
                start,
                pieces[data[start:end]][0],
            )
            for start in range(max(0, end - max_piece_length), end)
            if data[start:end] in pieces
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    ids, end = [], len(data)
    while end:
        _, end, token_id = best[end]
        ids.append(token_id)
    return ids[::-1]


def bpe_encode(ranks: dict[str, float], text: str) -> list[str]:
    """Merge the lowest-rank adjacent pair, leftmost on ties, until no merges remain."""
    symbols = list(text)
    while True:
        pairs = enumerate(map("".join, zip(symbols, symbols[1:])))
        candidates = [(ranks[pair], pos, pair) for pos, pair in pairs if pair in ranks]
        if not candidates:
            return symbols
        _, pos, pair = min(candidates)
        symbols[pos : pos + 2] = [pair]
