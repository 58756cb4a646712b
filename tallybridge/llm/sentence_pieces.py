"""Shuffle-free SentencePiece encoding (via the streaming search in ``viterbi``) and decoding.

No piece crosses a word boundary, so all paths converge there regardless of the preceding text. Each
distinct word in a batch therefore needs to be segmented only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import transform, when
from sentencepiece import SentencePieceProcessor

from tallybridge.llm import arrays, corpus, tasks
from tallybridge.llm.merges import Merges
from tallybridge.llm.viterbi import NO_ID, Trie, segment

# Fallback bytes score this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10
# Scores are quantized to multiples of this, so that ties do not depend on summation order.
SCORE_UNIT = 2**-20

_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with literal spaces, and the bytes that each id decodes to."""

    trie: Trie
    surfaces: list[bytes]
    unknown_id: int


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model file on the driver. Executors do not need the file.

    Unigram scores are log probabilities and are used directly. BPE scores are integer merge ranks.
    They determine which pieces may be adjacent, so that encoding produces exactly the same ids as
    applying the merges.
    """
    model = SentencePieceProcessor(model_file=path)
    # Without byte fallback, a character's leading byte maps to the unknown piece.
    byte_ids = {
        bytes([byte]): NO_ID if 0x80 <= byte < 0xC0 else model.unk_id()
        for byte in range(256)
    }
    surfaces, normal_ids = [], {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[surfaces[-1]] = piece_id
        elif model.is_unknown(piece_id):
            surfaces.append("\N{REPLACEMENT CHARACTER}".encode())
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            surfaces.append(b"")
        else:
            surfaces.append(piece.encode())
            normal_ids[surfaces[-1]] = piece_id
    if any(b" " in piece.lstrip(b" ") for piece in normal_ids):
        raise ValueError(
            f"{path} has pieces that reach across words, which is not supported."
        )

    scores = {
        piece: model.get_score(piece_id) for piece, piece_id in normal_ids.items()
    }
    merges = None
    if all(score.is_integer() for score in scores.values()):
        ranked = {
            piece.decode(): (normal_ids[piece], -int(score))
            for piece, score in scores.items()
        }
        merges = Merges(ranked, model.get_piece_size())
        normal_ids = {
            piece: id_ for piece, id_ in normal_ids.items() if id_ in merges.reachable
        }
        scores = dict.fromkeys(normal_ids, 0)
    fallback_score = min(scores.values()) - FALLBACK_PENALTY
    pieces = {
        piece: (piece_id, round(scores.get(piece, fallback_score) / SCORE_UNIT))
        for piece, piece_id in (byte_ids | normal_ids).items()
    }
    return Vocabulary(Trie(pieces, merges), surfaces, model.unk_id())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the best segmentation's ``ids`` and ``round_trips``.

    A space is prepended to the text; no other normalization is applied. Out-of-vocabulary
    characters are encoded as bytes, so decoding is lossless with byte fallback. ``round_trips``
    reports whether it restored the text. This includes U+2581, the models' space marker, which the
    SentencePiece library would decode as a space. Empty text gives no ids; null text gives null.
    """

    def encode_batches(batches):
        surfaces = pa.array(vocabulary.surfaces)
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            ids = _encode_texts(batch["text"], vocabulary.trie)
            round_trips = pc.equal(_decode_ids(ids, surfaces), batch["text"]).fill_null(
                True
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trips": round_trips}
            )

    df = docs.select(corpus.doc_id(), corpus.text())
    schema = "doc_id long, ids array<int>, round_trips boolean"
    return tasks.map_batches(df, encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. A null array gives null text.

    Control ids produce no output. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    surface_bytes = vocabulary.surfaces
    unk_id = vocabulary.unknown_id

    def decode_batches(batches):
        surfaces = pa.array(surface_bytes)
        for batch in batches:
            texts = _decode_ids(batch["ids"], surfaces)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    max_id = len(surface_bytes) - 1
    ids = transform(
        "ids", lambda id_: when(id_.between(0, max_id), id_).otherwise(unk_id)
    )
    df = encoded.select(corpus.doc_id(), ids.alias("ids"))
    return tasks.map_batches(df, decode_batches, "doc_id long, text string")


def _encode_texts(texts: pa.Array, trie: Trie) -> pa.Array:
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = arrays.from_binary_column(prefixed)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = arrays.to_binary_column(data, boundaries).dictionary_encode()
    encoded = arrays.to_binary_column(
        *segment(trie, *arrays.from_binary_column(words.dictionary))
    )
    ids, word_offsets = arrays.from_binary_column(encoded.take(words.indices), np.int32)
    text_offsets = word_offsets[np.searchsorted(boundaries, offsets)].astype(np.int32)
    return pa.ListArray.from_arrays(text_offsets, ids, mask=texts.is_null())


def _decode_ids(ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    data, piece_offsets = arrays.from_binary_column(surfaces.take(ids.flatten()))
    counts = ids.value_lengths().fill_null(0).to_numpy()
    raw_texts = arrays.to_binary_column(
        data, piece_offsets[arrays.lengths_to_offsets(counts)]
    ).to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )
