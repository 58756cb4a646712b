"""Tests for streaming Viterbi encoding and lossless SentencePiece decoding."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallybridge.llm import arrays, queries, sentence_pieces, viterbi
from tallybridge.llm.merges import Merges
from tallybridge.operators.frames import literal_frame
from tests.llm import brute_force
from tests.llm.made_up import ids_and_texts, odd_rows
from tests.support import assert_same_rows

STRINGS = st.text("ab", min_size=1, max_size=5).map(str.encode)


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return sentence_pieces.load_vocabulary(model_path)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.dictionaries(STRINGS, st.integers(-6, -1)),
    st.lists(
        st.lists(STRINGS, min_size=1, max_size=40).map(b"".join), min_size=1, max_size=5
    ),
)
def test_early_commit_matches_full_lattice_viterbi(scores, words):
    scores = {b"a": -9, b"b": -9} | scores
    pieces = {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(scores.items())
    }
    trie = viterbi.Trie(pieces)
    ids, offsets = viterbi.segment(trie, *arrays.from_binary_column(pa.array(words)))
    for word, start, end in zip(words, offsets, offsets[1:]):
        expected = brute_force.viterbi_encode(pieces, word)
        assert ids[start:end].tolist() == expected == list(viterbi.stream(trie, word))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 8), min_size=8
    ),
    st.lists(
        st.lists(STRINGS, min_size=1, max_size=30).map(b"".join), min_size=1, max_size=5
    ),
)
def test_merge_constrained_path_matches_bpe_even_with_tied_ranks(ranks, words):
    ranks = {"a": 0, "b": 0} | ranks
    piece_ids = {piece: token_id for token_id, piece in enumerate(ranks)}
    merges = Merges(
        {piece: (piece_ids[piece], rank) for piece, rank in ranks.items()}, len(ranks)
    )
    pieces = {
        piece.encode(): (n, 0)
        for piece, n in piece_ids.items()
        if n in merges.reachable
    }
    trie = viterbi.Trie(pieces, merges)
    ids, offsets = viterbi.segment(trie, *arrays.from_binary_column(pa.array(words)))
    for word, start, end in zip(words, offsets, offsets[1:]):
        expected = [
            piece_ids[piece] for piece in brute_force.bpe_encode(ranks, word.decode())
        ]
        assert ids[start:end].tolist() == expected == list(viterbi.stream(trie, word))


def test_stream_emits_first_token_after_reading_short_prefix(vocabulary):
    class TrackedBytes(bytes):
        furthest = 0

        def __getitem__(self, key):
            self.furthest = key.stop
            return super().__getitem__(key)

    text = TrackedBytes(b"thequickbrownfox" * 1000)
    next(viterbi.stream(vocabulary.trie, text))
    assert text.furthest < 20


def test_edge_case_rows_match_sentencepiece_and_round_trip(
    odd_docs, vocabulary, model_path
):
    model = SentencePieceProcessor(model_file=model_path)

    def encode_reference(text):
        """Return SentencePiece's IDs, using an out-of-vocabulary placeholder for U+2581."""
        if text is None:
            return None
        pieces = " ".join(model.encode(text.replace("\u2581", "\uefff"), out_type=str))
        pieces = pieces.replace("<0xEE> <0xBF> <0xBF>", "<0xE2> <0x96> <0x81>")
        return model.piece_to_id(pieces.split(" ")) if text else []

    rows = list(zip(*ids_and_texts(odd_rows())))
    encoded_df = sentence_pieces.encode(odd_docs, vocabulary)
    assert_same_rows(
        encoded_df, [(doc_id, encode_reference(text), True) for doc_id, text in rows]
    )
    assert_same_rows(sentence_pieces.decode(encoded_df, vocabulary), rows)


def test_decode_drops_control_tokens_and_replaces_invalid_tokens(spark, vocabulary):
    letter_id, lead_byte_id = (
        vocabulary.trie.pieces[piece][0] for piece in (b" a", b"\xc3")
    )
    rows = [(1, [1, letter_id, 2]), (2, [None, -5, 10**6]), (3, [lead_byte_id])]
    encoded_df = literal_frame(spark, rows, "doc_id long, ids array<int>")
    expected = [(1, "a"), (2, "�" * 3), (3, "�")]
    assert_same_rows(sentence_pieces.decode(encoded_df, vocabulary), expected)


def test_matches_sentencepiece_on_sample_data(
    spark, sample_dir, sample_rows, model_path
):
    model, (_, texts) = SentencePieceProcessor(model_file=model_path), ids_and_texts(
        sample_rows
    )
    encoded = (
        queries.token_ids(spark, sample_dir).toArrow().sort_by("doc_id").to_pydict()
    )
    assert model.decode(encoded["ids"]) == texts and all(encoded["round_trips"])
    assert encoded["ids"] == model.encode(texts)
    assert encoded["n_tokens"] == [len(ids) for ids in encoded["ids"]]


def test_matches_sentencepiece_on_shuffled_vocabulary(spark, vocabulary, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    pieces = [
        vocabulary.surfaces[id_].decode()
        for id_ in sorted(vocabulary.trie.merges.reachable)
    ]
    pieces += [" " * rng.randint(1, 40) for _ in range(2000)] + [
        "\n",
        "\U0001fae0",
    ] * 500
    rng.shuffle(pieces)
    texts = ["".join(pieces[start : start + 50]) for start in range(0, len(pieces), 50)]
    texts += [text.replace(" ", "") for text in texts]
    docs_df = literal_frame(spark, enumerate(texts), "doc_id long, text string")
    encoded = sentence_pieces.encode(docs_df, vocabulary).toArrow().sort_by("doc_id")
    assert encoded["ids"].to_pylist() == model.encode(texts)
