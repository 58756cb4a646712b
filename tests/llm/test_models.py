"""Test language ID, language model and toxicity scores on held-out and edge-case documents."""

import math
import random
from collections import Counter
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from tallybridge.llm import (
    context_counts,
    context_mixing,
    language_id,
    queries,
    toxicity,
)
from tallybridge.llm.unigram import unigram_scores
from tallybridge.operators.frames import literal_frame
from tests.llm import brute_force
from tests.llm.made_up import documents, ids_and_texts, odd_rows, generate_text
from tests.support import assert_same_rows, to_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def assign_fold(doc_id: int, num_folds: int) -> int:
    return crc32(str(doc_id).encode()) % num_folds


def top_ngrams(texts: list[str], top_k: int) -> list[str]:
    padded = [
        f" {word} " for text in texts for word in regex.findall(r"\p{L}+", text.lower())
    ]
    counts = Counter(
        word[pos : pos + n]
        for word in padded
        for n in (1, 2, 3)
        for pos in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, sample_rows):
    actual = queries.languages(spark, sample_dir).orderBy("doc_id").collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 < row.score <= 1
        for row in actual
    )
    pairs = zip(actual, sample_rows, strict=True)
    assert (
        fmean(row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out) > 0.98
    )


def test_language_scores_match_out_of_place_distance_on_edge_cases(odd_docs):
    profile = top_ngrams(
        [text for _, text, lang, _ in odd_rows() if lang and text], 100
    )

    def predict_language(text):
        ngrams = top_ngrams([text or ""], 400)
        distances = [
            abs(profile.index(g) - rank) if g in profile else 100
            for rank, g in enumerate(ngrams)
        ]
        return (
            ("xx", 1 - fmean(min(distance, 100) for distance in distances) / 100)
            if ngrams
            else ("und", 0.0)
        )

    actual = language_id.identify_languages(
        odd_docs, language_id.learn_profiles(odd_docs, size=100)
    )
    assert_same_rows(
        actual, [(doc_id, *predict_language(text)) for doc_id, text, *_ in odd_rows()]
    )


def test_language_id_handles_ties_and_empty_profiles(spark, no_docs):
    docs = documents(spark, [(1, "kalo", "zz"), (2, "kalo", "aa"), (3, "42", "zz")])
    tied = language_id.identify_languages(docs, language_id.learn_profiles(docs))
    assert_same_rows(tied, [(1, "aa", 1.0), (2, "aa", 1.0), (3, "und", 0.0)])
    empty_profiles = language_id.learn_profiles(no_docs)
    assert empty_profiles.nearest("kalo", 400) == ("und", 0.0)
    assert language_id.drop_unrecognised(docs, empty_profiles).count() == 2


def test_language_model_scores_on_sample(spark, sample_dir, sample_rows):
    ids, texts = ids_and_texts(sample_rows)
    training_texts = [
        text for doc_id, text in zip(ids, texts) if assign_fold(doc_id, 10)
    ]
    baselines = brute_force.unigram_scores(texts, training_texts)
    actual = (
        queries.language_model_scores(spark, sample_dir).toArrow().sort_by("doc_id")
    )
    expected = [
        (doc_id, assign_fold(doc_id, 10) == 0, *baseline)
        for doc_id, baseline in zip(ids, baselines)
    ]
    assert_same_rows(actual.drop_columns(["score", "bits_per_byte"]), expected)
    for row, text in zip(actual.to_pylist(), texts):
        bits = row["bits_per_byte"] * (len(text.encode()) + 1)
        assert row["score"] == pytest.approx(-bits * math.log10(2))
    assert (
        fmean(row["bits_per_byte"] for row in actual.to_pylist() if row["held_out"])
        < 2.4
    )


def test_unigram_scores_match_reference_on_edge_cases(odd_docs):
    ids, texts = ids_and_texts(odd_rows())
    training_texts = [text for _, text, _, source in odd_rows() if source == "web"]
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(ids, brute_force.unigram_scores(texts, training_texts))
    ]
    assert_same_rows(
        unigram_scores(odd_docs, col("source") == "web").drop("row_hash"), expected
    )


@pytest.fixture(scope="module")
def model(odd_docs):
    return context_mixing.train(odd_docs)


def extract_ngrams(text: str | None) -> np.ndarray:
    data = b"\xfe" * 4 + brute_force.ascii_lower(text).encode() + b"\xff"
    ngrams = [
        int.from_bytes(data[pos : pos + 5], "little") << 24
        for pos in range(len(data) - 4)
    ]
    return np.array(ngrams, np.uint64)


def all_counts(model: context_mixing.Model) -> context_counts.ContextCounts:
    rows = sorted((key % 2**64, symbol, n) for key, symbol, n in model.counts.collect())
    contexts, symbols, counts = zip(*rows)
    contexts, sizes = np.unique(np.array(contexts, np.uint64), return_counts=True)
    return context_counts.ContextCounts(
        contexts, sizes, np.array(symbols), np.array(counts)
    )


def test_each_context_is_scored_using_only_its_own_counts(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "ROWS_PER_BUCKET", 500)
    monkeypatch.setattr(context_mixing, "GRAMS_PER_LEARNER", 8000)
    # Use synthetic random text because it has many distinct contexts.
    rng = random.Random(1)
    training_text, unseen_text = (
        "".join(map(chr, rng.choices(range(33, 127), k=k))) for k in (20_000, 60)
    )

    def iter_bit_contexts(text):
        for ngram in map(int, extract_ngrams(text)):
            data, bits = ngram.to_bytes(8, "little"), f"{ngram >> 56:08b}"
            for pos, bit in enumerate(bits):
                yield [
                    (data[7 - order : 7], bits[:pos]) for order in (1, 2, 3, 4)
                ], int(bit)

    counts = Counter(
        (key, bit) for keys, bit in iter_bit_contexts(training_text) for key in keys
    )

    def compute_log_loss(keys, bit):
        prior = context_mixing.PRIOR_COUNT
        log_odds = fmean(
            math.log((counts[k, bit] + prior) / (counts[k, 1 - bit] + prior))
            for k in keys
        )
        return math.log2(1 + math.exp(-log_odds))

    # An untrained mixer averages the predictors; single-step texts are scored before it adapts.
    model = context_mixing.Model(
        context_mixing.train(documents(spark, [])).mixer,
        context_mixing.train(documents(spark, [(1, training_text)])).counts,
    )
    texts = list(enumerate([training_text[500:560], unseen_text]))
    actual = to_sorted_rows(
        context_mixing.score(documents(spark, texts), model).select("doc_id", "bits")
    )
    expected = [
        (doc_id, sum(compute_log_loss(*bit) for bit in iter_bit_contexts(text)))
        for doc_id, text in texts
    ]
    assert actual == [
        (doc_id, pytest.approx(bits, rel=1e-5)) for doc_id, bits in expected
    ]


def test_context_mixing_predicts_next_byte_distribution(model):
    context = int.from_bytes(b"kalo", "little") << 24
    ngrams = np.arange(256, dtype=np.uint64) << 56 | context
    log_odds = model.mixer.final_inputs(all_counts(model), ngrams)
    probs = (1 / (1 + np.exp(-log_odds))).prod(axis=2)
    assert probs.sum(axis=1) == pytest.approx([1, 1, 1], abs=1e-4)
    assert probs[1].argmax() == ord(" ")


def test_context_mixing_matches_per_document_scoring_on_edge_cases(odd_docs, model):
    counts = all_counts(model)

    def compute_bits(text):
        ngrams = extract_ngrams(text)
        weights, total = np.array([0.5, 0.5, 0]), 0
        for pos in range(0, len(ngrams), context_mixing.BYTES_PER_STEP):
            batch = np.array(
                ngrams[pos : pos + context_mixing.BYTES_PER_STEP], np.uint64
            )
            inputs = model.mixer.final_inputs(counts, batch).reshape(3, -1)
            probs = 1 / (1 + np.exp(-weights @ inputs))
            total -= np.log2(probs).sum()
            weights += context_mixing.ADAPTATION_RATE * inputs @ (1 - probs)
        return total

    actual = to_sorted_rows(
        context_mixing.score(odd_docs, model).select("doc_id", "bits")
    )
    expected = to_sorted_rows(
        [(doc_id, compute_bits(text)) for doc_id, text, *_ in odd_rows()]
    )
    assert actual == [
        (doc_id, pytest.approx(bits, rel=2e-3, abs=0.01)) for doc_id, bits in expected
    ]


def test_unseen_in_domain_text_has_lower_bits_per_byte_than_reversed_text(spark, model):
    text = generate_text(999, 400)
    scores = context_mixing.score(documents(spark, [(1, text), (2, text[::-1])]), model)
    (_, in_domain_bpb), (_, reversed_bpb) = to_sorted_rows(
        scores.select("doc_id", "bits_per_byte")
    )
    assert in_domain_bpb < 2 and reversed_bpb > 2 * in_domain_bpb


def test_held_out_toxic_documents_are_detected(spark, large_dir):
    labels = dict(
        to_sorted_rows(
            queries.read_table(spark, large_dir, "labels").select("doc_id", "toxic")
        )
    )
    actual = queries.toxicity_scores(spark, large_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in actual)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert (
        confusion[1, 0] < 0.1 * confusion[1, 1]
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_toxicity_handles_edge_case_rows_and_labels(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", 25)
    # The insult is synthetic test data.
    toxic_rows = [
        (n, f"{generate_text(n, 20)} Snarfblat! {generate_text(-n, 20)}")
        for n in range(100, 115)
    ]
    labels = [*((n, 0) for n in range(37)), *((n, 1) for n in range(100, 110))]
    labels += [(100, 0), (None, 1), (110, None), (5000, 1)]
    docs = odd_docs.union(documents(spark, toxic_rows))
    classifier = toxicity.train(docs, literal_frame(spark, labels, LABELS_SCHEMA))
    scores = to_sorted_rows(toxicity.score(docs, classifier))
    assert len(scores) == len(odd_rows()) + len(toxic_rows)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(range(100, 115))


def test_toxicity_learns_masked_words_short_words_and_phrases(spark):
    # The insults, and the benign texts with the same words, are synthetic test data.
    toxic_texts = ["z*rk", "s.n.a.r.f", "qx", "a$$", "go eat sand"]
    benign_texts = ["rk z", "f r a n s", "a", "go eat now eat sand", "sand eat go"]
    rows = [
        (n, f"kalo mine {(toxic_texts + benign_texts)[n % 10]} sura")
        for n in range(420)
    ]
    labels = literal_frame(
        spark, [(n, int(n % 10 < 5)) for n in range(400)], LABELS_SCHEMA
    )
    classifier = toxicity.train(documents(spark, rows), labels)
    scores = to_sorted_rows(toxicity.score(documents(spark, rows[400:]), classifier))
    assert (
        all((score > 0.5) == (doc_id % 10 < 5) for doc_id, score in scores)
        and len(scores) == 20
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 3), ([(1, 1)], 0.6)])
def test_toxicity_score_is_constant_when_a_class_is_missing(
    spark, odd_docs, labels, score
):
    classifier = toxicity.train(odd_docs, literal_frame(spark, labels, LABELS_SCHEMA))
    assert_same_rows(
        toxicity.score(odd_docs, classifier).select("score").distinct(), [(score,)]
    )
