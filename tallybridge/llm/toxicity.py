"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is the presence of a hashed n-gram multiplied by its log-count ratio, which measures
how much more likely it is in toxic text than in clean text. Regularisation is therefore weak for
n-grams that naive Bayes finds informative and strong for all others (Wang and Manning, 2012). An
extra feature pools all of a text's ratios, so rare insults share a weight learned from common ones.

Character n-grams do not cross word boundaries. Short words, word n-grams, and words with their
punctuation are also features, so that obfuscated spellings and phrases can be learned.

Training examples are scaled by leave-one-out ratios to prevent target leakage. Otherwise an
example's own rare words would reveal its label, and the model would expect that signal in new text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, pmod, xxhash64

from tallybridge.llm import arrays, corpus, logistic, tasks
from tallybridge.llm.counting import aggregate_count_table
from tallybridge.session import coalesce_summary
from tallybridge.sources.scratch import materialize

SHORTEST_GRAM, LONGEST_GRAM = 5, 12
MAX_PHRASE_WORDS = 3
HASH_BITS = 21
# Phrases are numerous, so they hash to the upper half to avoid colliding with rare words' n-grams.
SLOTS = 2 << HASH_BITS
# Pseudo-count added to each n-gram's document frequency, split across the two classes.
SMOOTHING = 1.0
# Target shard size. Each task fits the regression on one shard, and the weights are averaged.
EXAMPLES_PER_TASK = 10_000
# Keeps the bias finite in a shard that has only one class.
BIAS_PENALTY = 0.01

_BATCH_BYTES, _PARTS_OF_TABLE = 2**20, 32
_MULTIPLIER = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)


@dataclass(frozen=True)
class Classifier:
    """A fitted model: the selected hash ``slots``, their log-odds ``weights``, and the ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def gram_slots(text: str | None) -> np.ndarray:
    """Return the hash slots of the character n-grams of each lower-cased, space-padded word.

    These are followed by the slots of words too short for an n-gram, word n-grams of up to
    ``MAX_PHRASE_WORDS`` words, and whitespace-delimited tokens including their punctuation.
    """
    code_points = arrays.normalised_code_points(text or "", np.strings.isalnum)
    hashes = (code_points[:-1] * _MULTIPLIER ^ code_points[1:]) * _MULTIPLIER
    in_word = code_points != ord(" ")
    is_single_word = np.ones(len(hashes), bool)
    slots = []
    for length in range(3, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
        is_single_word = is_single_word[:-1] & in_word[length - 2 : -1]
        if length >= SHORTEST_GRAM:
            slots.append(hashes.compress(is_single_word))
    char_ngram_slots = np.concatenate(slots) >> 32 - HASH_BITS
    return np.concatenate([char_ngram_slots, _phrase_slots(text or "", code_points)])


def _phrase_slots(text: str, code_points: np.ndarray) -> np.ndarray:
    words, lengths = _word_hashes(code_points)
    tokens, _ = _word_hashes(
        arrays.normalised_code_points(text, lambda c: ~np.strings.isspace(c))
    )
    hashes = [words[lengths + 2 < SHORTEST_GRAM], tokens]
    ngrams = words
    for length in range(2, MAX_PHRASE_WORDS + 1):
        ngrams = arrays.mix64(ngrams[:-1]) + words[length - 1 :]
        hashes.append(ngrams)
    return (np.concatenate(hashes) >> 64 - HASH_BITS).astype(np.uint32) + SLOTS // 2


def _word_hashes(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of each word in ``code_points``, delimited by single spaces."""
    spaces = np.flatnonzero(code_points == ord(" "))
    widths = np.diff(spaces)
    indexed_chars = (
        arrays.concat_ranges(0, widths).view(np.uint64) << 32 | code_points[:-1]
    )
    return np.add.reduceat(arrays.mix64(indexed_chars), spaces[:-1]), widths - 1


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    significance: float = 0.001,
    min_ratio: float = 2.0,
    l2_penalty: float = 30.0,
) -> Classifier:
    """Train on the documents whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash, so they can be broadcast and no text
    is shuffled. An n-gram is selected if it is at least ``min_ratio`` times as likely in one class
    as in the other, with a p-value below ``significance``. Class weights give the toxic and clean
    examples equal total weight, and ``l2_penalty`` times half the squared weights is added to the
    summed loss.

    Ids with conflicting labels are toxic, duplicate documents all count, and null text is treated
    as empty. If a class has no examples or no n-gram is selected, every text scores the smoothed
    fraction of toxic examples. With no examples at all, that score counts as clean.
    """
    id_labels = labels.select(
        corpus.doc_id(), (col("toxic").cast("int") != 0).alias("toxic")
    )
    id_labels = (
        id_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sample = materialize(
        coalesce_summary(id_labels).orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    examples = materialize(
        docs.select(corpus.doc_id(), corpus.text()).join(broadcast(sample), "doc_id")
    )
    n_total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    prior_log_odds = math.log((n_toxic + 0.5) / (n_total - n_toxic + 1))
    prior_only_model = Classifier(np.zeros(0, np.int64), np.zeros(0), prior_log_odds)
    if n_toxic in (0, n_total):
        return prior_only_model

    counts = aggregate_count_table(examples, 2 * SLOTS, _count_presence).reshape(2, -1)
    class_sizes = np.array([[n_total - n_toxic], [n_toxic]])
    slots, ratios = _select_features(counts, class_sizes, significance, min_ratio)
    ratios, loo_ratios = ratios[0], ratios[1:]
    if not ratios.any():
        return prior_only_model

    class_weights = np.array([1, (n_total - n_toxic) / n_toxic])
    n_shards = math.ceil(n_total / EXAMPLES_PER_TASK)
    weights = _fit_and_average(
        examples, n_shards, slots, loo_ratios, class_weights, l2_penalty
    )
    ngram_weights, (pooled_weight, bias) = np.split(weights, [-2])
    return Classifier(
        slots, ratios * (ngram_weights + pooled_weight * np.abs(ratios)), bias
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity probability ``score``, assuming equal priors.

    A text without n-grams, such as null or empty text, is scored by the bias alone.
    """

    def score_batches(batches):
        extractor = _FeatureExtractor(classifier.slots)
        for batch in batches:
            sums = [
                classifier.weights[extractor.of(text.as_py())].sum()
                for text in batch["text"]
            ]
            scores = (1 + np.tanh((np.array(sums) + classifier.bias) / 2)) / 2
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    text_df = docs.select(corpus.doc_id(), corpus.text())
    return tasks.map_batches(text_df, score_batches, "doc_id long, score double")


class _FeatureExtractor:
    """Maps a text to the indices in ``slots`` of the n-grams it contains."""

    def __init__(self, slots: np.ndarray) -> None:
        self._slots = slots
        self._is_used = np.zeros(SLOTS, bool)
        self._is_used[slots] = True

    def of(self, text: str | None) -> np.ndarray:
        slots = gram_slots(text)
        return np.searchsorted(
            self._slots, arrays.distinct(slots[self._is_used.take(slots)])
        )


def _count_presence(batch: pa.RecordBatch, table: np.ndarray) -> None:
    counts_by_label = table.reshape(2, -1)
    for text, label in zip(batch["text"], batch["label"].to_pylist()):
        counts_by_label[label][arrays.distinct(gram_slots(text.as_py()))] += 1


def _select_features(
    counts: np.ndarray, sizes: np.ndarray, significance: float, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select slots with a likelihood-ratio test and return them with their log-count ratios.

    The ratios have three rows: one from all examples, then leave-one-out ratios that exclude one
    clean or one toxic example containing the n-gram. Ratios are 0 where the test fails.
    """
    priors = sizes / sizes.sum()
    critical_value = NormalDist().inv_cdf(significance / 2) ** 2

    def compute_ratios(counts: np.ndarray) -> np.ndarray:
        clean_rate, toxic_rate = (counts + SMOOTHING * priors) / sizes
        ratios = np.log(toxic_rate / clean_rate)
        g_statistic = 2 * sum(
            (
                cell
                * np.log(np.maximum(cell, 1) / (np.maximum(cell.sum(0), 1) * priors))
            ).sum(0)
            for cell in (counts, sizes - counts)
        )
        return ratios * (
            (g_statistic > critical_value) & (np.abs(ratios) >= math.log(min_ratio))
        )

    slots, ratios = [], []
    held_out = np.array([[0, 0], [1, 0], [0, 1]])[:, :, None]
    for chunk in np.array_split(
        np.flatnonzero(counts.sum(axis=0) > 1), _PARTS_OF_TABLE
    ):
        chunk_ratios = np.stack(
            [compute_ratios(np.maximum(counts[:, chunk] - n, 0)) for n in held_out]
        )
        slots.append(chunk[chunk_ratios.any(axis=0)])
        ratios.append(chunk_ratios[:, chunk_ratios.any(axis=0)])
    return np.concatenate(slots), np.hstack(ratios)


def _fit_and_average(
    examples: DataFrame,
    n_shards: int,
    slots: np.ndarray,
    ratios: np.ndarray,
    class_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit each shard and average the weights of the n-grams, their pooled signed squares and bias.

    ``ratios`` and ``class_weights`` are indexed by label.
    """

    def extract_features(batches):
        extractor = _FeatureExtractor(slots)
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            packed = [
                extractor.of(text.as_py()).astype(np.int32).tobytes()
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "present", pa.array(packed, pa.binary())
            )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        feature_indices, offsets = arrays.from_binary_column(shard["present"], np.int32)
        labels = shard["label"].to_numpy()
        example_ids = np.arange(shard.num_rows)
        row_indices = np.repeat(example_ids, np.diff(offsets))
        values = ratios[labels[row_indices], feature_indices]
        pooled = arrays.row_sums(values * np.abs(values), offsets, np.float64)
        features = logistic.SparseMatrix(
            np.concatenate([row_indices, example_ids, example_ids]),
            np.append(
                feature_indices,
                np.repeat([len(slots), len(slots) + 1], len(example_ids)),
            ),
            np.concatenate([values, pooled, np.ones(len(example_ids))]),
            (len(example_ids), len(slots) + 2),
        )
        penalties = np.append(
            np.full(len(slots) + 1, l2_penalty / n_shards), BIAS_PENALTY
        )
        return pa.table(
            {
                "fitted": [
                    logistic.fit(features, labels, class_weights[labels], penalties)
                ]
            }
        )

    features_df = tasks.map_batches(
        examples, extract_features, "doc_id long, label int, present binary"
    )
    features_df = features_df.withColumn("share", pmod(F.hash("doc_id"), lit(n_shards)))
    shards = features_df.repartitionById(n_shards, "share").groupBy("share")
    shard_weights = tasks.map_groups(
        shards, fit_shard, "fitted array<double>"
    ).toArrow()["fitted"]
    return np.stack(shard_weights.to_numpy()).mean(axis=0)
