"""Score text in bits per byte using logistic context mixing, as in the PAQ family of compressors.

Each byte is predicted one bit at a time:

1. Several predictors count the zeros and ones that followed a context: the byte's preceding bits
   plus the last one to four bytes. The counts are exact and maintained by ``context_counts``.
2. A gated mixer computes a weighted sum of their log odds. Its weights are selected by the bit
   position and the frequencies of the two longest contexts.
3. An adaptive probability map calibrates the mixer's output against observed outcomes.
4. A final mixer combines both outputs with the lowest-order prediction. It adapts within a
   document and is reset for the next, so documents are scored independently.

Mixers learn online: they predict, then update their weights from the error. A gram is a byte plus
its longest context. Identical grams get identical predictions in steps 1 to 3, so those steps run
once per distinct gram, weighted by corpus frequency during training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallybridge.llm import arrays, corpus, tasks
from tallybridge.llm.context_counts import (
    ContextCounts,
    count_contexts,
    with_context_counts,
)
from tallybridge.llm.counting import BLOCK_BYTES
from tallybridge.session import coalesce_summary

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
START, END = 0xFE, 0xFF
# Smoothing pseudocount added to the zero and one counts of every context.
PRIOR_COUNT = 0.2
CONFIDENCE_LEVELS = 8
GATES = 8 * CONFIDENCE_LEVELS**2
# The probability map has a knot at each integer log-odds value up to this magnitude.
MAX_LOG_ODDS = 12
# Prior strength, in observations, of each gate's initial weights and each knot's probability.
PRIOR_WEIGHT = 20.0
# Approximate number of distinct grams per learner, and the mini-batch size for weight updates.
GRAMS_PER_LEARNER, GRAMS_PER_STEP = 250_000, 512
# Update interval and learning rate of the final mixer.
BYTES_PER_STEP, ADAPTATION_RATE = 128, 1e-4

_KNOTS = np.arange(-MAX_LOG_ODDS, MAX_LOG_ODDS + 2)
_BIT_POSITIONS = np.arange(8)
_BATCH_BYTES, _PENDING_GRAMS = 3 * 2**20, 2**20
# Chunk sizes chosen so that the working set fits in a core's cache.
_GRAMS_AT_ONCE, _TEXTS_AT_ONCE = 2048, 48


@dataclass(frozen=True)
class Mixer:
    """Per-gate predictor ``weights`` and calibrated knots for the given context ``orders``."""

    orders: tuple[int, ...]
    weights: np.ndarray
    refinement: np.ndarray

    def predictions(
        self, counts: ContextCounts, grams: np.ndarray, is_counted: bool = False
    ) -> tuple:
        """Return each predictor's log odds of a one, the gate and the true bit, per gram and bit.

        With ``is_counted``, subtract one occurrence of the gram to mimic new text (leave-one-out).
        """
        zeros, ones = counts.of_bits(grams, self.orders)
        bits = (grams >> 56).astype(np.intp)[:, None] >> 7 - _BIT_POSITIONS & 1
        if is_counted:
            zeros, ones = zeros - (1 - bits), ones - bits
        zeros, ones, bits = (
            values.astype(np.float32) for values in (zeros, ones, bits)
        )
        log_odds = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        log_counts = np.log(zeros[-2:] + ones[-2:] + 1)
        second_level, longest_level = np.minimum(
            np.ceil(log_counts), CONFIDENCE_LEVELS - 1
        ).astype(np.intp)
        return (
            log_odds,
            (longest_level * CONFIDENCE_LEVELS + second_level) * 8 + _BIT_POSITIONS,
            bits,
        )

    def mixed(self, log_odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        total = sum(
            weights.take(gates) * odds
            for weights, odds in zip(self.weights.T, log_odds)
        )
        return np.clip(total, -MAX_LOG_ODDS, MAX_LOG_ODDS)

    def final_inputs(self, counts: ContextCounts, grams: np.ndarray) -> np.ndarray:
        """Return the mixed, calibrated and lowest-order log odds of each gram's true bits."""
        log_odds, gates, bits = self.predictions(counts, grams)
        mixed = self.mixed(log_odds, gates)
        knot, fraction = _locate_knots(mixed, gates)
        lower = self.refinement.take(knot)
        upper = self.refinement.take(knot + 1)
        inputs = np.stack([mixed, lower + fraction * (upper - lower), log_odds[0]])
        return inputs * (2 * bits - 1)


@dataclass(frozen=True)
class Model:
    """A trained ``mixer`` and its ``counts`` scratch table, valid for the application's lifetime."""

    mixer: Mixer
    counts: DataFrame


def train(docs: DataFrame, orders: tuple[int, ...] = (1, 2, 3, 4)) -> Model:
    """Train on ``docs`` with exact counts, using ``orders`` as the context lengths in bytes.

    Learners train in parallel on disjoint shards of the grams and are merged by precision-weighted
    averaging. Null text is treated as empty and duplicate rows are all counted. With no training
    text, every bit has probability 0.5. The model is independent of the input partitioning.
    """
    if (
        len(orders) < 2
        or list(orders) != sorted(orders)
        or orders[0] < 0
        or orders[-1] > 7
    ):
        raise ValueError("Give at least two orders from 0 to 7, in ascending order.")
    count_fn = partial(_count_grams, orders[-1])
    grams = tasks.map_batches(
        docs.select(corpus.text()), count_fn, "gram long, count long"
    )
    grams = corpus.materialize_with_cleanup(
        grams.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    counts = count_contexts(grams, orders)
    mixer = Mixer(
        orders,
        np.full((GATES, len(orders)), 1 / len(orders), np.float32),
        np.tile(_KNOTS, (GATES, 1)).astype(np.float32),
    )
    num_learners = math.ceil(grams.count() / GRAMS_PER_LEARNER)
    if not num_learners:
        return Model(mixer, counts)

    stats = with_context_counts(
        grams.withColumn("block", pmod(xxhash64("gram"), lit(num_learners))),
        num_learners,
        counts,
        orders,
        lambda share: (share["gram"].to_numpy().view(np.uint64),),
        partial(_learn_online, mixer),
        "entry long, value double",
    )
    stats = coalesce_summary(stats.groupBy("entry").agg(F.sum("value").alias("value")))
    num_orders = len(orders)
    stats = stats.toArrow().sort_by("entry")["value"].to_numpy().reshape(GATES, -1)
    precision, weighted_sum, ones, totals = np.split(
        stats, np.cumsum([num_orders**2, num_orders, len(_KNOTS)]), 1
    )
    weights = np.linalg.solve(
        precision.reshape(-1, num_orders, num_orders), weighted_sum[..., None]
    )[..., 0]
    prior = PRIOR_WEIGHT / (1 + np.exp(-_KNOTS))
    refinement = np.log(
        (ones + prior) / (np.maximum(totals - ones, 0) + PRIOR_WEIGHT - prior)
    )
    refinement = np.clip(refinement, -MAX_LOG_ODDS, MAX_LOG_ODDS).astype(np.float32)
    return Model(Mixer(orders, weights.astype(np.float32), refinement), counts)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id``, code length in ``bits``, ``bits_per_byte`` and ``row_hash`` for each row.

    Text is scored as UTF-8 bytes with A-Z lower-cased, plus an end marker. Null text is treated as
    empty, so only its end marker is scored. Identical texts get identical scores.
    """
    mixer = model.mixer

    def extract_block_grams(block: pa.Table) -> tuple:
        return _distinct_grams(block["text"], mixer.orders[-1])

    def score_block(
        block: pa.Table, counts: ContextCounts, *grams: np.ndarray
    ) -> pa.Table:
        bits, lengths = _code_lengths(mixer, counts, *grams)
        return pa.table(
            [block["doc_id"], bits, bits / lengths, block["row_hash"]],
            names=["doc_id", "bits", "bits_per_byte", "row_hash"],
        )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(corpus.total_bytes(docs) / BLOCK_BYTES))
    df = docs.select(corpus.doc_id(), corpus.row_hash(), corpus.text())
    df = df.withColumn("block", pmod("row_hash", lit(num_blocks)))
    schema = "doc_id long, bits double, bits_per_byte double, row_hash long"
    return with_context_counts(
        df,
        num_blocks,
        model.counts,
        mixer.orders,
        extract_block_grams,
        score_block,
        schema,
    )


def _extract_grams(texts: pa.Array, order: int) -> arrays.Ragged:
    """Return each text's grams as integers whose most significant byte is the prediction target."""
    data, offsets = arrays.from_binary_column(texts)
    markers = np.tile([END] + [START] * order, len(offsets))
    marker_positions = np.repeat(offsets, order + 1)
    stream = np.insert(arrays.lower_ascii(data), marker_positions, markers)
    is_predicted = np.insert(np.ones(len(data), bool), marker_positions, markers == END)
    grams = arrays.sliding_uint64(stream)[1 : len(stream) - order][
        is_predicted[order + 1 :]
    ]
    grams <<= 8 * (7 - order)
    return grams, offsets + np.arange(len(offsets))


def _distinct_grams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct grams, each byte's index into them, and the text offsets."""
    grams, offsets = _extract_grams(texts, order)
    # Swap bytes because Arrow hashes best on the low bytes, which are zero in short grams.
    grams = pa.array(grams.byteswap(inplace=True)).dictionary_encode()
    return grams.dictionary.to_numpy().byteswap(), grams.indices.to_numpy(), offsets


def _locate_knots(
    mixed: np.ndarray, gates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower knot index and the interpolation fraction for each mixer output."""
    lower = np.floor(mixed)
    return gates * len(_KNOTS) + lower.astype(np.intp) + MAX_LOG_ODDS, mixed - lower


def _count_grams(order: int, batches):
    """Yield a task's partial gram counts, flushing when the buffer reaches ``_PENDING_GRAMS``."""
    grams = counts = np.zeros(0, np.int64)
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        batch_grams, batch_counts = np.unique(
            _extract_grams(batch["text"], order)[0].view(np.int64), return_counts=True
        )
        grams = np.append(grams, batch_grams)
        counts = np.append(counts, batch_counts)
        sort_indices = np.argsort(grams, kind="stable")
        starts = arrays.run_starts(grams[sort_indices])
        grams = grams[sort_indices[starts]]
        counts = np.add.reduceat(counts[sort_indices], starts)
        if len(grams) >= _PENDING_GRAMS:
            yield pa.record_batch({"gram": grams, "count": counts})
            grams = counts = np.zeros(0, np.int64)
    yield pa.record_batch({"gram": grams, "count": counts})


def _learn_online(
    mixer: Mixer, share: pa.Table, known: ContextCounts, grams: np.ndarray
) -> pa.Table:
    """Train the mixer with online Newton steps over one shard of grams in pseudorandom order.

    Returns per-gate statistics that can be summed across learners: the precision matrix, its
    product with the weights, and the counts of ones and of all bits at each knot.
    """
    order = np.argsort(arrays.mix64(grams))
    num_orders = len(mixer.orders)
    mixer = replace(mixer, weights=mixer.weights.astype(np.float64))
    precision = np.tile(PRIOR_WEIGHT * np.eye(num_orders), (GATES, 1, 1))
    ones, totals = np.zeros((2, GATES * len(_KNOTS)))
    counts = share["count"].to_numpy()
    for batch_indices in np.split(
        order, range(GRAMS_PER_STEP, len(order), GRAMS_PER_STEP)
    ):
        log_odds, gates, bits = mixer.predictions(
            known, grams[batch_indices], is_counted=True
        )
        log_odds, gates, bits = (
            log_odds.reshape(num_orders, -1),
            gates.ravel(),
            bits.ravel(),
        )
        mixed, frequency = mixer.mixed(log_odds, gates), np.repeat(
            counts[batch_indices], 8
        )
        knot, fraction = _locate_knots(mixed, gates)
        for knot_index, weight in (
            (knot, frequency * (1 - fraction)),
            (knot + 1, frequency * fraction),
        ):
            ones += np.bincount(knot_index, weight * bits, len(ones))
            totals += np.bincount(knot_index, weight, len(totals))

        prob = 1 / (1 + np.exp(-mixed))
        error = bits - prob
        # Floor the curvature at the squared error so confident mispredictions do not destabilise the weights.
        scaled_inputs = frequency * np.maximum(prob * (1 - prob), error**2) * log_odds
        for row, column in np.ndindex(num_orders, num_orders):
            precision[:, row, column] += np.bincount(
                gates, scaled_inputs[row] * log_odds[column], GATES
            )
        gradient = np.stack(
            [np.bincount(gates, frequency * error * odds, GATES) for odds in log_odds],
            1,
        )
        mixer.weights[:] += np.linalg.solve(precision, gradient[..., None])[..., 0]

    stats = precision, precision @ mixer.weights[..., None], ones, totals
    values = np.hstack([stat.reshape(GATES, -1) for stat in stats]).ravel()
    return pa.table({"entry": np.arange(len(values)), "value": values})


def _code_lengths(
    mixer: Mixer,
    counts: ContextCounts,
    unique_grams: np.ndarray,
    gram_indices: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits and its size in bytes."""
    # The last row pads each text's final step. Its log odds are zero, so each padding bit costs one bit.
    inputs = np.zeros((3, len(unique_grams) + 1, 8), np.float32)
    # Sort by context, since grams with a common context suffix share most of their lookups.
    context_order = np.argsort(unique_grams << 8)
    for start in range(0, len(unique_grams), _GRAMS_AT_ONCE):
        chunk = context_order[start : start + _GRAMS_AT_ONCE]
        inputs[:, chunk] = mixer.final_inputs(counts, unique_grams[chunk])

    lengths = np.diff(offsets)
    padding = -lengths % BYTES_PER_STEP
    steps = np.insert(gram_indices, np.repeat(offsets[1:], padding), len(unique_grams))
    steps = steps.reshape(-1, BYTES_PER_STEP)
    step_offsets = arrays.lengths_to_offsets((lengths + padding) // BYTES_PER_STEP)
    nats = np.zeros(len(lengths))
    for text_indices in np.split(
        np.argsort(lengths), range(_TEXTS_AT_ONCE, len(lengths), _TEXTS_AT_ONCE)
    ):
        nats[text_indices] = _adaptive_log_loss(
            inputs, steps, step_offsets[text_indices], step_offsets[text_indices + 1]
        )
    return np.maximum(nats / math.log(2) - 8 * padding, 0), lengths


def _adaptive_log_loss(
    inputs: np.ndarray, steps: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each text's log loss in nats, vectorised across texts with a separate mixer for each."""
    weights = np.tile(np.float32([[0.5], [0.5], [0]]), len(starts))
    nats = np.zeros(len(starts))
    for step in range((ends - starts).max()):
        active = np.flatnonzero(starts + step < ends)
        step_inputs = inputs.take(steps[starts[active] + step], axis=1).reshape(
            3, len(active), -1
        )
        mixed = np.einsum("kt,ktb->tb", -weights[:, active], step_inputs)
        odds_against = np.exp(np.minimum(mixed, 2 * MAX_LOG_ODDS, out=mixed), out=mixed)
        inverse_prob = 1 + odds_against
        error = np.divide(odds_against, inverse_prob, out=odds_against)
        nats[active] += np.log(inverse_prob, out=inverse_prob).sum(axis=1)
        weights[:, active] += ADAPTATION_RATE * np.einsum(
            "tb,ktb->kt", error, step_inputs
        )
    return nats
