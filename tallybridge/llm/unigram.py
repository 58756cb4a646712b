"""A word unigram model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallybridge.llm import arrays, corpus
from tallybridge.llm.counting import with_corpus_counts


def unigram_scores(
    docs: DataFrame, is_training: Column, smoothing: float = 0.1
) -> DataFrame:
    """Score every document using token counts from the rows where ``is_training`` is true.

    Text is split on ASCII whitespace, A-Z is lower-cased, and an end-of-text token is appended.
    Words are compared by 64-bit hash. ``smoothing`` is added to the count of each distinct token
    and of one unknown token. The vocabulary is not truncated and stays distributed.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``log10_probability`` and ``row_hash`` per row. Null text is treated as empty and has only the
    end token. Duplicate rows all count. Without training rows, every text has probability 1.
    """
    text_df = docs.select(
        corpus.doc_id(),
        corpus.row_hash(),
        corpus.text(),
        coalesce(is_training, lit(False)).alias("is_counted"),
    )
    stats_df = corpus.materialize_with_cleanup(
        with_corpus_counts(
            text_df,
            lambda block: arrays.word_hashes(block["text"]),
            partial(_aggregate_word_scores, smoothing),
            "doc_id long, row_hash long, is_counted boolean, words long, known long, "
            "log_counts double, vocabulary_share double",
        )
    )
    train_totals = stats_df.filter("is_counted").agg(
        count("*"), F.sum("words"), F.sum("vocabulary_share")
    )
    n_docs, n_words, n_distinct_words = (value or 0 for value in train_totals.first())
    train_tokens = n_words + n_docs
    vocab_size = round(n_distinct_words) + (n_docs > 0)

    n_tokens = col("words") + 1
    log_counts = col("log_counts") + math.log10(n_docs + smoothing)
    log_total = math.log10(train_tokens + smoothing * (vocab_size + 1))
    return stats_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known") + int(n_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("log10_probability"),
        "row_hash",
    )


def _aggregate_word_scores(
    smoothing: float, block: pa.Table, words: arrays.Ragged, counts: np.ndarray
) -> pa.Table:
    _, offsets = words
    stats = {
        "words": np.diff(offsets),
        "known": arrays.row_sums(counts > 0, offsets),
        "log_counts": arrays.row_sums(
            np.log10(counts + smoothing), offsets, np.float64
        ),
        # Summed over the training rows, each distinct word contributes exactly one.
        "vocabulary_share": arrays.row_sums(
            1 / np.maximum(counts, 1), offsets, np.float64
        ),
    }
    return pa.table(
        {name: block[name] for name in ("doc_id", "row_hash", "is_counted")} | stats
    )
