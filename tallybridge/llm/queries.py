"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars). Two jobs also need
``benchmark`` (item_id, text) or ``labels`` (doc_id, toxic). Each job returns one row per document,
with hashes in place of long texts and lists.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    log1p,
    octet_length,
    sha2,
    size,
    transform,
)

from tallybridge.llm import (
    context_mixing,
    corpus,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    secret_scan,
    sentence_pieces,
    sharding,
    suffix_dedup,
    toxicity,
    unigram,
)

SHARDS = 40
# Maximum position offset allowed for the words of a benchmark passage in a proximity match.
PROXIMITY_SLACK = 2
# Default tokenizer model, located in the directory set by the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, by language, source and length.

    ``law`` names the balanced metric. Shards are recomputed whenever the shard count changes, so
    ``grown_shard``, the shard a document would move to, is always null.
    """
    docs = read_table(spark, data_dir)
    dimensions = ["lang", "source", log1p(octet_length(corpus.text_or_empty()))]
    return sharding.assign_shards(docs, dimensions, shards=SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes and hash the remaining text."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the newest (largest id) to keep."""
    return exact_dedup.mark_exact_duplicates(
        read_table(spark, data_dir), keep="largest"
    ).drop("row_hash")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with at least 80% Jaccard similarity on five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir)).drop(
        "is_first", "row_hash"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, count them by kind, and hash the pattern-based ones."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return secret_scan.find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda s: s.kind != "random")), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("random").alias("n_random"),
    )


def tokenise(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and whether the encoding round-trips."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = sentence_pieces.encode(docs, sentence_pieces.load_vocabulary(model_path))
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long")
    return encoded.select("doc_id", "ids", n_tokens.alias("n_tokens"), "round_trips")


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it round-trips."""
    return tokenise(read_table(spark, data_dir), model_path)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = corpus.in_fold(2, 4)
    predicted = language_id.identify_languages(
        docs, language_id.learn_profiles(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with an exact or near match to ten consecutive words of a benchmark item."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination(docs, benchmark, slack=PROXIMITY_SLACK).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a context-mixing model and a unigram baseline.

    10% of documents are held out from training for evaluation.
    """
    docs = read_table(spark, data_dir)
    held_out = corpus.in_fold(0, 10)
    baseline = unigram.unigram_scores(docs, ~held_out).withColumn(
        "key_id", corpus.key_id()
    )
    model_scores = context_mixing.score(
        docs, context_mixing.train(docs.filter(~held_out))
    )
    model_scores = model_scores.groupBy(corpus.key_id(), "row_hash").agg(
        (-F.min("bits") * math.log10(2)).alias("score"),
        F.min("bits_per_byte").alias("bits_per_byte"),
    )
    return baseline.join(model_scores, corpus.ROW_KEY).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens"),
        col("log10_probability").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of labels for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = corpus.in_fold(0, 5)
    classifier = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(docs, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


JOBS = (
    document_shards,
    repeated_passages,
    exact_copies,
    near_copies,
    secret_spans,
    token_ids,
    languages,
    benchmark_overlap,
    language_model_scores,
    toxicity_scores,
)
