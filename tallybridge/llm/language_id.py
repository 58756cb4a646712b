"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or document. The out-of-place
distance between two profiles sums the rank differences of the document's n-grams, with the maximum
penalty for n-grams missing from the language. The prediction is the nearest language.

N-grams have one to three characters and come from lower-cased alphabetic words, each padded with a
space on both sides. Each n-gram is packed into one integer, using ``CHARACTER_BITS`` per character.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    median,
    row_number,
)

from tallybridge.llm import arrays, corpus, tasks

UNDETERMINED = "und"
CHARACTER_BITS = 21
# Profiles are shipped to every task, so their number is capped. ISO 639-3 has fewer languages.
MAX_LANGUAGES = 10_000

_SPACE = ord(" ")
_CHARACTER_MASK = 2**CHARACTER_BITS - 1
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles for ``languages``, stored as parallel arrays sorted by ``grams``."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def nearest(self, text: str, document_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum distance."""
        return self._compare(text, document_size)[:2]

    def nearest_with_spread(
        self, text: str, document_size: int
    ) -> tuple[str, float, float, int]:
        """Return the nearest language and its n-gram scores' mean, standard deviation and count."""
        language, score, similarity, num_grams = self._compare(text, document_size)
        if not num_grams:
            return language, score, 0.0, 0
        variance = np.square(similarity / self.size).sum() / num_grams - score**2
        return language, score, max(variance, 0) ** 0.5, num_grams

    def _compare(
        self, text: str, document_size: int
    ) -> tuple[str, float, np.ndarray, int]:
        """Return the nearest language, score, matched n-gram similarities and profile length."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, np.zeros(0), 0
        profile = grams[np.argsort(-counts, kind="stable")[:document_size]]
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - starts
        entries = arrays.concat_ranges(starts, match_counts)
        rank_diff = np.abs(
            self.rank[entries] - np.repeat(np.arange(len(profile)), match_counts)
        )
        similarity = np.maximum(self.size - rank_diff, 0)
        language_totals = np.bincount(
            self.language[entries], similarity, len(self.languages)
        )
        best = language_totals.argmax()
        score = language_totals[best] / (self.size * len(profile))
        return (
            self.languages[best],
            score,
            similarity[self.language[entries] == best],
            len(profile),
        )


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts."""
    points = arrays.normalised_code_points(text, np.strings.isalpha).astype(np.int64)
    points = np.append(points, _SPACE)
    trigrams = (
        points[:-2] << CHARACTER_BITS | points[1:-1]
    ) << CHARACTER_BITS | points[2:]
    trigrams.sort()
    starts = arrays.run_starts(trigrams)
    trigrams, counts = trigrams[starts], np.diff(starts, append=len(trigrams))

    # Sorting the trigrams also groups their bigram and unigram prefixes into contiguous runs.
    bigrams = trigrams >> CHARACTER_BITS
    unigrams = trigrams >> 2 * CHARACTER_BITS
    bigram_starts = arrays.run_starts(bigrams)
    unigram_starts = arrays.run_starts(unigrams)
    within_word = (bigrams & _CHARACTER_MASK) != _SPACE
    grams = np.concatenate(
        [unigrams[unigram_starts], bigrams[bigram_starts], trigrams[within_word]]
    )
    sums = [
        np.add.reduceat(counts, indices) for indices in (unigram_starts, bigram_starts)
    ]
    return (
        grams[grams != _SPACE],
        np.concatenate([*sums, counts[within_word]])[grams != _SPACE],
    )


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang`` across all of its documents.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted.
    Frequency ties are broken by n-gram length, then by code point.
    """

    def count_grams(batches):
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                grams, counts = gram_counts(" ".join(texts))
                languages = pa.repeat(language, len(grams))
                yield pa.record_batch(
                    {"lang": languages, "gram": grams, "count": counts}
                )

    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    labelled = docs.select(col("lang").cast("string"), corpus.text()).dropna()
    ranked = corpus.materialize_with_cleanup(
        tasks.map_batches(labelled, count_grams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", row_number().over(rank_window).alias("rank"))
        .filter(col("rank") <= size)
    )
    if ranked.filter("rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values; is it a language?"
        )
    entries = ranked.toArrow().sort_by("gram")
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    grams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy()
    return LanguageProfiles(tuple(languages), size, grams, language_indices, ranks - 1)


def predict_language(profiles: LanguageProfiles, document_size: int = 400) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` based on the top n-grams of ``text``.

    The score is 1 - distance / maximum distance. Ties are broken by language name. The result is
    ``UNDETERMINED`` with score 0 if the text is null, the text has no letters, or ``profiles`` is
    empty.
    """

    @arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        tasks.configure_memory_reuse()
        results = [
            profiles.nearest(text.as_py() or "", document_size) for text in texts
        ]
        return pa.array(
            results, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return nearest_language(corpus.text())


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id`` with ``lang_pred`` and ``score`` from ``predict_language``."""
    return docs.select(
        corpus.doc_id(), predict_language(profiles).alias("best")
    ).select("doc_id", "best.*")


def drop_unrecognised(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    median_fraction: float = 0.6,
    document_size: int = 400,
) -> DataFrame:
    """Keep the rows that match one of the language profiles, with all columns unchanged.

    A text must score above ``min_score`` and above ``median_fraction`` of its predicted language's
    median score, computed over the rows whose ``lang`` label agrees with that prediction. The
    second threshold has a tolerance of two standard errors so that clean short texts are kept.
    The error uses the language's median standard deviation, so foreign words cannot inflate it.
    Texts with digits use their own standard deviation, since numbers and keys match no language.

    Null texts, texts without letters and texts in an unknown script are dropped. If ``profiles`` is
    empty there is nothing to score against, so every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(corpus.text().rlike(r"\p{L}"))

    @arrow_udf("nearest string, score double, spread double, grams long")
    def score_texts(texts: pa.Array) -> pa.Array:
        tasks.configure_memory_reuse()
        results = [
            profiles.nearest_with_spread(text.as_py() or "", document_size)
            for text in texts
        ]
        fields = {"nearest": pa.string(), "score": pa.float64(), "spread": pa.float64()}
        return pa.array(results, pa.struct({**fields, "grams": pa.int64()}))

    label = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    columns = (corpus.doc_id(), corpus.row_hash(), label, corpus.text().rlike("[0-9]"))
    names = ("doc_id", "row_hash", "lang", "has_digits")
    scores = docs.select(*columns, score_texts(corpus.text())).toDF(*names, "best")
    scores = corpus.materialize_with_cleanup(scores.select(*names, "best.*"))
    # Rounding limits the number of distinct values the exact median must hold in memory.
    medians = (
        median(F.round(name, 3)).alias(f"usual_{name}") for name in ("score", "spread")
    )
    baselines = scores.filter("lang = nearest").groupBy("nearest").agg(*medians)
    standard_error = expr(
        "IF(has_digits, spread, usual_spread) / sqrt(greatest(grams, 1))"
    )
    threshold = col("usual_score") * median_fraction - 2 * standard_error
    has_low_score = col("score") <= greatest(threshold, lit(min_score))
    dropped = scores.join(broadcast(baselines), "nearest", "left").filter(has_low_score)
    return corpus.exclude_rows(
        docs, corpus.materialize_with_cleanup(dropped.select("doc_id", "row_hash"))
    )
