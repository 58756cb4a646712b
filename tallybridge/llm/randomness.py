"""Column expressions that distinguish random tokens, such as secret keys, from ordinary text.

A token's encoding is the smallest standard alphabet that covers it. Three tests check whether its
symbols could be independent, uniform draws from that alphabet: a chi-squared test on symbol counts,
a runs test on character classes, and a serial correlation test on adjacent symbols.

These tests have low power on short tokens, so passing them proves little. The same counts and runs
are therefore also compared with an ordinary-text baseline, which repeats symbols and rarely changes
class. This evidence score grows with token length and is used to control the false discovery rate.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    greatest,
    hypot,
    lit,
    position,
    replace,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)


class Encoding(NamedTuple):
    """An alphabet split into character classes, with the class transition rate of ordinary text.

    The rate is None if it is no lower than that of random text.
    """

    name: str
    classes: tuple[str, ...]
    ordinary_changes: float | None = None


# Ordered by ascending alphabet size. Alphabets with a single character class are split in half.
ENCODINGS = (
    Encoding("decimal", (digits[:5], digits[5:])),
    Encoding("hex", (digits, "abcdef"), 0.3),
    Encoding("upper hex", (digits, "ABCDEF"), 0.3),
    Encoding("lower case", (ascii_lowercase[:13], ascii_lowercase[13:])),
    Encoding("upper case", (ascii_uppercase[:13], ascii_uppercase[13:])),
    Encoding("base32", (ascii_uppercase, "234567"), 0.1),
    Encoding("base36", (digits, ascii_lowercase), 0.1),
    Encoding("upper base36", (digits, ascii_uppercase), 0.1),
    Encoding("letters", (ascii_uppercase, ascii_lowercase)),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits), 0.3),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/"), 0.3),
)
# Index of coincidence of ordinary text: the probability that two letters are the same.
BASELINE_COINCIDENCE = 1 / 16
# Fraction of truly random tokens that each of the three tests may reject.
SIGNIFICANCE_LEVEL = 1e-4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with the token's ``encoding``, each test's z-score, and the overall results.

    ``passes`` is true if none of ``chi_squared``, ``runs`` and ``serial`` rejects randomness.
    ``evidence`` is how much more random the token is than ordinary text, in standard deviations.
    """
    normalised = translate(token, "-_=", "+/")
    return let(let(let(normalised, _with_encoding), _with_statistics), _evaluate_tests)


def _with_encoding(token: Column) -> Column:
    matches = (
        when(
            token.rlike(f"^[{re.escape(''.join(encoding.classes))}]*$"),
            _encoding_constants(encoding),
        )
        for encoding in ENCODINGS
    )
    return struct(token.alias("token"), coalesce(*matches).alias("encoding"))


def _encoding_constants(encoding: Encoding) -> Column:
    alphabet = "".join(encoding.classes)
    class_probs = [len(symbols) / len(alphabet) for symbols in encoding.classes]
    p_same = sum(p**2 for p in class_probs)
    constants = {
        "name": encoding.name,
        "alphabet": alphabet,
        "classes": "".join(
            str(i) * len(symbols) for i, symbols in enumerate(encoding.classes)
        ),
        "size": float(len(alphabet)),
        "changes": 1 - p_same,
        # Variance of one class transition plus its covariance with the two adjacent transitions.
        "change_variance": p_same * (1 - p_same)
        + 2 * (sum(p**3 for p in class_probs) - p_same**2),
        "ordinary_changes": encoding.ordinary_changes or 1 - p_same,
        "ordinary_coincidence": max(BASELINE_COINCIDENCE, 2 / len(alphabet)),
    }
    return struct(*(lit(value).alias(name) for name, value in constants.items()))


def _with_statistics(known: Column) -> Column:
    token = known["token"]
    encoding = known["encoding"]
    length = F.length(token)
    alphabet = encoding["alphabet"]
    counts = transform(
        split(alphabet, ""), lambda s: length - F.length(replace(token, s))
    )
    values = transform(split(token, ""), lambda symbol: position(symbol, alphabet))
    mean = (encoding["size"] + 1) / 2

    def get_class(value: Column) -> Column:
        return substring(encoding["classes"], value, 1)

    def compute_statistics(values: Column) -> Column:
        pairs = F.slice(values, 1, length - 1), F.slice(values, 2, length - 1)
        transitions = zip_with(
            *pairs, lambda a, b: (get_class(a) != get_class(b)).cast("int")
        )
        products = zip_with(*pairs, lambda a, b: (a - mean) * (b - mean))
        return struct(
            encoding.alias("encoding"),
            length.cast("double").alias("length"),
            _array_sum(transform(counts, lambda count: F.pow(count, 2))).alias(
                "squared_counts"
            ),
            _array_sum(transitions).alias("changes"),
            _array_sum(products).alias("products"),
        )

    return let(values, compute_statistics)


def _evaluate_tests(measured: Column) -> Column:
    encoding = measured["encoding"]
    length = measured["length"]
    size, num_bigrams = encoding["size"], length - 1

    # The Wilson-Hilferty cube root transform makes chi-squared approximately normal.
    reduced_chi_squared = (size * measured["squared_counts"] / length - length) / (
        size - 1
    )
    variance = 2 / (9 * (size - 1))
    z_scores = {
        "chi_squared": (cbrt(reduced_chi_squared) - 1 + variance) / sqrt(variance),
        "runs": (measured["changes"] - num_bigrams * encoding["changes"])
        / sqrt(num_bigrams * encoding["change_variance"]),
        "serial": measured["products"] * 12 / (size * size - 1) / sqrt(num_bigrams),
    }
    passes = greatest(*map(F.abs, z_scores.values())) <= -NormalDist().inv_cdf(
        SIGNIFICANCE_LEVEL / 2
    )

    # Compare coincidences (pairs of equal symbols) and class transitions with ordinary text, whose
    # symbol frequencies vary by about half their mean. Each z-score is weighted by its expected
    # value for a random token.
    baseline = encoding["ordinary_coincidence"]
    num_pairs = length * num_bigrams / 2
    coincidence_std = sqrt(
        num_pairs * baseline * (1 - baseline + (length - 2) * baseline / 2)
    )
    coincidence_z = (
        num_pairs * baseline - (measured["squared_counts"] - length) / 2
    ) / coincidence_std
    coincidence_weight = num_pairs * (baseline - 1 / size) / coincidence_std
    baseline = encoding["ordinary_changes"]
    transition_std = sqrt(num_bigrams * baseline * (1 - baseline))
    transition_z = (measured["changes"] - num_bigrams * baseline) / transition_std
    transition_weight = num_bigrams * (encoding["changes"] - baseline) / transition_std
    evidence = coincidence_z * coincidence_weight + transition_z * transition_weight
    return struct(
        encoding["name"].alias("encoding"),
        *(score.alias(name) for name, score in z_scores.items()),
        passes.alias("passes"),
        (evidence / hypot(coincidence_weight, transition_weight)).alias("evidence"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
