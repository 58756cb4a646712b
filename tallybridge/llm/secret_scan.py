"""Secret detection in documents, using only built-in DataFrame functions.

Regexes match secrets with a known format. Long tokens are also scored with the statistical tests in
``randomness``. Score thresholds are computed over the whole corpus with the Benjamini-Hochberg
procedure, separately for each encoding and log2 length bucket: among a billion long words a few
look random by chance, while nearly every long base64 token is a key.

The texts are read once and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallybridge.llm import corpus
from tallybridge.llm.randomness import run_randomness_tests, let
from tallybridge.sources.scratch import materialize

# Span kinds, in tie-break order for spans with the same start.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"

# Scores are bucketed into levels of LEVEL_WIDTH standard deviations, capped at LAST_LEVEL.
LEVEL_WIDTH, LAST_LEVEL = 0.1, 80


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    min_token_length: int = MIN_ASSIGNED_LENGTH,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (structs of ``kind``, ``start``, ``end``).

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, then in ``KINDS`` order. Spans of different kinds may overlap.

    * ``assign``: a keyword such as "password" together with its assigned value.
    * ``access``: a cloud access key id.
    * ``hex``: a long hexadecimal string.
    * ``random``: a token of at least ``min_token_length`` characters that tests as random. If the
      tests' model holds, at most about ``false_discovery_rate`` of these are false positives.

    Null and empty texts have no spans. Duplicate rows each get their own result.
    """
    if not 0 < false_discovery_rate < 0.5 or min_token_length < 2:
        raise ValueError(
            "The rate must be between 0 and 0.5, and tokens need two symbols."
        )
    assignments = F.filter(
        _find_matches(ASSIGNMENT),
        lambda m: length(regexp_extract(m["value"], ASSIGNMENT, 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    pattern_spans = concat(
        _spans(assignments, "assign"),
        _spans(_find_matches(ACCESS_KEY), "access"),
        _spans(_find_matches(HEX_STRING), "hex"),
    )
    tokens = transform(
        _find_matches(f"[A-Za-z0-9+/_-]{{{min_token_length},}}={{0,2}}"), _score_token
    )
    scanned = materialize(
        docs.select(corpus.doc_id(), corpus.text_or_empty()).select(
            "doc_id", pattern_spans.alias("announced"), tokens.alias("tokens")
        )
    )

    levels = _fdr_thresholds(scanned.select(inline("tokens")), false_discovery_rate)
    thresholds = map_from_arrays(
        lit(list(levels)).cast("array<string>"),
        lit(list(levels.values())).cast("array<int>"),
    )
    flagged = F.filter(
        "tokens", lambda t: t["level"] >= try_element_at(thresholds, t["family"])
    )
    spans = transform(
        sort_array(concat("announced", _spans(flagged, "random"))),
        lambda span: struct(
            lit(list(KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def _find_matches(pattern: str) -> Column:
    """Return leftmost non-overlapping matches in ``text``, as ``start``, ``end`` and ``value``.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(values))
        lengths = zip_with(values, gaps, lambda value, gap: length(gap) + length(value))
        ends = when(size(values) > 0, let(lengths, _prefix_sums)).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all("text", lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending each sum would copy the array."""
    powers = sequence(lit(0), floor(log2(size(numbers))))
    return aggregate(
        transform(powers, lambda power: F.pow(2, power).cast("int")),
        numbers,
        lambda acc, stride: transform(
            acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0))
        ),
    )


def _spans(matches: Column, kind: str) -> Column:
    rank = lit(KINDS.index(kind)).alias("rank")
    return transform(
        matches,
        lambda m: struct(m["start"].alias("start"), rank, m["end"].alias("end")),
    )


def _score_token(match: Column) -> Column:
    """Return a token's offsets, ``family`` (encoding and length bucket) and score ``level``."""

    def summarize(result: Column) -> Column:
        length_bucket = floor(log2(length(match["value"])))
        level = when(result["passes"], floor(result["evidence"] / LEVEL_WIDTH))
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            concat_ws("/", result["encoding"], length_bucket).alias("family"),
            least(greatest(level, lit(0)), lit(LAST_LEVEL)).alias("level"),
        )

    return let(run_randomness_tests(match["value"]), summarize)


def _fdr_thresholds(tokens: DataFrame, fdr: float) -> dict[str, int]:
    """Return each family's lowest level with an estimated false discovery rate of at most ``fdr``.

    Only a histogram is collected, bounded by the number of encodings, length buckets and levels.
    """
    histograms = defaultdict(dict)
    for family, level, count in tokens.groupBy("family", "level").count().collect():
        histograms[family][level] = count
    thresholds = {}
    for family, counts in histograms.items():
        num_tested, num_flagged = sum(counts.values()), 0
        for level in sorted(counts, reverse=True):
            num_flagged += counts[level]
            if num_tested * NormalDist().cdf(-level * LEVEL_WIDTH) <= fdr * num_flagged:
                thresholds[family] = level
    return thresholds
