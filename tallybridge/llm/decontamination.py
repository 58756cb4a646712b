"""Detect benchmark passages in training text using a positional inverted index.

The corpus is tokenised once into materialized postings of term, document and position. Each window
of a benchmark item is a phrase query. A query intersects the postings of its two rarest terms,
shifted by their relative offset, and looks up the remaining terms only where both occur. This
avoids generating candidates from the long posting lists of common words.
The implementation uses only DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tallybridge.llm import corpus
from tallybridge.llm.corpus import ROW_KEY
from tallybridge.session import coalesce_summary
from tallybridge.sources.scratch import materialize

# A word is a run of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum benchmark size for broadcasting its derived tables; above this they are shuffled.
BROADCAST_BENCHMARK_BYTES = 4 * 2**20
# Hash width of the filter that selects documents with remaining candidates.
DOCUMENT_FILTER_BITS = 22


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized tables for running one benchmark's phrase queries.

    ``documents`` holds ``n_words`` for every corpus row. ``postings`` holds the ``position`` of
    each occurrence of a benchmark ``term``. ``phrase_terms`` lists the terms of each distinct
    phrase by ``offset``, with ``rarity`` 1 for the rarest term. ``phrase_items`` maps each phrase
    to its source benchmark items.
    """

    documents: DataFrame
    postings: DataFrame
    phrase_terms: DataFrame
    phrase_items: DataFrame


def build_index(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> PositionalIndex:
    """Index ``docs`` for a ``benchmark`` with ``item_id`` and ``text`` columns.

    Phrases are sliding windows of ``window_size`` words; a shorter item forms a single phrase. Null
    text has no words, and items without words produce no phrases.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word.")
    should_broadcast = corpus.total_bytes(benchmark) <= BROADCAST_BENCHMARK_BYTES
    maybe_broadcast = broadcast if should_broadcast else lambda df: df

    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    phrases = materialize(
        benchmark.select(col("item_id").cast("string"), _words().alias("words"))
        .filter("size(words) > 0")
        .select(
            coalesce("item_id", lit("")).alias("item_id"),
            explode(
                transform(starts, lambda start: F.slice("words", start, window_size))
            ).alias("words"),
        )
        .withColumn("entry", monotonically_increasing_id())
    )
    distinct_phrases = materialize(
        coalesce_summary(phrases.groupBy("words").agg(F.min("entry").alias("phrase")))
    )
    phrase_words = distinct_phrases.select(
        "phrase",
        size("words").alias("length"),
        posexplode("words").alias("offset", "word"),
    )
    words = coalesce_summary(phrase_words.select("word").distinct())
    vocabulary = maybe_broadcast(
        materialize(words.withColumn("term", monotonically_increasing_id()))
    )

    # Always keep a document's first token, which also serves as its row in the documents table.
    is_first_token = coalesce("position", lit(0)) == 0
    tokens = materialize(
        docs.select(corpus.doc_id(), corpus.row_hash(), _words().alias("words"))
        .withColumn("n_words", size("words").cast("long"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .join(vocabulary, "word", "left")
        .filter(col("term").isNotNull() | is_first_token)
        .select("doc_id", "row_hash", "n_words", "position", "term")
    ).withColumn("key_id", corpus.key_id())
    postings = tokens.filter("term IS NOT NULL").select("term", *ROW_KEY, "position")

    rarity_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked_terms = (
        phrase_words.join(vocabulary, "word")
        .join(
            maybe_broadcast(coalesce_summary(postings.groupBy("term").count())),
            "term",
            "left",
        )
        .withColumn("rarity", row_number().over(rarity_window))
    )
    phrase_terms = materialize(coalesce_summary(ranked_terms.drop("word", "count")))
    return PositionalIndex(
        tokens.filter(is_first_token).select("doc_id", *ROW_KEY, "n_words"),
        postings,
        maybe_broadcast(phrase_terms),
        maybe_broadcast(
            phrases.join(distinct_phrases, "words").select("phrase", "item_id")
        ),
    )


def find_phrases(index: PositionalIndex, slack: int = 0) -> DataFrame:
    """Return every ``phrase`` match in each document, with its ``start`` and ``length`` in words.

    A match ``is_exact`` if every word is at its expected position relative to the rarest word. A
    positive ``slack`` also allows proximity matches, where each word may be up to ``slack``
    positions away. These catch passages with an inserted word or two swapped words.
    """
    anchor_terms = index.phrase_terms.filter("rarity = 1")
    candidates = index.postings.join(anchor_terms, "term").select(
        *ROW_KEY,
        "phrase",
        "length",
        (col("position") - col("offset")).alias("start"),
        lit(True).alias("is_exact"),
    )
    second_terms = index.phrase_terms.filter("rarity = least(length, 2)")
    filtered_postings = index.postings.join(second_terms.select("term"), "term", "semi")
    candidates = corpus.materialize_with_cleanup(
        _intersect_postings(candidates, second_terms, filtered_postings, slack).drop(
            "found"
        )
    )

    # Broadcast at most 2**DOCUMENT_FILTER_BITS hashes to prune most postings before the shuffle.
    filter_hash = pmod("row_hash", lit(2**DOCUMENT_FILTER_BITS))
    candidate_hashes = broadcast(
        coalesce_summary(candidates.select(filter_hash.alias("mark")).distinct())
    )
    filtered_postings = index.postings.join(
        candidate_hashes, filter_hash == col("mark"), "semi"
    )
    remaining_terms = index.phrase_terms.filter("rarity >= least(length, 3)")
    matches = _intersect_postings(candidates, remaining_terms, filtered_postings, slack)
    return corpus.materialize_with_cleanup(
        matches.filter("found = greatest(length - 2, 1)").drop("found")
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, slack: int = 0
) -> DataFrame:
    """Measure each document's overlap with the benchmark, comparing words after lower-casing A-Z.

    For each row, returns ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches, overlaps
    counted once), ``items`` (their item ids as sorted strings), ``near_items`` (items with only
    proximity matches) and ``row_hash``.

    Null text has no words. Duplicate rows get the same metrics. Items that share an id count as
    one, and a null item id is reported as an empty string. An empty benchmark yields no matches.
    """
    index = build_index(docs, benchmark, window_size)
    matches = find_phrases(index, slack)
    hit_counts = (
        matches.filter("is_exact")
        .select(
            *ROW_KEY, expr("explode(sequence(start, start + length - 1)) AS position")
        )
        .groupBy(ROW_KEY)
        .agg(size(collect_set("position")).cast("long").alias("n_hit"))
    )
    matched_items = (
        matches.join(index.phrase_items, "phrase")
        .groupBy(ROW_KEY)
        .agg(
            collect_set(when(col("is_exact"), col("item_id"))).alias("items"),
            collect_set("item_id").alias("all_items"),
        )
    )
    empty_array = array().cast("array<string>")
    return (
        index.documents.join(hit_counts, ROW_KEY, "left")
        .join(matched_items, ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            sort_array(coalesce("items", empty_array)).alias("items"),
            sort_array(nvl(array_except("all_items", "items"), empty_array)).alias(
                "near_items"
            ),
            "row_hash",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows with an exact benchmark match, preserving all columns."""
    return corpus.exclude_rows(
        docs, contamination(docs, benchmark, window_size).filter("n_hit > 0")
    )


def _words() -> Column:
    return regexp_extract_all(
        corpus.lower_ascii(corpus.text_or_empty()), lit(WORD_PATTERN), 0
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return candidates matching any of ``terms`` within ``slack``, with the count in ``found``.

    The range join uses position bins sized from ``slack``, so each term probes at most two bins.
    """
    bin_width = 4 * slack + 1
    expected_pos = col("start") + col("offset")
    bins = sequence(
        floor((expected_pos - slack) / bin_width),
        floor((expected_pos + slack) / bin_width),
    )
    probes = candidates.join(terms.drop("length"), "phrase").withColumn(
        "zone", explode(bins)
    )
    binned_postings = postings.withColumn("zone", floor(col("position") / bin_width))
    match_count = size(collect_set("offset"))
    exact_count = size(
        collect_set(when(col("position") == expected_pos, col("offset")))
    )
    return (
        probes.join(binned_postings, [*ROW_KEY, "term", "zone"])
        .filter(F.abs(col("position") - expected_pos) <= slack)
        .groupBy(*ROW_KEY, "phrase", "length", "start")
        .agg(
            match_count.alias("found"),
            (F.min("is_exact") & (exact_count == match_count)).alias("is_exact"),
        )
    )
