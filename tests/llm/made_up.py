"""Synthetic test documents, including edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators.frames import literal_frame

# Names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = (
    """row_hash key_id row size shard slot score kept spans content range position words
    block count label toxic ids features is_counted""".split()
)
COLUMNS = ["doc_id", "text", "lang", "source", *COLLIDING_COLUMNS]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra te vo di pe zu bä gri sto an".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, padding each with defaults."""
    defaults = (None, None, "xx", "web", *COLLIDING_COLUMNS)
    schema = ", ".join(
        f"{name} {'long' if name == 'doc_id' else 'string'}" for name in COLUMNS
    )
    return literal_frame(spark, [(*row, *defaults[len(row) :]) for row in rows], schema)


@cache
def odd_rows() -> tuple[tuple, ...]:
    passage = generate_text(1, 70)
    article = generate_text(2, 300)
    return (
        *(
            (n, generate_text(100 + n, 5 + 9 * n), "xx", f"site {n % 3}")
            for n in range(20)
        ),
        (20, None, None, None),
        (21, "", "xx", None),
        (22, " \t\n", None, "web"),
        (23, "12 + 34 = 46", "xx", "web"),
        (24, article, "xx", "web"),
        (25, article.replace("k", "K"), "xx", "mirror"),
        (26, article.replace("ä", "Ä", 1), "xx", "web"),
        (27, f"{article} mika lone", None, "web"),
        (28, f"{generate_text(3, 90)} {passage}", "xx", "web"),
        (29, f"{passage}\n{generate_text(4, 90)}", "xx", "web"),
        (30, "kalo\0mine \U0001f600 ▁ su ra   漢字", "xx", "web"),
        (31, "mine sura", "xx", "web"),
        (32, "Mine\tsura ", "xx", "web"),
        # Very long texts: one with varied words, one with no whitespace.
        (33, generate_text(5, 40_000), "xx", "web"),
        (34, "a" * 70_000, None, "web"),
        # A duplicate row, a duplicate ID, null IDs and int64 boundary IDs.
        *[(35, generate_text(6, 80), "xx", "web")] * 2,
        (36, generate_text(7, 30), "xx", "web"),
        (36, generate_text(8, 30), "xx", "web"),
        (None, generate_text(9, 30), "xx", "web"),
        (None, article, "xx", "web"),
        (None, None, None, None),
        (-(2**63), generate_text(10, 30), "xx", "web"),
        (2**63 - 1, generate_text(10, 30), "xx", "web"),
    )


def ids_and_texts(rows: Iterable[tuple | dict]) -> tuple[list, list]:
    pairs = [
        (row["doc_id"], row["text"]) if isinstance(row, dict) else row[:2]
        for row in rows
    ]
    return [doc_id for doc_id, _ in pairs], [text for _, text in pairs]
