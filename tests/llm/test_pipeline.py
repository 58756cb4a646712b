"""Test which rows each pipeline stage drops, and that all jobs handle empty tables."""

import base64
import random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from tallybridge.llm import __main__ as command_line
from tallybridge.llm import queries
from tallybridge.operators.frames import literal_frame
from tallybridge.session import map_concurrently
from tests.llm.made_up import COLUMNS, documents, odd_rows, generate_text
from tests.support import assert_same_rows

ARTICLE_WITHOUT_ID = (None, odd_rows()[24][1])
# Edge-case rows that each stage should drop. Each entry selects one row, by ID or by (ID, text).
DROPPED = {
    "language_id": [20, 21, 22, 23, (None, None)],
    "exact_dedup": [20, 24, 35, -(2**63), (None, None), ARTICLE_WITHOUT_ID],
    "jaccard_join": [25, 26, 27, 32, 35, 2**63 - 1, ARTICLE_WITHOUT_ID],
    "decontamination": [28, 29, (None, generate_text(9, 30))],
}
# The Italian, Finnish and gibberish texts are synthetic test data.
UNKNOWN_LANGUAGE_TEXTS = {
    "italian sentence": (
        "La mattina presto il mercato della piazza si riempie di gente che cerca frutta fresca."
    ),
    "italian paragraph": (
        "La mattina presto il mercato della piazza si riempie di gente che cerca frutta fresca, "
        "formaggi e pane appena sfornato. Gli anziani chiacchierano vicino alla fontana mentre i "
        "ragazzi corrono verso la scuola, e nessuno sembra accorgersi della pioggia."
    ),
    "finnish": "Aamulla varhain tori täyttyy ihmisistä, jotka etsivät tuoreita hedelmiä ja juustoa.",
    "base64": base64.b64encode(random.Random(1).randbytes(600)).decode(),
    "random letters": "".join(
        random.Random(1).choices(ascii_lowercase + "    ", k=3000)
    ),
}


def write_corpus(spark, data_dir, rows, benchmark_texts) -> str:
    tables = {
        "documents": documents(spark, rows),
        "benchmark": literal_frame(
            spark, enumerate(benchmark_texts), "item_id long, text string"
        ),
        "labels": literal_frame(spark, [], "doc_id long, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", DROPPED)
def test_stage_drops_only_expected_edge_case_rows(spark, odd_docs, tmp_path, name):
    data_dir = write_corpus(
        spark, tmp_path, [], [generate_text(1, 15), generate_text(9, 12)]
    )
    expected_rows = list(odd_rows())
    for row_key in DROPPED[name]:
        expected_rows.remove(
            next(row for row in expected_rows if row_key in (row[0], row[:2]))
        )
    actual = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, data_dir)
    assert actual.columns == COLUMNS
    assert_same_rows(actual, documents(spark, expected_rows))


@pytest.fixture(scope="module")
def known_rows(sample_rows) -> list[tuple]:
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in sample_rows]
    return rows + [
        (doc_id, " ".join(text.split()[:3]), lang) for doc_id, text, lang in rows[:100]
    ]


@pytest.fixture(scope="module")
def recognised(spark, known_rows):
    unknown_rows = [
        (-1, text, lang)
        for text in UNKNOWN_LANGUAGE_TEXTS.values()
        for lang in ("es", None)
    ]
    filtered_docs = corpus_pipeline.keep_known_languages(
        spark, documents(spark, known_rows + unknown_rows), ""
    )
    return filtered_docs.select("doc_id", "text", "lang").collect()


def test_language_filter_keeps_known_languages_including_short_texts(
    recognised, known_rows
):
    assert_same_rows([tuple(row) for row in recognised if row.doc_id >= 0], known_rows)


@pytest.mark.parametrize("name", UNKNOWN_LANGUAGE_TEXTS)
def test_language_filter_drops_unknown_languages_and_gibberish(recognised, name):
    assert not [row for row in recognised if row.text == UNKNOWN_LANGUAGE_TEXTS[name]]


def test_tokenization_stage_encodes_all_edge_case_rows(spark, odd_docs):
    encoded = corpus_pipeline.encode_pieces(spark, odd_docs, "")
    expected = [(doc_id, bool(text), True) for doc_id, text, *_ in odd_rows()]
    assert_same_rows(
        encoded.selectExpr("doc_id", "n_tokens > 0", "round_trips"), expected
    )


def test_pipeline_keeps_only_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120)) for n in range(10, 30)]
    dirty_rows = [
        (1, "Совсем другая письменность", None),
        (2, clean_rows[0][1].replace("m", "M")),
        (31, f"{clean_rows[1][1]} one more"),
        (
            32,
            f"{generate_text(50, 100)} {generate_text(51, 10)} {generate_text(52, 100)}",
        ),
    ]
    data_dir = write_corpus(
        spark, tmp_path, clean_rows + dirty_rows, [generate_text(51, 30)]
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        result.select("doc_id", "round_trips"), [(n, True) for n, _ in clean_rows]
    )


def test_every_job_returns_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    jobs = [corpus_pipeline.run, *queries.JOBS]
    results = map_concurrently(
        spark, lambda job: job(spark.newSession(), data_dir).collect(), jobs
    )
    assert results == [[]] * len(jobs)


def test_job_runs_from_the_command_line(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [(1, "Kalo")], [])
    output = str(tmp_path / "ids")
    command_line.run(spark, command_line.parse(["token_ids", data_dir, output]))
    assert spark.read.parquet(output).select("doc_id", "round_trips").collect() == [
        (1, True)
    ]
