"""Streams reach the batch result whatever the order of arrival, the batches and the stops."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from time import monotonic, sleep

import pytest

from tallybridge import model
from tallybridge.operators.frames import literal_frame
from tallybridge.plans.sql import IS_VALID_CHANGE
from tallybridge.sources.folders import Folder
from tallybridge.streaming import delivery, feeds, loads, sinks, sql
from tallybridge.streaming.queries import Pace
from tests.awkward import START
from tests.support import (
    add_file,
    assert_lines_are_staged_once,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    to_sorted_rows,
    write_tables,
)

FINAL_RESULTS = {
    loads.ingest_extracts: sql.LOAD_LOG,
    loads.live_scorecard: sql.LIVE_SCORECARD,
    loads.orphan_watch: sql.OPEN_ORPHANS,
    feeds.daily_pass_rates: sql.DAILY_PASS_RATES,
    delivery.change_delivery: sql.DELIVERY_STATUSES,
    feeds.upsert_staging: sql.CURRENT_STAGING,
    feeds.open_differences: sql.OPEN_DIFFERENCES,
}


class Interrupted(Pace):
    """Stops at the worst moment: a batch is stored, but the stream has not yet recorded that."""

    def run(self, stream, folder, sink):
        def store_and_fail(batch, batch_id):
            sink(batch, batch_id)
            raise RuntimeError("made to stop")

        super().run(stream, folder, store_and_fail)


@pytest.mark.parametrize("job", FINAL_RESULTS, ids=lambda job: job.__name__)
def test_stream_resumes_without_losing_or_doubling(spark, awkward_rows, tmp_path, job):
    data_dir = tmp_path / "input"
    output = tmp_path / "output"

    def deliver(part: int) -> None:
        for table, rows in awkward_rows.items():
            if table is not model.SRC_MARA:
                add_file(data_dir, table, rows[part::3])

    add_file(data_dir, model.SRC_MARA, awkward_rows[model.SRC_MARA])
    deliver(0)
    assert_matches_sql(job(spark, data_dir, output), data_dir, FINAL_RESULTS[job])

    deliver(1)
    deliver(2)
    with pytest.raises(Exception, match="made to stop"):
        job(spark, data_dir, output, Interrupted(files_per_batch=1))
    job(spark, data_dir, output, Pace(files_per_batch=1))
    assert_matches_sql(job(spark, data_dir, output), data_dir, FINAL_RESULTS[job])

    if job is loads.ingest_extracts:
        assert_lines_are_staged_once(spark, data_dir, output)
        state = spark.read.format("statestore").load(str(output / "checkpoint"))
        assert state.select("key.*").columns == ["file_name", "line_no"]
        assert "line:" not in state.schema.simpleString()
    if job is feeds.upsert_staging:
        unusable = run_duckdb_query(
            data_dir,
            f"SELECT DISTINCT * FROM src_mara_changes WHERE NOT ({IS_VALID_CHANGE})",
        )
        quarantine = spark.read.parquet(str(output / "quarantine"))
        assert_same_rows(quarantine.drop("reason", "batch"), unusable)


def test_timely_copy_counts_behind_one_that_is_too_early(spark, tmp_path):
    def change(minutes: int, *ids: int, weight) -> tuple:
        moment = START + timedelta(minutes=minutes)
        return (*ids, "U", "A", "ROH", "M", "G", "KG", weight, None, moment, moment)

    data_dir = tmp_path / "input"
    output = tmp_path / "output"
    write_tables(data_dir, {model.MARA_CHANGES: [change(2, 11, 1, weight=5.0)]})
    assert delivery.change_delivery(spark, data_dir, output).isEmpty()
    add_file(data_dir, model.MARA_CHANGES, [change(-6, 12, 1, weight=4.0)])
    add_file(data_dir, model.SRC_MARA_CHANGES, [change(0, 1, weight="4")])
    verdicts = delivery.change_delivery(spark, data_dir, output)
    assert_same_rows(verdicts, [(1, "A", "altered", 11, 120.0)])


def test_polling_stream_takes_files_as_they_come(spark, tmp_path):
    data_dir = tmp_path / "input"
    output = tmp_path / "output"
    write_tables(data_dir, {model.MAKT: [("1", "E", "early"), ("2", "E", "early")]})

    def wait_for_batch(number: int) -> None:
        deadline = monotonic() + 120
        while not (output / "checkpoint" / "commits" / str(number)).exists():
            assert monotonic() < deadline and not running.done()
            sleep(0.1)

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            loads.orphan_watch, spark, data_dir, output, Pace(poll_seconds=1)
        )
        try:
            wait_for_batch(0)
            add_file(data_dir, model.MARA, [("1", *[None] * 6)])
            wait_for_batch(1)
        finally:
            for stream in spark.streams.active:
                stream.stop()
        assert_same_rows(running.result(), [("2", 1, 0)])


def test_upsert_table_is_the_same_before_and_after_folding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_PENDING_BATCHES", 3)
    initial = spark.range(5000).selectExpr(
        "nullif(id, 0) AS key", "md5(STRING(id)) AS value"
    )
    expected = dict(to_sorted_rows(initial))
    batches = [
        {1: "a", 2: None},
        {None: "b", 1: None, -1: "new"},
        {2: "back"},
        {None: None},
    ]
    for batch_id, changes in enumerate(batches):
        table = sinks.UpsertTable(Folder(spark, tmp_path), "key", initial)
        rows = [(key, value, value is None) for key, value in changes.items()]
        updates = literal_frame(spark, rows, "key long, value string, removed boolean")
        table.upsert(updates, batch_id)
        expected |= changes
        reopened = sinks.UpsertTable(Folder(spark, tmp_path), "key")
        assert_same_rows(
            reopened.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert {path.name for path in tmp_path.glob("*/_version_*")} == {
        "_version_0",
        "_version_3",
    }
