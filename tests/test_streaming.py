"""Streams give the batch answer whatever the arrival order, batch boundaries and stops."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from grandstand.plans.twins import get_reference_sql
from grandstand.sources import files
from grandstand.sources.stored import KeyedTable
from grandstand.sources.tables import stream_table
from grandstand.streaming import attribution, dedupe, lines, sessions, totals
from tests import samples
from tests.comparing import assert_matches_sql

SOURCE_BY_JOB = {
    lines.stream_enriched_events: "fan_lines",
    lines.stream_quality_counters: "fan_lines",
    dedupe.stream_dedupe_events: "fan_events",
    totals.stream_race_windows: "fan_events",
    totals.stream_fan_state: "fan_events",
    sessions.stream_fan_sessions: "fan_events",
    attribution.stream_click_attribution: "fan_events",
}
STATEFUL_JOBS = [
    dedupe.stream_dedupe_events,
    sessions.stream_fan_sessions,
    attribution.stream_click_attribution,
]


@pytest.mark.parametrize("job", SOURCE_BY_JOB, ids=lambda job: job.__name__)
def test_shuffled_arrivals_with_a_stop_in_between(spark, tmp_path, monkeypatch, job):
    feed = SOURCE_BY_JOB[job]
    tables = samples.generate_edge_case_tables()
    rows = tables.pop(feed)
    random.Random(1).shuffle(rows)
    for table, fixed in tables.items():
        samples.write_rows(tmp_path / f"{table}.parquet", table, fixed)

    def deliver_and_run(number):
        samples.write_rows(
            tmp_path / f"{feed}.parquet/{number}.parquet", feed, rows[number::3]
        )
        return job(spark, str(tmp_path), str(tmp_path / "job"))

    def stop_after_storing(folder, name, touch=files.Folder.touch):
        touch(folder, name)
        raise InterruptedError

    deliver_and_run(0)
    if job is lines.stream_enriched_events:
        deliver_and_run(1)
    else:
        # The batch is stored but Spark never learns of it, and so hands it over again.
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files.Folder, "touch", stop_after_storing)
            deliver_and_run(1)
    assert_matches_sql(deliver_and_run(2), get_reference_sql(job), str(tmp_path))


@pytest.mark.parametrize("job", STATEFUL_JOBS, ids=lambda job: job.__name__)
def test_days_arriving_backwards_in_batches_too_large_to_broadcast(
    spark, tmp_path, no_broadcasts, job
):
    rows = samples.generate_edge_case_tables()["fan_events"]
    before_midnight = [row for row in rows if " 23:" in (row[2] or "")]
    others = [row for row in rows if row not in before_midnight]
    for number, batch in enumerate([others, before_midnight, rows[::5]]):
        samples.write_rows(
            tmp_path / f"fan_events.parquet/{number}.parquet", "fan_events", batch
        )
        result = job(spark, str(tmp_path), str(tmp_path / "job"))
    assert_matches_sql(result, get_reference_sql(job), str(tmp_path))


def test_a_late_event_joins_two_sessions_of_a_running_stream(spark, tmp_path):
    def deliver(name, *clock_times):
        events = [
            samples.event(event_time=f"2026-03-02 {time}") for time in clock_times
        ]
        samples.write_rows(tmp_path / name, "fan_events", events)
        (tmp_path / name).rename(tmp_path / "fan_events.parquet" / name)

    def current():
        query.processAllAvailable()
        stored = sessions.session_table(spark, folder).read().collect()
        return sorted((row.session_start, row.events) for row in stored)

    folder = str(tmp_path / "job")
    (tmp_path / "fan_events.parquet").mkdir()
    deliver("early", "10:00:00", "12:00:00", "13:00:01")
    events = stream_table(spark, str(tmp_path), "fan_events")
    query = sessions.start_sessions(events, folder, "100 milliseconds")
    try:
        assert len(current()) == 3
        deliver("late", "11:00:00")
        assert current() == [
            (datetime(2026, 3, 2, 10), 3),
            (datetime(2026, 3, 2, 13, 0, 1), 1),
        ]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("job", STATEFUL_JOBS, ids=lambda job: job.__name__)
def test_a_backlog_goes_in_batches_that_read_only_nearby_days(spark, tmp_path, job):
    def deliver(name, start, hours):
        times = (start + timedelta(hours=hour) for hour in range(hours))
        clicks = {"prediction_clicked": True, "merchandising_clicked": True}
        events = [samples.event(event_time=str(time), **clicks) for time in times]
        samples.write_rows(
            tmp_path / f"fan_events.parquet/{name}.parquet", "fan_events", events
        )

    deliver("far", datetime(2026, 1, 1), 2)
    deliver("week-long", datetime(2026, 3, 2), 24 * 7)
    job(spark, str(tmp_path), str(tmp_path / "job"), bytes_per_batch=1)
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 2

    # While the next batch runs, reading the far day would fail.
    far = {
        path: path.read_bytes() for path in tmp_path.glob("job/**/*=2026-01-01/part-*")
    }
    for path in far:
        path.write_bytes(b"unreadable")
    deliver("late", datetime(2026, 3, 7, 5, 30), 1)
    job(spark, str(tmp_path), str(tmp_path / "job"))
    for path, content in far.items():
        path.write_bytes(content)
    result = job(spark, str(tmp_path), str(tmp_path / "job"))
    assert far
    assert_matches_sql(result, get_reference_sql(job), str(tmp_path))


def test_only_the_days_that_keep_changing_are_stored_whole_again(spark, tmp_path):
    columns = "day date, n int"
    quiet = date(2026, 3, 2)
    busy = date(2026, 3, 9)
    table = KeyedTable(
        spark, str(tmp_path), columns, ["day"], max_changes=1, partition="day"
    )
    for number, days in enumerate([[quiet, busy, None], [busy], [busy]]):
        table.update(
            samples.make_df(spark, [(day, number) for day in days], columns), number
        )
    assert [path.name for path in tmp_path.glob("_data/*-whole-*/part=*")] == [
        f"part={busy}"
    ]
    assert dict(table.read().collect()) == {quiet: 0, busy: 2, None: 0}
    assert dict(table.read(partitions=[None, str(busy)]).collect()) == {
        busy: 2,
        None: 0,
    }
