"""Streamed ingestion on small landed deliveries written by the test (ids are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tunelake.operators.activity import user_activity
from tunelake.operators.cleaning import quarantined_lines, valid_lines
from tunelake.streaming import plays as streamed_plays
from tunelake.streaming.plays import (
    LANDED_PLAY_SCHEMA,
    landed_play_stream,
    read_activity,
    read_line_table,
    start_activity_stream,
    start_line_ingest,
)

U1 = "a" * 40
U2 = "b" * 40
S1 = "SO" + "A" * 16
S2 = "SO" + "B" * 16
S3 = "SO" + "C" * 16  # flagged as unresolved below
DAY1 = dt.datetime(2026, 1, 1, 8, 0)
DAY3 = dt.datetime(2026, 1, 3, 8, 0)
DAY0, DAY2 = DAY1 - dt.timedelta(days=1), DAY1 + dt.timedelta(days=1)


def _deliver(spark, landing, name, rows):
    spark.createDataFrame(rows, LANDED_PLAY_SCHEMA).write.mode("append").parquet(os.path.join(landing, name))


def _first(spark, landing):
    _deliver(spark, landing, "d1", [
        (U1, S1, 3, "f1", 1, DAY1),
        (U1, S2, 1, "f1", 2, DAY1),
        (U1, S2, 1, "f1", 2, DAY1),  # repeated line
        (U2, S3, 2, "f1", 3, DAY1),
        ("bad", S1, 1, "f1", 4, DAY1),  # invalid user id
    ])


def _second(spark, landing):
    _deliver(spark, landing, "d2", [
        (U1, S2, 1, "f1", 2, DAY3),  # tail of f1 re-sent two days later
        (U2, S1, 4, "f2", 1, DAY3),
        (U2, S1, 0, "f2", 2, DAY3),  # zero plays
    ])


def test_line_ingest_survives_resends_and_restart(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(work, "landing")

    def run():
        start_line_ingest(
            landed_play_stream(spark, landing, max_files_per_trigger=1),
            os.path.join(work, "plays"), os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"),
        ).awaitTermination()

    _first(spark, landing)
    run()
    _second(spark, landing)
    run()
    run()  # a restart with nothing new changes nothing
    lines = {(r.src_file, r.line_no): r for r in read_line_table(spark, os.path.join(work, "plays")).collect()}
    assert sorted(lines) == [("f1", 1), ("f1", 2), ("f1", 3), ("f2", 1)]
    assert lines[("f1", 2)].first_landed_at == DAY1
    bad = {(r.src_file, r.line_no): r.reason for r in read_line_table(spark, os.path.join(work, "quarantine")).collect()}
    assert bad == {("f1", 4): "user_id", ("f2", 2): "plays"}


def test_activity_stream_counts_each_line_once(spark):
    work = tempfile.mkdtemp(prefix="activity-")
    landing = os.path.join(work, "landing")
    unresolved = spark.createDataFrame([(S3,)], "song_id string")

    def run():
        start_activity_stream(
            landed_play_stream(spark, landing, max_files_per_trigger=1),
            unresolved, os.path.join(work, "plays"), os.path.join(work, "log"), os.path.join(work, "checkpoint"),
        ).awaitTermination()

    _first(spark, landing)
    run()
    _second(spark, landing)
    run()
    got = {r.user_id: (r.song_count, r.play_count) for r in read_activity(spark, os.path.join(work, "log")).collect()}
    assert got == {U1: (2, 4), U2: (1, 4)}


def test_line_ingest_does_not_depend_on_batch_sizes(spark):
    results = []
    for per_trigger in (1, None):
        work = tempfile.mkdtemp(prefix="batches-")
        landing = os.path.join(work, "landing")
        _first(spark, landing)
        _second(spark, landing)
        start_line_ingest(
            landed_play_stream(spark, landing, max_files_per_trigger=per_trigger),
            os.path.join(work, "plays"), os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"),
        ).awaitTermination()
        results.append(sorted(read_line_table(spark, os.path.join(work, "plays")).collect()))
    assert results[0] == results[1]


def test_merge_finds_earlier_lines(spark):
    work = tempfile.mkdtemp(prefix="nofilter-")
    landing = os.path.join(work, "landing")

    def run():
        start_line_ingest(
            landed_play_stream(spark, landing, max_files_per_trigger=1),
            os.path.join(work, "plays"), os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"),
        ).awaitTermination()

    _first(spark, landing)
    run()
    _second(spark, landing)
    run()
    keys = [(r.src_file, r.line_no) for r in read_line_table(spark, os.path.join(work, "plays")).collect()]
    assert sorted(keys) == [("f1", 1), ("f1", 2), ("f1", 3), ("f2", 1)]


def _landed_out_of_order(spark, landing):
    """Copies of a line that differ and land out of order (made up)."""
    rows = [
        [(U1, S1, 9, "f1", 1, DAY3), (U1, S3, 1, "f1", 2, DAY1), (U1, S1, 7, "f1", 3, DAY3)],
        [(U1, S2, 5, "f1", 1, DAY2), (U1, S1, 4, "f1", 2, DAY3), (U2, S3, 7, "f1", 3, DAY1)],
        [(U2, S1, 3, "f1", 1, DAY1), ("bad", S1, 1, "f1", 2, DAY0)],
        [(U2, S2, 2, "f2", 1, DAY2), (U1, S2, 1, "f1", 1, DAY3)],
    ]
    for number, part in enumerate(rows):
        spark.createDataFrame(part, LANDED_PLAY_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"d{number}"))
    return spark.createDataFrame([row for part in rows for row in part], LANDED_PLAY_SCHEMA)


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_earliest_valid_copy_counts_whatever_arrives_first(spark, per_trigger):
    work = tempfile.mkdtemp(prefix="order-")
    path = lambda name: os.path.join(work, name)
    raw = _landed_out_of_order(spark, path("landing"))
    unresolved = spark.createDataFrame([(S3,)], "song_id string")
    stream = lambda: landed_play_stream(spark, path("landing"), max_files_per_trigger=per_trigger)
    start_line_ingest(stream(), path("plays"), path("quarantine"), path("c1")).awaitTermination()
    start_activity_stream(stream(), unresolved, path("lines"), path("log"), path("c2")).awaitTermination()

    columns = ["src_file", "line_no", "user_id", "song_id", "plays", "first_landed_at"]
    found = read_line_table(spark, path("plays")).select(columns).collect()
    assert sorted(found) == sorted(valid_lines(raw, with_landing=True).select(columns).collect())
    cleaned = valid_lines(raw).join(unresolved, "song_id", "left_anti")
    found = read_line_table(spark, path("plays"), unresolved).select(columns[:5]).collect()
    assert sorted(found) == sorted(cleaned.select(columns[:5]).collect()) and len(found) == 2
    activity = user_activity(cleaned).select("user_id", "song_count", "play_count").collect()
    assert sorted(read_activity(spark, path("log")).collect()) == sorted(activity)
    assert [r["reason"] for r in read_line_table(spark, path("quarantine")).collect()] == ["user_id"]


def test_repeated_batch_counts_nothing_twice(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="repeat-")
    path = lambda name: os.path.join(work, name)
    _first(spark, path("landing"))
    batch = spark.read.parquet(path("landing/d1"))
    merges = []
    monkeypatch.setattr(streamed_plays, "_start", lambda stream, merge, *_: merges.append(merge))
    start_activity_stream(batch, spark.createDataFrame([(S3,)], "song_id string"), path("lines"), path("log"), path("c"))
    for _ in range(2):
        merges[0](batch, 0)
    assert [tuple(r) for r in read_activity(spark, path("log")).collect()] == [(U1, 2, 4)]


def test_streams_without_lines_give_empty_tables(spark):
    work = tempfile.mkdtemp(prefix="empty-")
    path = lambda name: os.path.join(work, name)
    spark.createDataFrame([], LANDED_PLAY_SCHEMA).write.parquet(path("landing"))
    start_line_ingest(landed_play_stream(spark, path("landing")), path("plays"), path("quarantine"), path("c")).awaitTermination()
    assert read_line_table(spark, path("plays")).count() == 0


def test_a_batch_is_dealt_once_and_compared_only_with_its_own_lines(spark, tmp_path):
    table = str(tmp_path / "plays")
    streamed_plays._create_table(spark, table, streamed_plays.LINE_TABLE_SCHEMA, "file_bucket")
    first = spark.createDataFrame([(U1, S1, 1, f"f{i % 3}", i, DAY1) for i in range(30)], LANDED_PLAY_SCHEMA)
    streamed_plays._append(streamed_plays._merge(first, table, 4, 0), table)
    again = spark.createDataFrame([(U1, S2, 2, "f1", 28, DAY0), (U1, S2, 2, "f1", 31, DAY2)], LANDED_PLAY_SCHEMA)
    fresh = streamed_plays._merge(again, table, 4, 1)
    plan = fresh._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1  # new and known lines together
    assert {(r.line_no, r.copy.plays, r.replaced and r.replaced.plays) for r in fresh.collect()} == {(28, 2, 1), (31, 2, None)}


def test_files_of_a_batch_are_looked_up_once_for_both_tables(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="lookup-")
    path = lambda name: os.path.join(work, name)
    _first(spark, path("landing"))
    _second(spark, path("landing"))
    merges, written = [], []
    monkeypatch.setattr(streamed_plays, "_start", lambda stream, merge, *_: merges.append(merge))
    keys = streamed_plays.sized_keys
    monkeypatch.setattr(streamed_plays, "sized_keys", lambda df: written.append(df) or keys(df))
    start_line_ingest(spark.read.parquet(path("landing/d1")), path("plays"), path("quarantine"), path("c"))
    for number, name in enumerate(["d1", "d2"]):
        merges[0](spark.read.parquet(path(f"landing/{name}")), number)
    assert len(written) == 2  # once for each batch
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in written]
    assert all("ReadSchema: struct<src_file:string,line_no:bigint>" in plan for plan in plans)
    assert read_line_table(spark, path("plays")).count() == 4
    assert sorted(r.reason for r in read_line_table(spark, path("quarantine")).collect()) == ["plays", "user_id"]


def test_both_tables_equal_a_batch_job_on_odd_lines(spark):
    """Lines whose copies are valid in one delivery and fail in another, with missing values (made up)."""
    work = tempfile.mkdtemp(prefix="odd-")
    path = lambda name: os.path.join(work, name)
    parts = [
        [(U1, S1, 3, "f1", 1, DAY2), (None, S1, 3, "f1", 9, DAY2), (U1, None, 1, "f2", 4, DAY2), (U1, None, 1, "f2", 4, DAY2)],
        [(U2, S1, None, "f1", 1, DAY1), (U2, S2, 5, "f1", 9, DAY3), (U1, None, 2, "f2", 4, DAY1), (U2, S2, 1, None, 1, DAY2)],
        [(U2, S2, 2, "f1", 1, DAY1), (U1, S2, 6, "f1", 9, DAY1), (None, None, None, "f3", 1, DAY3), (U2, S2, 1, None, 1, DAY3)],
    ]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, LANDED_PLAY_SCHEMA).coalesce(1).write.parquet(path(f"landing/d{number}"))
        start_line_ingest(landed_play_stream(spark, path("landing")), path("plays"), path("quarantine"), path("c")).awaitTermination()
    raw = spark.createDataFrame([row for part in parts for row in part], LANDED_PLAY_SCHEMA)
    for table, wanted in (("plays", valid_lines(raw, with_landing=True)), ("quarantine", quarantined_lines(raw, with_landing=True))):
        found = read_line_table(spark, path(table)).select(wanted.columns)
        assert sorted(found.collect(), key=str) == sorted(wanted.collect(), key=str), table
