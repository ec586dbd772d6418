"""Listening-log jobs compared with their SQL statements over the landed tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tunelake.plans import matches, plays

CASES = [
    (plays.clean_taste_plays, plays.CLEAN_TASTE_PLAYS_SQL),
    (plays.quarantine_bad_plays, plays.QUARANTINE_BAD_PLAYS_SQL),
    (plays.play_load_counts, plays.PLAY_LOAD_COUNTS_SQL),
    (plays.listener_activity, plays.LISTENER_ACTIVITY_SQL),
    (plays.song_popularity, plays.SONG_POPULARITY_SQL),
    (plays.top_listeners, plays.TOP_LISTENERS_SQL),
    (plays.top_songs, plays.TOP_SONGS_SQL),
    (plays.activity_summary, plays.ACTIVITY_SUMMARY_SQL),
    (plays.activity_quantiles_exact, plays.ACTIVITY_QUANTILES_EXACT_SQL),
    (plays.activity_quantiles_filtered, plays.ACTIVITY_QUANTILES_FILTERED_SQL),
    (plays.distinct_listeners_songs, plays.DISTINCT_LISTENERS_SONGS_SQL),
    (plays.activity_exports, plays.ACTIVITY_EXPORTS_SQL),
    (plays.activity_filter, plays.ACTIVITY_FILTER_SQL),
    (plays.listener_retention, plays.LISTENER_RETENTION_SQL),
    (matches.parse_mismatches, matches.PARSE_MISMATCHES_SQL),
    (matches.parse_accepted_matches, matches.PARSE_ACCEPTED_MATCHES_SQL),
    (matches.unresolved_mismatches, matches.UNRESOLVED_MISMATCHES_SQL),
    (matches.match_log_counts, matches.MATCH_LOG_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_listener_retention_over_several_landing_days(spark):
    from tests.conftest import data_root

    root = data_root("sf0.1")
    rows = plays.listener_retention(spark, root)
    assert rows.count() >= 2
    assert_same_rows(rows, root, plays.LISTENER_RETENTION_SQL)


def test_listener_retention_days_are_utc_in_any_session_time_zone(spark, root):
    before = plays.listener_retention(spark, root).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = plays.listener_retention(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(before) == sorted(after)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_activity_core_matches_recursive_sql(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(plays.activity_core_fixed_point(spark, root), root, plays.ACTIVITY_CORE_FIXED_POINT_SQL)


def test_lines_are_dealt_before_copies_are_combined(spark):
    from tunelake.operators.cleaning import valid_lines

    song, at = "SO" + "A" * 16, "2026-01-0{} 08:00:00"
    rows = [("a" * 40, song, 3, "f", 1, at.format(2)), ("b" * 40, song, 2, "f", 1, at.format(1)), ("b" * 40, song, 5, "f", 2, at.format(1))]
    raw = spark.createDataFrame(rows, "user_id string, song_id string, plays int, src_file string, line_no long, landed_at string")
    lines = valid_lines(raw)
    before_shuffle = lines._jdf.queryExecution().sparkPlan().toString().split("REPARTITION_BY_COL")[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    assert sorted((r.line_no, r.user_id, r.plays) for r in lines.collect()) == [(1, "b" * 40, 2), (2, "b" * 40, 5)]


def test_exports_are_made_from_activity_summed_up_once(spark, tmp_path, monkeypatch):
    from tunelake.operators.profile import exact_quantiles
    from tunelake.sources.csv_files import read_csv_with_header, write_csv

    rows = [("u1", "a", 3), ("u1", "a", 3), ("u1", "b", None), ("u2", "a", 1), (None, "b", 2), ("u3", None, 7)]
    spark.createDataFrame(rows, "user_id string, song_id string, plays int").write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    read = []

    def write(df, path):
        read.extend(df.inputFiles())
        write_csv(df, path)

    monkeypatch.setattr(plays, "write_csv", write)
    plays.export_activity(lines, str(tmp_path / "out"))
    assert read and not set(read) & set(lines.inputFiles())

    quantiles = exact_quantiles(plays.activity_measures(lines), ["entity", "measure"], "value")
    for name, wanted in {
        "user_song_counts": plays.act.user_activity(lines).select("user_id", "song_count"),
        "song_play_counts": plays.act.song_popularity(lines).select("song_id", "play_count"),
        "activity_summary": plays.activity_summary_of(lines),
        "activity_quantiles": quantiles,
    }.items():
        found = read_csv_with_header(spark, str(tmp_path / "out" / name), wanted.schema)
        assert sorted(found.collect(), key=str) == sorted(wanted.collect(), key=str), name
