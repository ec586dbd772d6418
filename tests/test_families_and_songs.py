"""Landed feature families, delivered files, songs that share listeners, and lost plays."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tunelake.plans import classify, co_listening, families, plays, raw_files
from tunelake.sources.csv_files import LABEL_FILE_SCHEMA, read_delimited, write_delimited


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (plays.mismatch_play_loss, plays.MISMATCH_PLAY_LOSS_SQL),
        (raw_files.raw_file_load, raw_files.RAW_FILE_LOAD_SQL),
        (co_listening.songs_played_together, co_listening.SONGS_PLAYED_TOGETHER_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_same_rows_as_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_root(scale)), data_root(scale), sql)


def test_delivered_files_keep_every_value(spark, tmp_path):
    # texts made up to upset a delimited file
    odd = ["", " ", "a\tb", "a\nb", "a\r\nb", "\r", '"', '""', 'say "hi"', "\\", '\\"', "a\\", " edge ", "#x", "é☃😀", "null", None]
    rows = [(a, b) for a in odd for b in odd]
    write_delimited(spark.createDataFrame(rows, LABEL_FILE_SCHEMA), str(tmp_path / "files"))
    back = read_delimited(spark, str(tmp_path / "files"), LABEL_FILE_SCHEMA).collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_songs_that_share_listeners_by_brute_force(spark, min_shared):
    songs = [f"s{i}" for i in range(12)]
    heard = {(u, s) for u in range(9) for i, s in enumerate(songs) if (u * 7 + i * 5 + u * i) % 4 == 0}
    heard |= {(user, s) for user in (90, 91) for s in songs}
    lines = spark.createDataFrame([(f"u{u}", s) for u, s in heard] * 2, "user_id string, song_id string")
    listeners = defaultdict(set)
    for user, song in heard:
        listeners[song].add(user)
    best = defaultdict(list)
    for a, b in combinations(songs, 2):
        shared = len(listeners[a] & listeners[b])
        if shared >= min_shared:
            for one, other in ((a, b), (b, a)):
                best[one].append((-shared / len(listeners[a] | listeners[b]), other, shared))
    expected = {(a, rank, b, n) for a in best for rank, (_, b, n) in enumerate(sorted(best[a])[:4], 1)}
    found = co_listening.similar_by_listeners(lines, k=4, min_shared=min_shared).collect()
    assert {(r.song_id, r["rank"], r.similar_song_id, r.shared) for r in found} == expected


def test_feature_lines_are_checked_and_combined(spark):
    attributes = [("f", 1, "a", "real"), ("f", 2, "b", "NUMERIC "), ("f", 3, "id", "STRING")]
    columns = families.family_columns(
        spark.createDataFrame(attributes, "family string, position int, attr_name string, attr_type string")
    )
    lines = [
        (1, "f", ["1.5e+01", "?", "'T1'"]), (2, "f", ["15", "", "T1"]), (3, "f", ["1", "2", "'T2'"]), (4, "f", ["1", "3", "'T2'"]),
        (5, "f", ["1", "x", "'T3'"]), (6, "f", ["1", "'T3'"]), (7, "f", ["1", "2", "''"]), (8, "g", ["1", "2", "T4"]),
        (9, "f", ["-.5", "+2.", "T5"]), (10, "f", ["NaN", "1", "T6"]), (11, "f", [" 1", "1", "T7"]), (12, "f", []),
    ]
    parsed = families.parsed_lines(spark.createDataFrame(lines, "line_no long, family string, fields array<string>"), columns)
    reasons = {r.line_no: r.reason for r in parsed.filter("reason is not null").collect()}
    assert reasons == {
        5: "not_a_number", 6: "field_count", 7: "missing_track_id", 8: "field_count", 10: "not_a_number", 11: "not_a_number", 12: "field_count",
    }
    values = families.family_values(parsed.filter("reason is null"))
    assert {(r.track_id, tuple(r["values"])) for r in values.collect()} == {("T1", (15.0, None)), ("T5", (-0.5, 2.0))}


def test_family_tables_and_profile(spark, tmp_path):
    values = families.feature_family_values(spark, data_root("sf0.001"), str(tmp_path / "out"))
    counts = {r.family: r["count"] for r in values.groupBy("family").count().collect()}
    assert len(counts) == 12
    for family, n in counts.items():
        assert spark.read.parquet(str(tmp_path / "out" / "families" / family)).count() == n
    profile = spark.read.parquet(str(tmp_path / "out" / "profile"))
    total = values.agg(F.sum(F.size(F.filter("values", lambda x: x.isNotNull())))).first()[0]
    assert profile.agg(F.sum("count")).first()[0] == total


def test_missing_genres_are_predicted_once_for_every_track(spark, root):
    from tunelake.plans.tracks import labelled_tracks, track_features

    found = classify.missing_genre_predictions(spark, root).toPandas()
    labelled = labelled_tracks(spark, root).select("track_id", "GENRE_LABEL").toPandas()
    everyone = {r.track_id for r in track_features(spark, root).select("track_id").collect()}
    assert found["track_id"].is_unique and set(found["track_id"]) == everyone - set(labelled["track_id"])
    assert set(found["genre"].dropna()) <= set(labelled["GENRE_LABEL"])
    assert found["probability"].dropna().between(1 / labelled["GENRE_LABEL"].nunique(), 1).all()


def test_every_family_is_judged_on_the_same_tracks(spark, root):
    report = families.genre_signal_by_family(spark, root).toPandas()
    assert len(report) == 13 and report[["train_rows", "test_rows", "test_positives"]].drop_duplicates().shape[0] == 1
    assert report["auroc"].dropna().between(0, 1).all()
