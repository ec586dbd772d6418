"""Small column and join helpers."""

from __future__ import annotations

import os
import tempfile


from tunelake.functions.arrays import top_k_items
from tunelake.operators.features import binarize_label, select_features
from tunelake.operators.joins import append_rows, filter_keys, remove_rows
from tunelake.sources.match_logs import MISMATCH_LAYOUT, read_match_log_files


def test_top_k_items_ties_and_short_lists(spark):
    df = spark.createDataFrame(
        [([("b", 0.5), ("a", 0.5), ("c", 0.9), ("d", 0.1)],), ([("z", 1.0)],)],
        "recs array<struct<song_id:string,rating:double>>",
    )
    got = [r.top for r in df.select(top_k_items("recs", 3).alias("top")).collect()]
    assert got == [["c", "a", "b"], ["z"]]


def test_select_and_binarize(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, "Electronic"), (1.0, 2.0, 3.0, None)], "f_a double, f_b double, g double, label string")
    assert select_features(df, prefix="f_").columns == ["f_a", "f_b"]
    assert select_features(df, exclude=["g"]).columns == ["f_a", "f_b", "label"]
    assert select_features(df, keep=["label", "f_a"]).columns == ["f_a", "label"]
    assert [r.y for r in df.select(binarize_label("label", "Electronic").alias("y")).collect()] == [1, 0]


def test_filter_remove_append(spark):
    df = spark.createDataFrame([("u1", 1), ("u2", 2), ("u3", 3)], "user_id string, v int")
    keys = spark.createDataFrame([("u1",), ("u1",), ("u3",)], "user_id string")
    kept = filter_keys(df, keys, "user_id")
    rest = remove_rows(df, kept, "user_id")
    assert sorted(r.user_id for r in kept.collect()) == ["u1", "u3"]
    assert [r.user_id for r in rest.collect()] == ["u2"]
    assert append_rows(kept, rest.select("v", "user_id")).count() == 3


def test_read_match_log_files(spark):
    folder = tempfile.mkdtemp(prefix="matchlog-")
    with open(os.path.join(folder, "mismatches.txt"), "w") as f:
        # made-up log lines for the test
        f.write("ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> A  -  B  !=  C  -  D\nunrelated\n")
        f.write("ERROR: <SOBBBBBBBBBBBBBBBB TRBBBBBBBBBBBBBBBB> E  -  F  !=  G  -  H")
    rows = read_match_log_files(spark, folder, MISMATCH_LAYOUT).orderBy("song_id").collect()
    assert [(r.song_id, r.track_title) for r in rows] == [("SOAAAAAAAAAAAAAAAA", "D"), ("SOBBBBBBBBBBBBBBBB", "H")]
