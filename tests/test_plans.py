"""Shapes of physical plans: pushdown, partial aggregation, no Python evaluation, and results
that do not depend on partitioning."""

from __future__ import annotations

import pytest

from tunelake.functions.randomness import line_key
from tunelake.operators.sampling import random_split, stratified_split
from tunelake.plans import features, genres, matches, plays, recommend, splits

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        plays.top_listeners,
        plays.play_load_counts,
        matches.match_log_counts,
        features.feature_correlation,
        genres.genre_label_audit,
        splits.resampled_class_balance,
        recommend.popularity_ranking_metrics,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, root, job):
    plan = plan_of(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_match_log_prefix_is_pushed_to_the_scan(spark, root):
    plan = plan_of(matches.unresolved_mismatches(spark, root))
    assert "StringStartsWith(line,ERROR: )" in plan
    assert "StringStartsWith(line,< ERROR: )" in plan


def test_busy_listener_filter_aggregates_on_the_map_side(spark, root):
    df = plays.activity_filter(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    # partial and final aggregation around each shuffle of the counts
    assert text.count("HashAggregate") >= 4


def test_feature_scan_reads_only_needed_columns(spark, root):
    df = genres.genre_counts(spark, root)
    plan = plan_of(df)
    assert "ReadSchema: struct<TRACK_ID:string,GENRE_LABEL:string>" in plan


def test_splits_do_not_depend_on_partitioning(spark, root):
    lines = plays.cleaned_plays(spark, root)
    a = random_split(lines.repartition(3), line_key(), 42).select("src_file", "line_no", "is_train")
    b = random_split(lines.repartition(17), line_key(), 42).select("src_file", "line_no", "is_train")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    data = splits.binary_split(spark, root).select("track_id", "label")
    s1 = stratified_split(data.repartition(2), "label", "track_id", 42).select("track_id", "is_train")
    s2 = stratified_split(data.repartition(9), "label", "track_id", 42).select("track_id", "is_train")
    assert s1.exceptAll(s2).count() == 0


def test_clean_rerun_replaces_output(spark, root, tmp_path):
    out = str(tmp_path / "clean")
    first = plays.clean_taste_plays(spark, root, out).count()
    second = plays.clean_taste_plays(spark, root, out).count()
    assert first == second == spark.read.parquet(f"{out}/plays").count()
    stages = {r.stage: r.rows for r in spark.read.parquet(f"{out}/stage_counts").collect()}
    assert stages["cleaned"] == first
    assert stages["raw"] >= stages["distinct"] >= stages["valid"] >= stages["cleaned"] >= stages["active"]


def test_busy_listener_filter_broadcasts_keys(spark, root):
    lines = plays.cleaned_plays(spark, root, materialize=True)
    from tunelake.operators.activity import keep_keys_with_more_than

    plan = plan_of(keep_keys_with_more_than(lines, "user_id", 5))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_repair_leaves_the_split_where_it_is(spark, root):
    from tunelake.plans import recommend

    plan = plan_of(recommend.repair_cold_start(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.fixture
def tiny_broadcasts(spark):
    """Spark itself broadcasts nothing of more than a byte, as with large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_not_shuffled_by_song(spark, root, tiny_broadcasts):
    for lines in (plays.cleaned_plays(spark, root), recommend.active_plays(spark, root), recommend.repair_cold_start(spark, root)):
        plan = plan_of(lines)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan


def test_streamed_lines_are_not_shuffled_by_song(spark, tmp_path, tiny_broadcasts):
    from tunelake.streaming.plays import LINE_TABLE_SCHEMA, read_line_table

    spark.createDataFrame([], LINE_TABLE_SCHEMA).write.partitionBy("file_bucket").parquet(str(tmp_path / "lines"))
    plan = plan_of(read_line_table(spark, str(tmp_path / "lines"), spark.createDataFrame([("SO1",)], "song_id string")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
