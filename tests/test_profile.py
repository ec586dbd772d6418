"""Profiling operators on rows the tests build: correlations, moments and positions."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunelake.operators.profile import correlation_matrix, correlation_pairs, describe_columns
from tunelake.operators.ranking import ordered_positions


def test_correlation_matrix_matches_pairs_and_constant_is_null(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(200):
        x = rnd.random()
        rows.append((x, 2 * x + rnd.random() * 0.1, rnd.random(), 1.0))
    rows.append((None, 1.0, 1.0, 1.0))  # incomplete row: left out of every pair
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    cols = ["a", "b", "c", "k"]
    pairs = {(r.feature_a, r.feature_b): r.r for r in correlation_pairs(df, cols).collect()}
    matrix = {(r.feature_a, r.feature_b): r.r for r in correlation_matrix(df, cols).collect()}
    assert set(pairs) == set(matrix) and len(pairs) == 6
    for key, value in pairs.items():
        if key[1] == "k" or key[0] == "k":
            assert value is None and matrix[key] is None
        else:
            assert value == pytest.approx(matrix[key], abs=1e-9)
    assert pairs[("a", "b")] > 0.99


def test_describe_columns_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([(1.0, 5), (None, 7)], "x double, y long")
    rows = {r.feature: r for r in describe_columns(df, ["x", "y"]).collect()}
    assert rows["x"].n == 1 and rows["x"].stddev is None and rows["x"].mean == 1.0
    assert rows["y"].n == 2 and rows["y"].stddev == pytest.approx(2 ** 0.5)
    assert (rows["y"].min, rows["y"].max) == (5, 7)


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=120),
    parts=st.integers(min_value=1, max_value=9),
)
def test_ordered_positions_property(spark, values, parts):
    df = spark.createDataFrame([(f"k{i:04d}", v) for i, v in enumerate(values)], "key string, v int")
    got = ordered_positions(df, [F.col("v").desc(), F.col("key").asc()], "pos", partitions=parts).collect()
    expected = sorted(((f"k{i:04d}", v) for i, v in enumerate(values)), key=lambda r: (-r[1], r[0]))
    assert [(r.key, r.v) for r in sorted(got, key=lambda r: r.pos)] == expected
    assert sorted(r.pos for r in got) == list(range(len(values)))


@settings(max_examples=6, deadline=None)
@given(sizes=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=5))
def test_stratified_training_sizes_property(spark, sizes):
    import math

    from tunelake.operators.sampling import stratified_split

    rows = [(f"c{c}-{i:03d}", c) for c, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "track_id string, label int")
    got = {r.label: r.n for r in stratified_split(df, "label", "track_id", 5).where("is_train").groupBy("label").count().withColumnRenamed("count", "n").collect()}
    for c, n in enumerate(sizes):
        assert got.get(c, 0) == math.ceil(n * 7 / 10) - 1
