"""Ranking, reproducible draws, splits and resampling: brute force and golden sizes."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tunelake.functions.randomness import binomial_cdf, count_at_or_below, poisson_cdf, poisson_terms, uniform
from tunelake.operators.ranking import ordered_positions, rank_within_groups
from tunelake.operators.sampling import (
    band_copies,
    downsample,
    expand_copies,
    repair_cold_start,
    stratified_split,
    upsample_copies,
)


def py_uniform(seed, purpose, key):
    digest = hashlib.md5(f"{seed}:{purpose}:{key}".encode("utf-8")).hexdigest()
    return int(digest[:13], 16) / 2**52


def test_uniform_matches_md5_definition(spark):
    keys = ["a", "TR0000000000000020", "plays/x.tsv.gz#17", "ünïcode"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = dict(df.select("k", uniform(42, "stratify", "k").alias("u")).collect())
    for k in keys:
        assert got[k] == py_uniform(42, "stratify", k)


def test_binomial_cdf_draw_mean(spark):
    cdf = binomial_cdf(19, 9 / 19)
    assert cdf[-1] == pytest.approx(1.0)
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    draws = df.select(count_at_or_below(F.array(*[F.lit(v) for v in cdf]), uniform(1, "t", "k")).alias("c"))
    mean = draws.agg(F.avg("c")).head()[0]
    assert mean == pytest.approx(9.0, abs=0.1)


@pytest.mark.parametrize("mean", [0.0, 0.5, 3.0, 499.0, 900.0])
def test_poisson_cdf_matches_python(spark, mean):
    row = spark.range(1).select(poisson_cdf(F.lit(mean), poisson_terms(F.lit(mean))).alias("cdf")).head()
    cdf = row.cdf
    total = 0.0
    for k, value in enumerate(cdf[:60]):
        if mean == 0:
            expected = 1.0
        else:
            total += math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
            expected = total
        assert value == pytest.approx(expected, rel=1e-9, abs=1e-300)
    assert cdf[-1] == pytest.approx(1.0, abs=1e-10)


def test_ordered_positions_is_a_permutation_in_order(spark):
    rnd = random.Random(5)
    rows = [(f"id{i:05d}", rnd.randint(0, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, rows int")
    got = ordered_positions(df, [F.col("rows").desc(), F.col("id").asc()], "pos", partitions=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(len(rows)))
    assert [(r.id, r.rows) for r in by_pos] == expected


def test_rank_within_hot_group_does_not_depend_on_partitioning(spark):
    # one group holds most rows, as a hot listener or a majority class would
    rows = [("hot", f"k{i:05d}") for i in range(4000)] + [(f"g{i % 7}", f"c{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "grp string, key string")
    order = [uniform(3, "r", "key").asc(), F.col("key").asc()]
    a = {r.key: r.rank for r in rank_within_groups(df.repartition(3), ["grp"], order, partitions=5).collect()}
    b = {r.key: r.rank for r in rank_within_groups(df.repartition(11), ["grp"], order, partitions=13).collect()}
    assert a == b
    hot = sorted((py_uniform(3, "r", k), k) for g, k in rows if g == "hot")
    assert [a[k] for _, k in hot] == list(range(1, len(hot) + 1))


@pytest.mark.parametrize("n,expected", [(200, 139), (4000, 2799), (1, 0), (2, 1), (10, 6), (3, 2)])
def test_stratified_split_sizes(spark, n, expected):
    df = spark.createDataFrame([(f"t{i:06d}", 1) for i in range(n)] + [("other", 0)], "track_id string, label int")
    out = stratified_split(df, "label", "track_id", seed=42)
    train = out.where((F.col("label") == 1) & F.col("is_train")).count()
    assert train == expected


def test_stratified_split_orders_by_draw_then_key(spark):
    keys = [f"t{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(k, 1) for k in keys], "track_id string, label int")
    got = {r.track_id for r in stratified_split(df, "label", "track_id", 7).where("is_train").collect()}
    order = sorted(keys, key=lambda k: (py_uniform(7, "stratify", k), k))
    assert got == set(order[: math.ceil(50 * 0.7) - 1])


def test_repair_moves_lines_of_cold_users_only(spark):
    rows = (
        [("f", i, "cold3", False) for i in range(3)]
        + [("f", 10 + i, "cold1", False) for i in range(1)]
        + [("f", 20 + i, "warm", i % 2 == 0) for i in range(6)]
    )
    split = spark.createDataFrame(rows, "src_file string, line_no long, user_id string, is_train boolean")
    key = F.concat(F.col("src_file"), F.lit("#"), F.col("line_no").cast("string"))
    out = repair_cold_start(split, key, ["src_file", "line_no"], seed=42).collect()
    per_user = {}
    for r in out:
        per_user.setdefault(r.user_id, []).append(r.is_train)
    assert sum(per_user["cold3"]) == max(1, math.ceil(3 * 0.75) - 1)
    assert sum(per_user["cold1"]) == 1
    assert sum(per_user["warm"]) == 3
    zero = repair_cold_start(split, key, ["src_file", "line_no"], seed=42, min_train=0).where("user_id = 'cold1'")
    assert zero.head().is_train is False


def test_downsample_and_upsample(spark):
    df = spark.createDataFrame(
        [(f"n{i:05d}", 0) for i in range(5000)] + [(f"p{i:04d}", 1) for i in range(500)] + [("x", 2)],
        "track_id string, label int",
    )
    down = downsample(df, "label", "track_id", seed=42)
    kept = down.where("label = 0").count()
    assert abs(kept - 500) < 4 * math.sqrt(500)
    assert down.where("label = 1").count() == 500
    up = upsample_copies(df, "label", "track_id", seed=42)
    assert up.where("label = 0 AND copies <> 1").count() == 0
    assert up.where("label = 2").head().copies == 0
    mean = up.where("label = 1").agg(F.avg("copies")).head()[0]
    assert mean == pytest.approx(9.0, abs=0.5)
    assert expand_copies(up).count() == up.agg(F.sum("copies")).head()[0]


def test_band_copies_bounds(spark):
    rows = [("big", f"b{i:05d}") for i in range(2000)] + [("mid", f"m{i:04d}") for i in range(500)] + [
        ("small", f"s{i:03d}") for i in range(50)
    ] + [("edge", f"e{i:03d}") for i in range(100)]
    df = spark.createDataFrame(rows, "GENRE_LABEL string, TRACK_ID string")
    out = band_copies(df, "GENRE_LABEL", "TRACK_ID", seed=42, lower=100, upper=1000)
    sizes = {r.GENRE_LABEL: r.n for r in out.groupBy("GENRE_LABEL").agg(F.sum("copies").alias("n")).collect()}
    assert abs(sizes["big"] - 1000) < 4 * math.sqrt(1000)
    assert sizes["mid"] == 500
    assert sizes["edge"] == 100
    assert abs(sizes["small"] - 100) < 40
    assert out.where("GENRE_LABEL = 'small' AND copies < 1").count() == 0


def test_rank_within_groups_keeps_null_group(spark):
    rows = [(None, "a"), (None, "b"), ("x", "c"), ("x", "d"), ("x", "e")]
    df = spark.createDataFrame(rows, "grp string, key string")
    got = {r.key: (r.rank, r.n) for r in rank_within_groups(df, ["grp"], [F.col("key").asc()], size_col="n").collect()}
    assert got == {"a": (1, 2), "b": (2, 2), "c": (1, 3), "d": (2, 3), "e": (3, 3)}


def test_band_copies_keep_null_class(spark):
    rows = [(None, f"n{i}") for i in range(3)] + [("a", f"a{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "GENRE_LABEL string, TRACK_ID string")
    out = band_copies(df, "GENRE_LABEL", "TRACK_ID", seed=1, lower=2, upper=10)
    assert out.count() == 6
    assert out.where("copies <> 1").count() == 0


def test_stratified_split_published_class_sizes(spark):
    minority = spark.range(40666).select(F.format_string("p%07d", "id").alias("track_id"), F.lit(1).alias("label"))
    majority = spark.range(379954).select(F.format_string("n%07d", "id").alias("track_id"), F.lit(0).alias("label"))
    out = stratified_split(minority.unionByName(majority), "label", "track_id", seed=42)
    train = {r.label: r.n for r in out.where("is_train").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert train == {1: 28466, 0: 265967}


def test_band_copies_with_given_class_sizes(spark):
    df = spark.createDataFrame([("a", f"a{i}") for i in range(50)], "GENRE_LABEL string, TRACK_ID string")
    counts = spark.createDataFrame([("a", 5000)], "GENRE_LABEL string, rows long")
    out = band_copies(df, "GENRE_LABEL", "TRACK_ID", seed=42, lower=100, upper=1000, counts=counts)
    # with the given size 5000 > upper, rows are thinned at rate 1000 / 5000 instead of copied
    assert out.where("copies > 1").count() == 0
    assert out.agg(F.sum("copies")).head()[0] < 25
