"""Activity filters and quantiles: brute-force checks on rows the tests build, and the
rank-error bound of the approximate quantiles on the landed tables."""

from __future__ import annotations

import math
import random

import pytest

from tunelake.operators.activity import activity_core, activity_filter
from tunelake.operators.profile import approx_quantiles, exact_quantiles
from tunelake.plans import plays


def _lines(spark, pairs):
    rows = [("f", i, u, s, 1) for i, (u, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "src_file string, line_no long, user_id string, song_id string, plays int")


def brute_core(pairs, u_min, s_min):
    kept = list(range(len(pairs)))
    while True:
        users = {}
        for i in kept:
            users[pairs[i][0]] = users.get(pairs[i][0], 0) + 1
        songs = {}
        for i in kept:
            songs[pairs[i][1]] = songs.get(pairs[i][1], 0) + 1
        nxt = [i for i in kept if users[pairs[i][0]] > u_min and songs[pairs[i][1]] > s_min]
        if nxt == kept:
            return set(kept)
        kept = nxt


@pytest.mark.parametrize("seed", [11, 12])
def test_activity_core_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    pairs = [(f"u{rnd.randint(0, 40)}", f"s{int(rnd.paretovariate(1.2)) % 60}") for _ in range(1500)]
    got = {r.line_no for r in activity_core(_lines(spark, pairs), 5, 8).collect()}
    assert got == brute_core(pairs, 5, 8)
    once = {r.line_no for r in activity_filter(_lines(spark, pairs), 5, 8).collect()}
    assert got <= once


def test_activity_filter_thresholds_are_strict_and_run_once(spark):
    # u1 has exactly 3 lines (dropped at "more than 3"); u2 keeps 4 lines but loses songs later
    pairs = [("u1", "a")] * 3 + [("u2", "a"), ("u2", "b"), ("u2", "c"), ("u2", "d")] + [("u3", "a")] * 4
    got = activity_filter(_lines(spark, pairs), 3, 2).collect()
    users = {r.user_id for r in got}
    assert users == {"u2", "u3"}
    assert {(r.user_id, r.song_id) for r in got} == {("u2", "a"), ("u3", "a")}


def test_exact_quantiles_smallest_value_covering_share(spark):
    values = [5, 1, 1, 9, 3, 3, 3, 7]
    df = spark.createDataFrame([("g", f"k{i}", v) for i, v in enumerate(values)], "g string, key string, v long")
    got = {r.p: r.value for r in exact_quantiles(df, ["g"], "v").collect()}
    ordered = sorted(values)
    for p, v in got.items():
        want = ordered[max(1, math.ceil(p * len(values))) - 1]
        assert v == want


def test_approx_quantiles_within_rank_error(spark, root):
    measures = plays.activity_measures(plays.cleaned_plays(spark, root))
    approx = approx_quantiles(measures, ["entity", "measure"], "value", relative_error=0.05).collect()
    values = {}
    for r in measures.collect():
        values.setdefault((r.entity, r.measure), []).append(r.value)
    for r in approx:
        data = sorted(values[(r.entity, r.measure)])
        n = len(data)
        positions = [i + 1 for i, v in enumerate(data) if v == r.value]
        assert positions, r
        assert min(abs(pos - r.p * n) for pos in positions) <= 0.05 * n


def test_written_activity_filter_keeps_the_same_lines(spark):
    rnd = random.Random(5)
    pairs = [(rnd.choice([None, *"abcdefgh"]), f"s{rnd.randint(0, 9)}") for _ in range(120)]
    lines = _lines(spark, pairs)
    assert sorted(activity_filter(lines, 12, 7, materialize=True).collect()) == sorted(activity_filter(lines, 12, 7).collect())
