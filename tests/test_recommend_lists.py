"""Top-k lists of unplayed songs are exact where many songs share a score.

The model here has one factor per user, so a song's factors are the scores that the users give it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tunelake.operators import factor_search
from tunelake.operators.recommend import recommend


class TableModel:
    """Stands in for a fitted ALS model whose scores come from a table."""

    def __init__(self, spark, scores):
        table = {(u, s): r for u, s, r in scores}
        users, songs = sorted({u for u, _ in table}), sorted({s for _, s in table})
        factors = "id int, features array<float>"
        self.userFactors = spark.createDataFrame([(u, [float(u == v) for v in users]) for u in users], factors)
        self.itemFactors = spark.createDataFrame([(s, [table[u, s] for u in users]) for s in songs], factors)


def brute_force(scores, played, k):
    out = {}
    for user in {u for u, _, _ in scores}:
        ranked = sorted((-r, s) for u, s, r in scores if u == user and (u, s) not in played)
        out[user] = [(i + 1, f"s{s:03d}") for i, (_, s) in enumerate(ranked[:k])]
    return out


N_SONGS, K = 40, 4
# scores take three values only, so most songs tie; user 3 has played most top songs
SCORES = [(u, s, float((s * u) % 3)) for u in (1, 2, 3) for s in range(N_SONGS)]
PLAYED = {(1, 2), (1, 5), (2, 1), (2, 7), (2, 13)} | {(3, s) for s in range(0, N_SONGS, 2)}


def tables(spark):
    played = spark.createDataFrame(sorted(PLAYED), "user_code int, song_code int")
    user_ids = spark.createDataFrame([(u, f"u{u}") for u in (1, 2, 3)], "user_code int, user_id string")
    song_ids = spark.createDataFrame([(s, f"s{s:03d}") for s in range(N_SONGS)], "song_code int, song_id string")
    return TableModel(spark, SCORES), played, user_ids, song_ids


def as_lists(rows):
    got = {}
    for r in rows:
        got.setdefault(int(r.user_id[1:]), []).append((r.rank, r.song_id))
    return {u: sorted(v) for u, v in got.items()}


@pytest.fixture(params=[500_000, 7])
def slabs(request, monkeypatch):
    monkeypatch.setattr(factor_search, "SLAB", request.param)
    monkeypatch.setattr(factor_search, "BLOCK", 5)


def test_unplayed_lists_order_ties_by_song_id(spark, slabs):
    model, played, user_ids, song_ids = tables(spark)
    lists = recommend(model, None, K, user_ids, song_ids, played).collect()
    assert as_lists(lists) == brute_force(SCORES, PLAYED, K)


def test_lists_order_ties_by_song_id(spark, slabs):
    model, _, user_ids, song_ids = tables(spark)
    lists = recommend(model, None, K, user_ids, song_ids).collect()
    assert as_lists(lists) == brute_force(SCORES, set(), K)


def test_short_songs_are_never_scored():
    rng = np.random.default_rng(3)
    songs = rng.normal(size=(20_000, 8)) * rng.pareto(2, size=(20_000, 1))
    slab = factor_search.SongSlab(pd.DataFrame({"song_code": range(20_000), "song_id": range(20_000), "features": list(songs)}))
    listeners, best = rng.normal(size=(50, 8)), np.full((50, 10), -np.inf, np.float32)
    played = [np.argsort(-(songs @ u))[:3] for u in listeners]
    row, place, score, scored = slab.search(listeners, played, best)
    for i, u in enumerate(listeners):
        assert set(slab.ids[place[row == i]]) == set(np.argsort(-(songs @ u))[3:13])
    assert scored < 0.2 * 50 * 20_000
