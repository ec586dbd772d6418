"""Recommendation preparation jobs compared with their SQL statements."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from tunelake.plans import recommend

CASES = [
    (recommend.index_ids, recommend.INDEX_IDS_SQL),
    (recommend.random_split_plays, recommend.RANDOM_SPLIT_PLAYS_SQL),
    (recommend.cold_start_users, recommend.COLD_START_USERS_SQL),
    (recommend.repair_cold_start, recommend.REPAIR_COLD_START_SQL),
    (recommend.cold_start_line_counts, recommend.COLD_START_LINE_COUNTS_SQL),
    (recommend.relevant_items, recommend.RELEVANT_ITEMS_SQL),
    (recommend.cold_song_counts, recommend.COLD_SONG_COUNTS_SQL),
    (recommend.popularity_top_songs, recommend.POPULARITY_TOP_SONGS_SQL),
    (recommend.popularity_ranking_metrics, recommend.POPULARITY_RANKING_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, sql)
