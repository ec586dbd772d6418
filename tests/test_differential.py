"""Our operators against Spark's own implementations of the same measures."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tunelake.operators.metrics import ranking_metrics
from tunelake.plans.genres import genre_index
from tunelake.plans.recommend import id_index


def test_genre_index_golden_order_and_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    labels = ["b", "a", "c", "c", "10", "9"]
    df = spark.createDataFrame([(l,) for l in labels], "GENRE_LABEL string")
    ours = {r.GENRE_LABEL: r.code for r in genre_index(df).collect()}
    assert sorted(ours, key=ours.get) == ["c", "10", "9", "a", "b"]
    model = StringIndexer(inputCol="GENRE_LABEL", outputCol="code", stringOrderType="frequencyDesc").fit(df)
    assert {label: i for i, label in enumerate(model.labels)} == ours


def test_id_index_matches_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    rnd = random.Random(9)
    rows = [(f"u{rnd.randint(0, 30)}", f"s{rnd.randint(0, 50)}") for _ in range(600)]
    lines = spark.createDataFrame(rows, "user_id string, song_id string")
    codes = id_index(lines)
    for kind, col in (("user", "user_id"), ("song", "song_id")):
        ours = {r.id: r.code for r in codes.where(F.col("kind") == kind).collect()}
        labels = StringIndexer(inputCol=col, outputCol="c", stringOrderType="frequencyDesc").fit(lines).labels
        assert {label: i for i, label in enumerate(labels)} == ours


def test_ranking_metrics_match_ranking_evaluator(spark):
    from pyspark.ml.evaluation import RankingEvaluator

    rnd = random.Random(4)
    users = [f"u{i}" for i in range(40)]
    recommended = {u: rnd.sample(range(30), 10) for u in users}
    relevant = {u: rnd.sample(range(30), rnd.randint(1, 8)) for u in users}
    recs = spark.createDataFrame(
        [(u, i + 1, str(s)) for u, items in recommended.items() for i, s in enumerate(items)],
        "user_id string, rank int, song_id string",
    )
    rel = spark.createDataFrame([(u, str(s)) for u, items in relevant.items() for s in items], "user_id string, song_id string")
    hits = recs.join(rel, ["user_id", "song_id"]).select("user_id", "rank")
    ours = ranking_metrics(hits, rel, k=10).head()
    lists = spark.createDataFrame(
        [([float(x) for x in recommended[u]], [float(x) for x in relevant[u]]) for u in users],
        "prediction array<double>, label array<double>",
    )
    ev = RankingEvaluator(predictionCol="prediction", labelCol="label")
    assert ours.precision_at_10 == pytest.approx(ev.setMetricName("precisionAtK").setK(10).evaluate(lists))
    assert ours.ndcg_at_10 == pytest.approx(ev.setMetricName("ndcgAtK").setK(10).evaluate(lists))
    assert ours.map == pytest.approx(ev.setMetricName("meanAveragePrecision").evaluate(lists))
