"""Classifier and recommender jobs: laws their reports must satisfy on the landed tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tunelake.plans import als, classify, recommend


def test_binary_reports_follow_from_counts(spark, root):
    rows = classify.binary_genre_classification(spark, root).collect()
    assert {(r.model, r.threshold) for r in rows} == {
        (m, t) for m in ("logistic", "gbt", "forest", "tree") for t in (0.1, 0.5)
    }
    sizes = {r.tp + r.fp + r.fn + r.tn for r in rows}
    positives = {r.tp + r.fn for r in rows}
    assert len(sizes) == 1 and len(positives) == 1
    for r in rows:
        precision = r.tp / (r.tp + r.fp) if r.tp + r.fp else 0.0
        recall = r.tp / (r.tp + r.fn) if r.tp + r.fn else 0.0
        assert r.precision == pytest.approx(precision)
        assert r.recall == pytest.approx(recall)
        assert r.accuracy == pytest.approx((r.tp + r.tn) / (r.tp + r.fp + r.fn + r.tn))
        assert 0.0 <= r.auroc <= 1.0
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, set()).add(round(r.auroc, 12))
    assert all(len(v) == 1 for v in by_model.values())
    # models with a real signal beat chance
    assert max(r.auroc for r in rows if r.model == "logistic") > 0.8


def test_multiclass_reports(spark, root):
    preds = classify.multiclass_predictions(spark, root)
    report = {r.model: r for r in classify.multiclass_report(preds).collect()}
    assert set(report) == {"forest", "tree"}
    test = preds.where("model = 'forest'")
    largest_share = test.groupBy("actual").count().agg(F.max("count")).head()[0] / test.count()
    for r in report.values():
        assert r.weighted_recall == pytest.approx(r.accuracy)
        assert 0 <= r.weighted_precision <= 1 and 0 <= r.weighted_f1 <= 1
    assert report["forest"].accuracy >= largest_share - 1e-9
    cells = classify.confusion_matrix(preds, "actual", "predicted", ["model"])
    totals = {r.model: r.n for r in cells.groupBy("model").agg(F.sum("rows").alias("n")).collect()}
    assert totals == {m: r.test_rows for m, r in report.items()}


def test_recommendation_laws(spark, root):
    fitted = als.fit_recommender(spark, root)
    recs = als.recommend(fitted.model, None, 10, fitted.user_ids, fitted.song_ids).collect()
    lists = {}
    for r in recs:
        lists.setdefault(r.user_id, []).append(r)
    train_users = {r.user_id for r in fitted.split.where("is_train").select("user_id").distinct().collect()}
    assert set(lists) == train_users
    for rows in lists.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.song_id for r in rows}) == len(rows)
        for a, b in zip(rows, rows[1:]):
            assert a.score > b.score or (a.score == b.score and a.song_id < b.song_id)

    played = fitted.split.where("is_train").select("user_code", "song_code").distinct()
    unplayed = als.recommend(fitted.model, None, 10, fitted.user_ids, fitted.song_ids, played)
    train_pairs = fitted.split.where("is_train").select("user_id", "song_id").distinct()
    assert unplayed.join(train_pairs, ["user_id", "song_id"]).count() == 0
    per_user = unplayed.groupBy("user_id").count().collect()
    n_songs = fitted.song_ids.count()
    played_counts = {r.user_id: r.n for r in train_pairs.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    for r in per_user:
        assert r["count"] == min(10, n_songs - played_counts[r.user_id])


def test_heldout_scores_and_metrics(spark, root):
    scores = als.als_heldout_scores(spark, root)
    test_lines = recommend.repair_cold_start(spark, root).where("NOT is_train")
    assert scores.count() == test_lines.count()
    assert scores.select("src_file", "line_no").distinct().count() == scores.count()
    metrics = als.song_recommendation_als(spark, root).head()
    for v in (metrics.precision_at_10, metrics.ndcg_at_10, metrics.map):
        assert 0.0 <= v <= 1.0
    hits = metrics.precision_at_10 * 10 * metrics.users
    assert math.isclose(hits, round(hits), abs_tol=1e-6)
