"""Metric operators against golden values, brute force and Spark's own evaluators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tunelake.operators.metrics import (
    auroc,
    binary_confusion,
    confusion_matrix,
    per_class_metrics,
    ranking_metrics,
    weighted_metrics,
    with_binary_metrics,
)


def test_binary_metrics_golden(spark):
    counts = spark.createDataFrame([(7609, 36317, 4591, 77670), (0, 0, 12200, 113987)], "tp long, fp long, fn long, tn long")
    rows = with_binary_metrics(counts).orderBy("tp").collect()
    zero, busy = rows
    assert (zero.precision, zero.recall, zero.f1) == (0.0, 0.0, 0.0)
    assert zero.accuracy == pytest.approx(0.903318, abs=1e-6)
    assert busy.precision == pytest.approx(0.173223, abs=1e-6)
    assert busy.recall == pytest.approx(0.623689, abs=1e-6)
    assert busy.accuracy == pytest.approx(0.675814, abs=1e-6)
    assert busy.f1 == pytest.approx(0.271140, abs=1e-6)


def test_confusion_counts_strict_threshold(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.51), (0, 0.5), (0, 0.9)], "label int, score double")
    pred = df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    row = binary_confusion(pred, "label", "prediction").head()
    assert (row.tp, row.fp, row.fn, row.tn) == (1, 1, 1, 1)


def brute_auroc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auroc_matches_brute_force_with_ties(spark, seed):
    import random

    rnd = random.Random(seed)
    rows = [(rnd.random() < 0.3 and 1 or 0, float(rnd.randint(0, 6))) for _ in range(300)]
    df = spark.createDataFrame([(f"k{i:04d}", y, s) for i, (y, s) in enumerate(rows)], "key string, label int, score double")
    got = auroc(df, "label", "score").head()
    assert got.auroc == pytest.approx(brute_auroc(rows), abs=1e-12)


def test_auroc_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.linalg import Vectors

    import random

    rnd = random.Random(7)
    rows = [(f"k{i}", rnd.random() < 0.4 and 1.0 or 0.0, round(rnd.random(), 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, label double, score double")
    vec = spark.createDataFrame([(y, Vectors.dense([1 - s, s])) for _, y, s in rows], ["label", "raw"])
    expected = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(vec)
    assert auroc(df, "label", "score").head().auroc == pytest.approx(expected, abs=1e-12)


def test_auroc_single_class_is_null(spark):
    df = spark.createDataFrame([("a", 1, 0.2), ("b", 1, 0.4)], "key string, label int, score double")
    assert auroc(df, "label", "score").head().auroc is None


def test_multiclass_never_predicted_class_and_zero_cells(spark):
    rows = [("a", "a"), ("a", "a"), ("b", "a"), ("c", "c"), ("c", "a")]
    df = spark.createDataFrame(rows, "actual string, predicted string")
    per = {r.cls: r for r in per_class_metrics(df, "actual", "predicted").collect()}
    assert per["b"].precision == 0.0 and per["b"].recall == 0.0 and per["b"].f1 == 0.0
    assert per["a"].precision == pytest.approx(2 / 4)
    cells = confusion_matrix(df, "actual", "predicted").collect()
    assert len(cells) == 9
    assert sum(r.rows for r in cells) == 5
    w = weighted_metrics(per_class_metrics(df, "actual", "predicted")).head()
    assert w.weighted_recall == pytest.approx(w.accuracy)


def test_weighted_metrics_golden_matrix(spark):
    # predicted rows x actual columns of a three-class matrix
    matrix = [[50, 10, 5], [8, 30, 12], [2, 10, 23]]
    rows = []
    for p, line in enumerate(matrix):
        for a, n in enumerate(line):
            rows += [(str(a), str(p))] * n
    df = spark.createDataFrame(rows, "actual string, predicted string")
    per = {r.cls: r for r in per_class_metrics(df, "actual", "predicted").collect()}
    total = sum(map(sum, matrix))
    for c in range(3):
        tp = matrix[c][c]
        predicted = sum(matrix[c])
        support = sum(matrix[p][c] for p in range(3))
        assert per[str(c)].precision == pytest.approx(tp / predicted)
        assert per[str(c)].recall == pytest.approx(tp / support)
    w = weighted_metrics(per_class_metrics(df, "actual", "predicted")).head()
    assert w.accuracy == pytest.approx(sum(matrix[i][i] for i in range(3)) / total)


def test_ranking_metrics_golden_vector(spark):
    recommended = {"u1": [1, 2, 3, 4], "u2": [5, 6], "u3": [1, 2, 3]}
    relevant = {"u1": [1, 3, 9], "u2": [6, 7, 8, 9, 10], "u3": []}
    recs = spark.createDataFrame(
        [(u, i + 1, str(s)) for u, items in recommended.items() for i, s in enumerate(items)],
        "user_id string, rank int, song_id string",
    )
    rel = spark.createDataFrame(
        [(u, str(s)) for u, items in relevant.items() for s in items], "user_id string, song_id string"
    )
    users = spark.createDataFrame([(u,) for u in recommended], "user_id string")
    hits = recs.join(rel, ["user_id", "song_id"]).select("user_id", "rank")
    row = ranking_metrics(hits, rel, k=3, users=users).head()
    assert row.users == 3
    assert row.precision_at_3 == pytest.approx(0.333333, abs=1e-6)
    assert row.ndcg_at_3 == pytest.approx(0.333333, abs=1e-6)
    assert row.map == pytest.approx(0.218519, abs=1e-6)
    assert math.isclose(row.precision_at_3 * 3 * 3, round(row.precision_at_3 * 3 * 3), abs_tol=1e-9)


# Published 21-genre confusion counts of a decision tree: rows are predicted classes 0, 1 and 2
# (the other predicted rows are all zero), columns are actual classes 0 to 20.
PUBLISHED_MATRIX = {
    0: [69098, 9461, 3973, 5233, 5003, 3921, 4026, 3499, 2555, 1693, 2010, 1843, 1718, 1180, 604, 480, 458, 299, 166, 139, 60],
    1: [659, 1381, 456, 61, 54, 83, 59, 3, 20, 102, 16, 4, 8, 10, 0, 3, 1, 3, 0, 0, 0],
    2: [1538, 1358, 1841, 39, 195, 291, 174, 6, 60, 285, 15, 8, 11, 11, 17, 1, 2, 2, 1, 0, 1],
}


def test_weighted_metrics_published_matrix(spark):
    cells = [(float(p), float(a), n) for p, row in PUBLISHED_MATRIX.items() for a, n in enumerate(row) if n]
    counts = spark.createDataFrame(cells, "predicted double, actual double, n int")
    rows = counts.select("predicted", "actual", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("_one"))
    per = per_class_metrics(rows, "actual", "predicted")
    w = weighted_metrics(per).head()
    assert w.weighted_precision == pytest.approx(0.393749, abs=1e-6)
    assert w.weighted_recall == pytest.approx(0.573068, abs=1e-6)
    assert w.weighted_f1 == pytest.approx(0.446454, abs=1e-6)
    two = per.where(F.col("cls") == 2.0).head()
    assert two.precision == pytest.approx(0.314378, abs=1e-6)
    assert two.recall == pytest.approx(0.293620, abs=1e-6)
    assert two.f1 == pytest.approx(0.303645, abs=1e-6)
    assert per.where(F.col("cls") == 3.0).head().precision == 0.0
