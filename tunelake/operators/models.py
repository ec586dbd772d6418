"""Model fitting and scoring with Spark ML.

Classifiers use Spark's estimators with explicit parameters (the ones the reports name), and a
fixed seed where the estimator draws at random. Training data is persisted while a model is fitted,
because tree and linear learners pass over it many times, and released afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.metrics import probability_of_one

SEED = 42


def binary_classifiers(features: str = "features", label: str = "label", seed: int = SEED) -> dict:
    """The four binary classifiers, by name."""
    from pyspark.ml.classification import (
        DecisionTreeClassifier,
        GBTClassifier,
        LogisticRegression,
        RandomForestClassifier,
    )

    common = {"featuresCol": features, "labelCol": label}
    return {
        "logistic": LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, **common),
        "gbt": GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5, maxBins=32, seed=seed, **common),
        "forest": RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=32, seed=seed, **common),
        "tree": DecisionTreeClassifier(maxDepth=5, maxBins=32, seed=seed, **common),
    }


def multiclass_classifiers(features: str = "features", label: str = "code", seed: int = SEED) -> dict:
    """Random forest and decision tree over all classes, by name."""
    from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

    common = {"featuresCol": features, "labelCol": label}
    return {
        "forest": RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=32, seed=seed, **common),
        "tree": DecisionTreeClassifier(maxDepth=5, maxBins=32, seed=seed, **common),
    }


def fit_all(estimators: dict, train: DataFrame, parallelism: int = 4) -> dict:
    """Fit each estimator on ``train`` (persisted for the duration of the fits).

    Fits are submitted from up to ``parallelism`` threads, so the many small jobs of one
    learner (one per tree level or iteration) overlap with those of the others. Without training
    rows there are no models.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            return {}
        names = list(estimators)
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
            models = list(pool.map(lambda n: estimators[n].fit(train), names))
        return dict(zip(names, models))
    finally:
        train.unpersist()


def score_binary(models: dict, test: DataFrame, keep: Iterable[str], group: str = "model") -> DataFrame:
    """Union of each model's test predictions: ``group``, the ``keep`` columns and ``score``,
    the probability of class 1. No models give no rows."""
    keep = list(keep)
    if not models:
        return test.select(F.lit("").alias(group), *keep, F.lit(0.0).alias("score")).limit(0)
    parts = [
        m.transform(test).select(F.lit(name).alias(group), *keep, probability_of_one().alias("score"))
        for name, m in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_multiclass(models: dict, test: DataFrame, keep: Iterable[str], group: str = "model") -> DataFrame:
    """Union of each model's predicted class codes: ``group``, ``keep`` columns, ``prediction``.
    No models give no rows."""
    keep = list(keep)
    if not models:
        return test.select(F.lit("").alias(group), *keep, F.lit(0).alias("prediction")).limit(0)
    parts = [
        m.transform(test).select(F.lit(name).alias(group), *keep, F.col("prediction").cast("int").alias("prediction"))
        for name, m in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
