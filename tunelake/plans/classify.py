"""Genre classification jobs: binary (Electronic or not) and multiclass, with their metrics.

Features are the seven model features scaled by training standard deviations; test rows are
never used for fitting. Metrics are distributed aggregations over the test predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.randomness import uniform
from tunelake.operators.features import apply_std_scaler, assemble, fit_feature_scaling, fit_std_scaler
from tunelake.operators.metrics import (
    apply_threshold,
    auroc,
    binary_confusion,
    confusion_matrix,
    per_class_metrics,
    weighted_metrics,
    with_binary_metrics,
)
from tunelake.operators.models import (
    SEED,
    binary_classifiers,
    fit_all,
    multiclass_classifiers,
    score_binary,
    score_multiclass,
)
from tunelake.operators.sampling import band_copies, downsample, expand_copies, stratified_split, upsample_copies
from tunelake.plans.genres import genre_index, labelled_features_export
from tunelake.plans.splits import scaled_binary_split
from tunelake.plans.tracks import track_features
from tunelake.session import materialized, run_dir
from tunelake.sources.features import MODEL_FEATURES
from tunelake.sources.labels import single_labels
from tunelake.sources.tables import read_table

THRESHOLDS = (0.1, 0.5)

#: Training rows of one task in a grid search, which starts several small jobs for each tree.
GRID_ROWS = 50_000


def _binary_vectors(spark: SparkSession, root: str, seed: int) -> DataFrame:
    return assemble(scaled_binary_split(spark, root, seed), MODEL_FEATURES)


def binary_report(scored: DataFrame, thresholds=THRESHOLDS, groups=("model",)) -> DataFrame:
    """Confusion counts and metrics per group and threshold, with the threshold-free AUROC."""
    groups = list(groups)
    scored = materialized(scored)
    at = scored.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    at = at.withColumn("prediction", apply_threshold(F.col("score"), F.col("threshold")))
    counts = with_binary_metrics(binary_confusion(at, "label", "prediction", groups + ["threshold"]))
    areas = auroc(scored, "label", "score", groups).select(*groups, "auroc")
    return counts.join(F.broadcast(areas), groups).select(
        *groups, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1", "auroc"
    )


def binary_genre_classification(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Four classifiers telling Electronic tracks from the rest, scored at thresholds 0.1 and 0.5."""
    data = _binary_vectors(spark, root, seed)
    models = fit_all(binary_classifiers(seed=seed), data.where(F.col("is_train")))
    scored = score_binary(models, data.where(~F.col("is_train")), ["track_id", "label"])
    return binary_report(scored)


SWEEP_THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def genre_model_thresholds(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Confusion counts, precision, recall, accuracy and F1 of the four binary genre models at
    thresholds 0.05, 0.10, ..., 0.95, to choose an operating point per model.

    The test predictions are scored once; each prediction row meets the 19 thresholds (a fixed,
    bounded fan-out) before one grouped aggregation.
    """
    data = _binary_vectors(spark, root, seed)
    models = fit_all(binary_classifiers(seed=seed), data.where(F.col("is_train")))
    scored = score_binary(models, data.where(~F.col("is_train")), ["track_id", "label"])
    return binary_report(scored, thresholds=SWEEP_THRESHOLDS)


def remedy_training_sets(data: DataFrame, seed: int = SEED) -> dict[str, DataFrame]:
    """Training rows with no remedy, downsampled, and upsampled (rows repeated copies times)."""
    train = data.where(F.col("is_train"))
    return {
        "none": train,
        "down": downsample(train, "label", "track_id", seed),
        "up": expand_copies(upsample_copies(train, "label", "track_id", seed)),
    }


def imbalance_remedy_comparison(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The four classifiers trained without remedy, downsampled and upsampled, all scored at
    threshold 0.5 on the same untouched test set."""
    data = _binary_vectors(spark, root, seed)
    test = data.where(~F.col("is_train"))
    parts = []
    for remedy, train in remedy_training_sets(data, seed).items():
        models = fit_all(binary_classifiers(seed=seed), train)
        parts.append(score_binary(models, test, ["track_id", "label"]).withColumn("remedy", F.lit(remedy)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    report = binary_report(scored, thresholds=(0.5,), groups=("model", "remedy"))
    return report.drop("threshold")


def in_few_partitions(rows: DataFrame, each: int) -> DataFrame:
    """The same rows, written once and read in about ``each`` rows a partition.

    Boosting runs thousands of short jobs over its rows. On a small table their time is that of
    starting tasks, so it grows with the number of partitions and not with the rows.
    """
    rows = materialized(rows)
    return rows.coalesce(max(1, -(-rows.count() // each)))


def tune_gbt_grid(
    spark: SparkSession, root: str, seed: int = SEED, folds: int = 5, parallelism: int = 12, out: str | None = None
) -> DataFrame:
    """Grid search of boosted-tree settings by cross-validated AUROC on downsampled training
    rows; the best setting is refitted on all of them and scored on the test set.

    Folds come from ``u('fold', track_id)``, so they are reproducible. Returns one row per grid
    point with ``cv_auroc`` and ``is_best``; the grid and the refitted model's test report
    (threshold 0.5) are written under ``out``. Without training rows both are empty.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    data = _binary_vectors(spark, root, seed)
    train = downsample(data.where(F.col("is_train")), "label", "track_id", seed)
    train = train.withColumn("fold", F.floor(F.lit(float(folds)) * uniform(seed, "fold", "track_id")).cast("int"))
    train = in_few_partitions(train, GRID_ROWS)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", stepSize=0.1, seed=seed)
    grid = (
        ParamGridBuilder()
        .addGrid(gbt.maxDepth, [2, 4, 6])
        .addGrid(gbt.maxBins, [20, 60])
        .addGrid(gbt.maxIter, [10, 20])
        .build()
    )
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
    )
    cv = CrossValidator(
        estimator=gbt, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
        foldCol="fold", parallelism=parallelism, seed=seed,
    )
    models = fit_all({"gbt": cv}, train)
    rows = []
    for params, metric in zip(grid, models["gbt"].avgMetrics if models else []):
        rows.append((params[gbt.maxDepth], params[gbt.maxBins], params[gbt.maxIter], float(metric)))
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i), default=None)
    table = spark.createDataFrame(
        [(d, b, r, m, i == best) for i, (d, b, r, m) in enumerate(rows)],
        "max_depth int, max_bins int, rounds int, cv_auroc double, is_best boolean",
    )
    refit_scores = score_binary({name: m.bestModel for name, m in models.items()}, data.where(~F.col("is_train")), ["track_id", "label"])
    out = out or run_dir(spark, "tune_gbt_grid")
    binary_report(refit_scores, thresholds=(0.5,)).write.mode("overwrite").parquet(f"{out}/refit_test_report")
    table.write.mode("overwrite").parquet(f"{out}/grid")
    return spark.read.parquet(f"{out}/grid")


# ---------------------------------------------------------------------------------------------
# Multiclass


def multiclass_data(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Labelled export read back from its CSV folder, split by genre, scaled on training rows
    and coded by genre index: ``TRACK_ID, GENRE_LABEL, is_train, code, features``."""
    export = labelled_features_export(spark, root)
    # genre codes come from every exported track; the split and the models use complete rows
    codes = genre_index(export).select("GENRE_LABEL", "code")
    split = stratified_split(export.dropna(subset=MODEL_FEATURES), "GENRE_LABEL", "TRACK_ID", seed)
    coded = materialized(split.join(codes, "GENRE_LABEL"))
    train = coded.where(F.col("is_train"))
    # without training rows there is nothing to scale by
    scaled = assemble(coded, MODEL_FEATURES) if train.isEmpty() else fit_feature_scaling(train, MODEL_FEATURES).transform(coded)
    return scaled.select("TRACK_ID", "GENRE_LABEL", "is_train", "code", "features")


def multiclass_predictions(spark: SparkSession, root: str, seed: int = SEED, band: tuple[int, int] | None = None) -> DataFrame:
    """Test predictions of the forest and the tree: ``model, TRACK_ID, actual, predicted``
    (genre labels). With ``band`` the training rows are band-resampled first."""
    data = multiclass_data(spark, root, seed)
    train = data.where(F.col("is_train"))
    if band is not None:
        train = expand_copies(band_copies(train, "GENRE_LABEL", "TRACK_ID", seed, band[0], band[1]))
    models = fit_all(multiclass_classifiers(seed=seed), train)
    test = data.where(~F.col("is_train"))
    scored = materialized(score_multiclass(models, test, ["TRACK_ID", "GENRE_LABEL"]))
    codes = data.select(F.col("code").alias("prediction"), F.col("GENRE_LABEL").alias("predicted")).distinct()
    return scored.join(codes, "prediction").select(
        "model", "TRACK_ID", F.col("GENRE_LABEL").alias("actual"), "predicted"
    )


def multiclass_report(predictions: DataFrame) -> DataFrame:
    per_class = per_class_metrics(predictions, "actual", "predicted", ["model"])
    return weighted_metrics(per_class, ["model"]).select(
        "model", F.col("test_rows").cast("long"), "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"
    )


def multiclass_genre_classification(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Forest and tree over all genres: test accuracy and weighted precision, recall and F1."""
    return multiclass_report(multiclass_predictions(spark, root, seed))


def band_resampled_multiclass(spark: SparkSession, root: str, seed: int = SEED, lower: int = 500, upper: int = 50000) -> DataFrame:
    """The multiclass models trained on band-resampled training rows, on the untouched test set."""
    return multiclass_report(multiclass_predictions(spark, root, seed, band=(lower, upper)))


def multiclass_confusion_matrix(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Test counts per model, predicted genre and true genre, zero cells included."""
    return confusion_matrix(multiclass_predictions(spark, root, seed), "actual", "predicted", ["model"])


def multiclass_per_class_metrics(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Support, precision, recall and F1 of each genre for each multiclass model."""
    per_class = per_class_metrics(multiclass_predictions(spark, root, seed), "actual", "predicted", ["model"])
    return per_class.select("model", F.col("cls").alias("genre"), "support", "precision", "recall", "f1")


def missing_genre_predictions(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Genre and its probability for every track with features but without a single genre label.

    A random forest learns from the labelled tracks; features are divided by their deviation over
    those. Both results are null for a track with a missing model feature, and for all tracks if none
    is labelled.
    """
    from pyspark.ml.functions import vector_to_array

    tracks = track_features(spark, root).select("track_id", *MODEL_FEATURES)
    labels = single_labels(read_table(spark, root, "genre_labels")).select(F.col("TRACK_ID").alias("track_id"), "GENRE_LABEL")
    known = materialized(tracks.join(labels, "track_id", "left"))
    training = known.filter("GENRE_LABEL is not null").dropna(subset=MODEL_FEATURES)
    stds = fit_std_scaler(training, MODEL_FEATURES)
    codes = materialized(genre_index(training).select("GENRE_LABEL", "code"))
    train = assemble(apply_std_scaler(training.join(F.broadcast(codes), "GENRE_LABEL"), stds), MODEL_FEATURES)
    models = fit_all({"forest": multiclass_classifiers(seed=seed)["forest"]}, train)

    unlabelled = known.filter("GENRE_LABEL is null").drop("GENRE_LABEL")
    if not models:
        return unlabelled.select("track_id", F.lit(None).cast("string").alias("genre"), F.lit(None).cast("double").alias("probability"))
    complete = assemble(apply_std_scaler(unlabelled.dropna(subset=MODEL_FEATURES), stds), MODEL_FEATURES)
    best = models["forest"].transform(complete).select(
        "track_id", F.col("prediction").cast("int").alias("code"), F.array_max(vector_to_array("probability")).alias("probability")
    )
    named = best.join(F.broadcast(codes), "code").select("track_id", F.col("GENRE_LABEL").alias("genre"), "probability")
    return unlabelled.select("track_id").join(named, "track_id", "left").select("track_id", "genre", "probability")
