"""Jobs that split labelled tracks and rebalance the training side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.operators.features import scale_by_training_std
from tunelake.operators.profile import class_balance
from tunelake.operators.sampling import band_copies, downsample, stratified_split as split_by_class, upsample_copies
from tunelake.plans.genres import labelled_export_rows
from tunelake.plans.tracks import LABELLED_TRACKS_CTE, MODEL_FEATURE_LIST_SQL, binary_dataset, labelled_tracks
from tunelake.sources.features import MODEL_FEATURES

SEED = 42


def uniform_sql(purpose: str, key: str, seed: int = SEED) -> str:
    """SQL text of the draw ``u(purpose, key)``."""
    return f"(('0x' || substr(md5('{seed}:{purpose}:' || {key}), 1, 13))::BIGINT / 4503599627370496.0)"


_SPLIT_CTE = LABELLED_TRACKS_CTE + f""",
split AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY {uniform_sql('stratify', 'track_id')}, track_id)
              < count(*) OVER (PARTITION BY label) * 0.7 AS is_train
    FROM binary_set
),
train AS (SELECT * FROM split WHERE is_train),
sizes AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM train),
down AS (
    SELECT train.* FROM train, sizes
    WHERE label <> 0 OR {uniform_sql('downsample', 'track_id')} < 1.0 * sizes.p / sizes.n
),
binom AS (
    SELECT k, sum(exp(lgamma(20) - lgamma(k + 1) - lgamma(20 - k) + k * ln(9 / 19) + (19 - k) * ln(10 / 19)))
              OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
    FROM range(0, 20) t(k)
),
up AS (
    SELECT track_id, label,
           CASE WHEN label = 0 THEN 1
                ELSE (SELECT count(*) FROM binom WHERE cdf <= {uniform_sql('upsample', 'track_id')}) END::INTEGER AS copies
    FROM train
)
"""

STRATIFIED_SPLIT_SQL = _SPLIT_CTE + "SELECT track_id, label, is_train FROM split"

SPLIT_CLASS_BALANCE_SQL = _SPLIT_CTE + """
SELECT CASE WHEN is_train THEN 'train' ELSE 'test' END AS side, label, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY is_train) AS share
FROM split GROUP BY is_train, label
"""

SCALE_FEATURES_SQL = _SPLIT_CTE + ",\nstds AS (SELECT " + ", ".join(
    f"stddev_samp({c}) AS s{i}" for i, c in enumerate(MODEL_FEATURES)
) + " FROM train)\nSELECT track_id, is_train, label, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE {c} / s{i} END AS {c}"
    for i, c in enumerate(MODEL_FEATURES)
) + "\nFROM split, stds"

DOWNSAMPLE_MAJORITY_SQL = _SPLIT_CTE + "SELECT track_id, label FROM down"

UPSAMPLE_MINORITY_SQL = _SPLIT_CTE + "SELECT track_id, label, copies FROM up"

RESAMPLED_CLASS_BALANCE_SQL = _SPLIT_CTE + """,
counted AS (
    SELECT 'none' AS remedy, label, count(*) AS rows FROM train GROUP BY label
    UNION ALL SELECT 'down', label, count(*) FROM down GROUP BY label
    UNION ALL SELECT 'up', label, sum(copies) FROM up GROUP BY label
)
SELECT remedy, label, rows::BIGINT AS rows, rows / sum(rows) OVER (PARTITION BY remedy) AS share FROM counted
"""

_MULTI_CTE = LABELLED_TRACKS_CTE + f""",
export AS (
    SELECT track_id AS TRACK_ID, {MODEL_FEATURE_LIST_SQL}, GENRE_LABEL FROM labelled
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES)}
),
msplit AS (
    SELECT *, row_number() OVER (PARTITION BY GENRE_LABEL ORDER BY {uniform_sql('stratify', 'TRACK_ID')}, TRACK_ID)
              < count(*) OVER (PARTITION BY GENRE_LABEL) * 0.7 AS is_train
    FROM export
),
mtrain AS (SELECT *, count(*) OVER (PARTITION BY GENRE_LABEL) AS c FROM msplit WHERE is_train),
classes AS (SELECT DISTINCT GENRE_LABEL, c, (500 - c) / c AS lam FROM mtrain WHERE c < 500),
pcdf AS (
    SELECT GENRE_LABEL, k,
           sum(CASE WHEN lam <= 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END
                    ELSE exp(-lam + k * ln(lam) - lgamma(k + 1)) END)
               OVER (PARTITION BY GENRE_LABEL ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
    FROM classes, range(0, 2000) t(k)
    WHERE k < ceil(lam + 12 * sqrt(lam) + 40)
)
"""

MULTICLASS_STRATIFIED_SPLIT_SQL = _MULTI_CTE + "SELECT TRACK_ID, GENRE_LABEL, is_train FROM msplit"

RESAMPLE_TO_BAND_SQL = _MULTI_CTE + f"""
SELECT TRACK_ID, GENRE_LABEL,
       (CASE WHEN c > 50000 THEN CASE WHEN {uniform_sql('band', 'TRACK_ID')} < 50000.0 / c THEN 1 ELSE 0 END
             WHEN c < 500 THEN 1 + (SELECT count(*) FROM pcdf p
                                    WHERE p.GENRE_LABEL = t.GENRE_LABEL AND p.cdf <= {uniform_sql('band', 't.TRACK_ID')})
             ELSE 1 END)::INTEGER AS copies
FROM mtrain t
"""


# ---------------------------------------------------------------------------------------------


def binary_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The binary dataset with ``is_train`` from the stratified split by label."""
    return split_by_class(binary_dataset(spark, root), "label", "track_id", seed)


def stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reproducible train/test split of labelled tracks with an exact training size per class."""
    return binary_split(spark, root, seed).select("track_id", "label", "is_train")


def split_class_balance(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Rows and share of each class on the training and test sides of the stratified split."""
    sides = binary_split(spark, root, seed).select(
        F.when(F.col("is_train"), "train").otherwise("test").alias("side"), "label"
    )
    return class_balance(sides, "label", group="side")


def scaled_binary_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Binary split rows with the seven features divided by their training standard deviations."""
    return scale_by_training_std(binary_split(spark, root, seed), MODEL_FEATURES)


def scale_features(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The seven model features scaled by training standard deviations, for every track."""
    return scaled_binary_split(spark, root, seed).select("track_id", "is_train", "label", *MODEL_FEATURES)


def downsample_majority(spark: SparkSession, root: str, seed: int = SEED, ratio: float = 1.0) -> DataFrame:
    """Training tracks with the majority (non-Electronic) class thinned to about the minority size."""
    train = binary_split(spark, root, seed).where(F.col("is_train"))
    return downsample(train, "label", "track_id", seed, ratio).select("track_id", "label")


def upsample_minority(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training tracks with ``copies``: binomial for Electronic tracks, one for the others."""
    train = binary_split(spark, root, seed).where(F.col("is_train"))
    return upsample_copies(train, "label", "track_id", seed).select("track_id", "label", "copies")


def resampled_class_balance(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training class sizes and shares with no remedy, downsampled and upsampled."""
    train = binary_split(spark, root, seed).where(F.col("is_train"))
    none = train.select(F.lit("none").alias("remedy"), "label", F.lit(1).alias("copies"))
    down = downsample(train, "label", "track_id", seed).select(F.lit("down").alias("remedy"), "label", F.lit(1).alias("copies"))
    up = upsample_copies(train, "label", "track_id", seed).select(F.lit("up").alias("remedy"), "label", "copies")
    counts = none.unionByName(down).unionByName(up).groupBy("remedy", "label").agg(
        F.sum("copies").cast("long").alias("rows")
    )
    # one row per (remedy, label): the window covers at most a handful of classes per remedy
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("remedy")))


def multiclass_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled export rows whose seven features are all non-null."""
    return labelled_export_rows(labelled_tracks(spark, root)).dropna(subset=MODEL_FEATURES)


def multiclass_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return split_by_class(multiclass_rows(spark, root), "GENRE_LABEL", "TRACK_ID", seed)


def multiclass_stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reproducible train/test split of genre-labelled tracks with an exact size per genre."""
    return multiclass_split(spark, root, seed).select("TRACK_ID", "GENRE_LABEL", "is_train")


def resample_to_band(spark: SparkSession, root: str, seed: int = SEED, lower: int = 500, upper: int = 50000) -> DataFrame:
    """Training tracks with ``copies`` that bring every genre's size into ``[lower, upper]``."""
    train = multiclass_split(spark, root, seed).where(F.col("is_train"))
    return band_copies(train, "GENRE_LABEL", "TRACK_ID", seed, lower, upper).select("TRACK_ID", "GENRE_LABEL", "copies")
