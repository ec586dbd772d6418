"""Jobs over genre labels and labelled tracks: audits, class shares, exports and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tunelake.operators.metrics import auroc
from tunelake.operators.profile import class_balance
from tunelake.operators.ranking import ordered_positions
from tunelake.plans.tracks import (
    ELECTRONIC,
    FEATURE_LIST_SQL,
    LABELLED_TRACKS_CTE,
    MODEL_FEATURE_LIST_SQL,
    binary_dataset_of,
    labelled_tracks,
)
from tunelake.session import run_dir
from tunelake.sources.csv_files import read_csv_with_header, write_csv
from tunelake.sources.features import MODEL_FEATURES, MOMENT_FEATURES
from tunelake.sources.labels import conflicting_labels
from tunelake.sources.tables import read_table

GENRE_COUNTS_SQL = """
SELECT GENRE_LABEL, count(*) AS rows, count(DISTINCT TRACK_ID) AS tracks
FROM genre_labels GROUP BY GENRE_LABEL
"""

GENRE_LABEL_AUDIT_SQL = r"""
WITH feats AS (SELECT DISTINCT replace(MSD_TRACKID, '''', '') AS track_id FROM track_features WHERE MSD_TRACKID IS NOT NULL)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE GENRE_LABEL IS NULL) AS null_labels,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM genre_labels)) AS repeated_rows,
       count(DISTINCT TRACK_ID) AS tracks,
       (SELECT count(*) FROM (SELECT TRACK_ID FROM genre_labels WHERE GENRE_LABEL IS NOT NULL
                              GROUP BY TRACK_ID HAVING count(DISTINCT GENRE_LABEL) >= 2)) AS conflicting_tracks,
       (SELECT count(DISTINCT GENRE_LABEL) FROM genre_labels
         WHERE GENRE_LABEL IS NOT NULL AND regexp_matches(GENRE_LABEL, '^\s|\s$')) AS padded_labels,
       (SELECT count(DISTINCT TRACK_ID) FROM genre_labels WHERE TRACK_ID NOT IN (SELECT track_id FROM feats)) AS orphan_tracks
FROM genre_labels
"""

CONFLICTING_GENRE_LABELS_SQL = """
SELECT TRACK_ID, list(DISTINCT GENRE_LABEL ORDER BY GENRE_LABEL) FILTER (WHERE GENRE_LABEL IS NOT NULL) AS labels,
       count(*) AS rows
FROM genre_labels
WHERE TRACK_ID IN (SELECT TRACK_ID FROM genre_labels WHERE GENRE_LABEL IS NOT NULL
                   GROUP BY TRACK_ID HAVING count(DISTINCT GENRE_LABEL) >= 2)
GROUP BY TRACK_ID
"""

LABELLED_FEATURES_EXPORT_SQL = LABELLED_TRACKS_CTE + f"""
SELECT track_id AS TRACK_ID, {MODEL_FEATURE_LIST_SQL}, GENRE_LABEL FROM labelled
"""

LABELLED_BINARY_DATASET_SQL = LABELLED_TRACKS_CTE + "SELECT * FROM binary_set"

GENRE_CLASS_BALANCE_SQL = LABELLED_TRACKS_CTE + """
SELECT CASE WHEN GENRE_LABEL = 'Electronic' THEN 1 ELSE 0 END AS label, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY 1
"""

ELECTRONIC_FEATURE_AUROC_SQL = LABELLED_TRACKS_CTE + f""",
long AS (
    SELECT feature, value, label FROM (
        UNPIVOT (SELECT {FEATURE_LIST_SQL}, CASE WHEN GENRE_LABEL = 'Electronic' THEN 1 ELSE 0 END AS label FROM labelled)
        ON {FEATURE_LIST_SQL} INTO NAME feature VALUE value)
),
per AS (SELECT feature, value, sum(label) AS p, count(*) - sum(label) AS n FROM long GROUP BY feature, value),
cum AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY feature ORDER BY value
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per
)
SELECT feature, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (below + n / 2.0)) / (sum(p)::DOUBLE * sum(n)::DOUBLE) END AS auroc
FROM cum GROUP BY feature
"""

GENRE_FEATURE_PROFILE_SQL = LABELLED_TRACKS_CTE + f"""
SELECT GENRE_LABEL, feature, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev,
       min(value) AS min, max(value) AS max
FROM (UNPIVOT (SELECT GENRE_LABEL, {FEATURE_LIST_SQL} FROM labelled) ON {FEATURE_LIST_SQL} INTO NAME feature VALUE value)
GROUP BY GENRE_LABEL, feature
"""

INDEX_GENRES_SQL = LABELLED_TRACKS_CTE + """
SELECT GENRE_LABEL, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, GENRE_LABEL) - 1)::INTEGER AS code
FROM labelled GROUP BY GENRE_LABEL
"""


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct tracks per genre label as written (null labels form one group)."""
    labels = read_table(spark, root, "genre_labels")
    return labels.groupBy("GENRE_LABEL").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("TRACK_ID").alias("tracks")
    )


def genre_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of the label file, in one row: missing and padded labels, repeated rows,
    conflicting labels and labels of tracks without features.

    Label rows are grouped by ``(TRACK_ID, GENRE_LABEL)`` first; a track has at most as many
    such groups as there are genres, so the per-track window below is small.
    """
    labels = read_table(spark, root, "genre_labels")
    feats = track_features_ids(spark, root)
    pairs = labels.groupBy("TRACK_ID", "GENRE_LABEL").agg(F.count(F.lit(1)).alias("_c"))
    per_track = Window.partitionBy("TRACK_ID")
    pairs = pairs.withColumn("_labels", F.count("GENRE_LABEL").over(per_track))
    pairs = pairs.join(feats, "TRACK_ID", "left")
    label = F.col("GENRE_LABEL")
    c = F.col("_c")
    return pairs.agg(
        F.sum(c).alias("rows"),
        F.coalesce(F.sum(F.when(label.isNull(), c)), F.lit(0)).alias("null_labels"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct("TRACK_ID").alias("tracks"),
        F.count_distinct(F.when(F.col("_labels") >= 2, F.col("TRACK_ID"))).alias("conflicting_tracks"),
        F.count_distinct(F.when(label.rlike(r"^\s|\s$"), label)).alias("padded_labels"),
        F.count_distinct(F.when(F.col("_has_features").isNull(), F.col("TRACK_ID"))).alias("orphan_tracks"),
    )


def track_features_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised track ids of the raw feature rows, with a marker column."""
    raw = read_table(spark, root, "track_features")
    return (
        raw.where(F.col("MSD_TRACKID").isNotNull())
        .select(F.regexp_replace("MSD_TRACKID", "'", "").alias("TRACK_ID"))
        .distinct()
        .withColumn("_has_features", F.lit(True))
    )


def labelled_export_rows(labelled: DataFrame) -> DataFrame:
    return labelled.select(F.col("track_id").alias("TRACK_ID"), *MODEL_FEATURES, "GENRE_LABEL")


def labelled_features_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Join normalised features to single genre labels, keep the seven model features and
    export the table as CSV with a header (blanks in labels kept). Tracks with conflicting
    labels go to a quarantine CSV beside it. Returns the export as read back from its folder."""
    out = out or run_dir(spark, "labelled_features_export")
    write_csv(labelled_export_rows(labelled_tracks(spark, root)), f"{out}/labelled")
    write_csv(conflicting_labels(read_table(spark, root, "genre_labels")), f"{out}/conflicting_labels")
    return read_labelled_export(spark, f"{out}/labelled")


def read_labelled_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled CSV export back under its header, with its declared types."""
    schema = "TRACK_ID string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", GENRE_LABEL string"
    return read_csv_with_header(spark, path, schema)


def labelled_binary_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Labelled tracks with the seven model features and ``label`` 1 for Electronic, else 0."""
    return binary_dataset_of(labelled_tracks(spark, root))


def genre_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Size and share of the Electronic (1) and other (0) classes among labelled tracks."""
    labelled = labelled_tracks(spark, root).select(
        (F.col("GENRE_LABEL") == F.lit(ELECTRONIC)).cast("int").alias("label")
    )
    return class_balance(labelled, "label")


def electronic_feature_auroc(spark: SparkSession, root: str) -> DataFrame:
    """How well each feature alone separates Electronic tracks, as AUROC (ties count half)."""
    labelled = labelled_tracks(spark, root).withColumn(
        "label", (F.col("GENRE_LABEL") == F.lit(ELECTRONIC)).cast("int")
    )
    long = labelled.select(
        "track_id",
        "label",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in MOMENT_FEATURES])),
    )
    return auroc(long, "label", "value", groups=["feature"])


def genre_index(labelled: DataFrame) -> DataFrame:
    """``GENRE_LABEL, rows, code``: codes from 0 by descending track count, ties by label."""
    counts = labelled.groupBy("GENRE_LABEL").agg(F.count(F.lit(1)).alias("rows"))
    coded = ordered_positions(counts, [F.col("rows").desc(), F.col("GENRE_LABEL").asc()], "code")
    return coded.select("GENRE_LABEL", "rows", F.col("code").cast("int").alias("code"))


def index_genres(spark: SparkSession, root: str) -> DataFrame:
    """Dense class index of each genre, most frequent genre first."""
    return genre_index(labelled_export_rows(labelled_tracks(spark, root)))


def genre_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and feature: count, mean, sample standard deviation, min and max over labelled
    tracks, to see which features separate genres before modelling.

    The ten feature columns are turned into rows and profiled in one grouped aggregation
    (partial on the map side, so the largest genre costs no more than the others).
    """
    labelled = labelled_tracks(spark, root)
    long = labelled.select(
        "GENRE_LABEL",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in MOMENT_FEATURES])),
    )
    value = F.col("value")
    return long.groupBy("GENRE_LABEL", "feature").agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def conflicting_genre_labels(spark: SparkSession, root: str) -> DataFrame:
    """Tracks carrying two or more different genre labels: their distinct labels in sorted
    order and their number of label rows. These tracks are left out of every labelled dataset.

    A track's distinct labels are at most the number of genres, so the per-track set is small.
    """
    rows = conflicting_labels(read_table(spark, root, "genre_labels"))
    return rows.groupBy("TRACK_ID").agg(
        F.sort_array(F.collect_set("GENRE_LABEL")).alias("labels"),
        F.count(F.lit(1)).alias("rows"),
    )
