"""Shared inputs of the track jobs: normalised features, single labels and their join.

Also holds the SQL statements of those inputs, used as prefixes of the jobs' SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators.features import binarize_label
from tunelake.sources.features import MODEL_FEATURES, MOMENT_FEATURES, normalized_features
from tunelake.sources.labels import attach_labels
from tunelake.sources.tables import read_table

ELECTRONIC = "Electronic"

FEATURE_LIST_SQL = ", ".join(MOMENT_FEATURES)
MODEL_FEATURE_LIST_SQL = ", ".join(MODEL_FEATURES)

#: Normalised features (``norm``), single labels (``single``), labelled tracks (``labelled``)
#: and the binary dataset (``binary``), as a CTE prefix.
LABELLED_TRACKS_CTE = f"""
WITH norm_raw AS (
    SELECT replace(MSD_TRACKID, '''', '') AS track_id, {FEATURE_LIST_SQL}
    FROM track_features WHERE MSD_TRACKID IS NOT NULL
),
norm_distinct AS (SELECT DISTINCT * FROM norm_raw),
norm AS (
    SELECT * FROM norm_distinct
    WHERE track_id IN (SELECT track_id FROM norm_distinct GROUP BY track_id HAVING count(*) = 1)
),
single AS (
    SELECT TRACK_ID, min(GENRE_LABEL) AS GENRE_LABEL FROM genre_labels
    WHERE GENRE_LABEL IS NOT NULL GROUP BY TRACK_ID HAVING count(DISTINCT GENRE_LABEL) = 1
),
labelled AS (
    SELECT n.*, s.GENRE_LABEL FROM norm n JOIN single s ON n.track_id = s.TRACK_ID
),
binary_set AS (
    SELECT track_id, {MODEL_FEATURE_LIST_SQL},
           CASE WHEN GENRE_LABEL = 'Electronic' THEN 1 ELSE 0 END AS label
    FROM labelled
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES)}
)
"""


def track_features(spark: SparkSession, root: str) -> DataFrame:
    """Normalised method-of-moments features: one row per track id."""
    return normalized_features(read_table(spark, root, "track_features"))


def labelled_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Normalised features of tracks with a single genre: ``track_id``, ten features, ``GENRE_LABEL``."""
    return attach_labels(track_features(spark, root), read_table(spark, root, "genre_labels"))


def binary_dataset_of(labelled: DataFrame, positive: str = ELECTRONIC) -> DataFrame:
    """``track_id``, the seven model features and ``label`` (1 for ``positive``, else 0);
    tracks with a null model feature are dropped."""
    return labelled.dropna(subset=MODEL_FEATURES).select(
        "track_id",
        *MODEL_FEATURES,
        binarize_label("GENRE_LABEL", positive).alias("label"),
    )


def binary_dataset(spark: SparkSession, root: str) -> DataFrame:
    return binary_dataset_of(labelled_tracks(spark, root))
