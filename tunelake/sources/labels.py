"""Genre labels: one genre per track, compared exactly (case and blanks kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _label_ranges(labels: DataFrame) -> DataFrame:
    return (
        labels.where(F.col("GENRE_LABEL").isNotNull())
        .groupBy("TRACK_ID")
        .agg(F.min("GENRE_LABEL").alias("_lo"), F.max("GENRE_LABEL").alias("_hi"))
    )


def single_labels(labels: DataFrame) -> DataFrame:
    """``TRACK_ID, GENRE_LABEL`` for tracks with exactly one distinct non-null label."""
    return (
        _label_ranges(labels)
        .where(F.col("_lo") == F.col("_hi"))
        .select("TRACK_ID", F.col("_lo").alias("GENRE_LABEL"))
    )


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Label rows of tracks that carry two or more different non-null labels."""
    bad = _label_ranges(labels).where(F.col("_lo") != F.col("_hi")).select("TRACK_ID")
    return labels.join(bad, "TRACK_ID", "left_semi")


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "track_id") -> DataFrame:
    """Features of tracks with a single label, joined on the normalised id (inner join: tracks
    without features or without a label drop)."""
    single = single_labels(labels).withColumnRenamed("TRACK_ID", "_labelled_track")
    return features.join(single, F.col(key) == F.col("_labelled_track"), "inner").drop("_labelled_track")
