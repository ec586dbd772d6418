"""Access to the landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the music workload, by name.
MUSIC_TABLES = (
    "taste_plays",
    "mismatch_log",
    "accepted_log",
    "track_features",
    "genre_labels",
    "feature_attributes",
    "file_listing",
    "feature_lines",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder named ``<name>.parquet``) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
