"""Jobs over the audio feature table: normalisation, defects, moments and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.profile import correlation_pairs, describe_columns
from tunelake.plans.tracks import FEATURE_LIST_SQL, LABELLED_TRACKS_CTE, track_features
from tunelake.session import run_dir
from tunelake.sources.features import (
    MOMENT_FEATURES,
    RAW_TRACK_ID,
    conflicting_feature_rows,
    conform_to_family,
    normalized_features,
    track_id_from_raw,
)
from tunelake.sources.tables import read_table

NORMALIZE_TRACK_FEATURES_SQL = LABELLED_TRACKS_CTE + "SELECT * FROM norm"

FEATURE_QUALITY_AUDIT_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE MSD_TRACKID IS NULL) AS null_ids,
       count(*) FILTER (WHERE MSD_TRACKID IS NOT NULL
                        AND NOT (starts_with(MSD_TRACKID, '''') AND ends_with(MSD_TRACKID, ''''))) AS unquoted_ids,
       count(DISTINCT replace(MSD_TRACKID, '''', '')) AS tracks,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_features)) AS repeated_rows,
       count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in MOMENT_FEATURES)}) AS rows_with_nulls,
       count(*) FILTER (WHERE {" AND ".join(f"{c} = 0.0" for c in MOMENT_FEATURES)}) AS all_zero_rows
FROM track_features
"""

FEATURE_SUMMARY_SQL = LABELLED_TRACKS_CTE + f"""
SELECT feature, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev,
       min(value) AS min, max(value) AS max
FROM (UNPIVOT (SELECT {FEATURE_LIST_SQL} FROM norm) ON {FEATURE_LIST_SQL} INTO NAME feature VALUE value)
GROUP BY feature
"""

_PAIRS = [(a, b) for i, a in enumerate(MOMENT_FEATURES) for b in MOMENT_FEATURES[i + 1:]]

FEATURE_CORRELATION_SQL = LABELLED_TRACKS_CTE + ",\ncomplete AS (SELECT * FROM norm WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in MOMENT_FEATURES
) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM complete"
    for a, b in _PAIRS
)

CORRELATED_FEATURE_PAIRS_SQL = (
    "SELECT * FROM (" + FEATURE_CORRELATION_SQL + ") WHERE abs(r) >= 0.9"
)


def normalize_track_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the feature table under the schema its attribute list declares (failing when the
    columns differ), normalise track ids, write rows without an id or with conflicting values
    to a quarantine table, and return one row per remaining track."""
    attrs = read_table(spark, root, "feature_attributes")
    raw = conform_to_family(read_table(spark, root, "track_features"), attrs, "methods_of_moments")
    out = out or run_dir(spark, "normalize_track_features")
    conflicting_feature_rows(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return normalized_features(raw)


def feature_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of the raw feature table, in one row.

    Rows are first grouped by all their columns (nulls equal), which both counts exact repeats
    and shrinks the table; every measure is then one aggregate over the groups.
    """
    raw = read_table(spark, root, "track_features")
    cols = raw.columns
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    rid = F.col(RAW_TRACK_ID)
    c = F.col("_c")
    any_null = F.greatest(*[F.col(f).isNull() for f in MOMENT_FEATURES])
    all_zero = F.least(*[F.coalesce(F.col(f) == 0.0, F.lit(False)) for f in MOMENT_FEATURES])
    quoted = rid.startswith("'") & rid.endswith("'")
    return groups.agg(
        F.sum(c).alias("rows"),
        F.coalesce(F.sum(F.when(rid.isNull(), c)), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum(F.when(rid.isNotNull() & ~quoted, c)), F.lit(0)).alias("unquoted_ids"),
        F.count_distinct(track_id_from_raw()).alias("tracks"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(any_null, c)), F.lit(0)).alias("rows_with_nulls"),
        F.coalesce(F.sum(F.when(all_zero, c)), F.lit(0)).alias("all_zero_rows"),
    )


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each of the ten features."""
    return describe_columns(track_features(spark, root), MOMENT_FEATURES, "feature")


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the ten features over complete tracks."""
    return correlation_pairs(track_features(spark, root), MOMENT_FEATURES)


def correlated_feature_pairs(spark: SparkSession, root: str, min_abs: float = 0.9) -> DataFrame:
    """Feature pairs with ``|r| >= min_abs``: one of each should be left out of a model."""
    return feature_correlation(spark, root).where(F.abs("r") >= min_abs)
