"""Jobs over the song-to-track match logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.match_logs import (
    ACCEPTED_LAYOUT,
    MISMATCH_LAYOUT,
    accepted_song_ids,
    flagged_song_ids,
    parse_match_lines,
)
from tunelake.sources.tables import read_table

_PARSE_SQL = """
WITH parsed AS (
    SELECT line_no,
           substring(line, {song}, 18) AS song_id,
           substring(line, {track}, 18) AS track_id,
           string_split(substring(line, {text}), '  !=  ') AS sides
    FROM {table} WHERE starts_with(line, '{prefix}')
),
fields AS (
    SELECT *, string_split(sides[1], '  -  ') AS a, string_split(sides[2], '  -  ') AS b FROM parsed
),
checked AS (
    SELECT *, (len(sides) = 2 AND len(a) = 2 AND len(b) = 2) AS ok FROM fields
)
SELECT line_no, song_id,
       CASE WHEN ok THEN a[1] END AS song_artist,
       CASE WHEN ok THEN a[2] END AS song_title,
       track_id,
       CASE WHEN ok THEN b[1] END AS track_artist,
       CASE WHEN ok THEN b[2] END AS track_title
FROM checked
"""

PARSE_MISMATCHES_SQL = _PARSE_SQL.format(song=9, track=28, text=48, table="mismatch_log", prefix="ERROR: ")
PARSE_ACCEPTED_MATCHES_SQL = _PARSE_SQL.format(song=11, track=30, text=50, table="accepted_log", prefix="< ERROR: ")

UNRESOLVED_MISMATCHES_SQL = """
SELECT line_no, substring(line, 9, 18) AS song_id, substring(line, 28, 18) AS track_id
FROM mismatch_log m
WHERE starts_with(line, 'ERROR: ')
  AND NOT EXISTS (
      SELECT 1 FROM accepted_log a
      WHERE starts_with(a.line, '< ERROR: ') AND substring(a.line, 11, 18) = substring(m.line, 9, 18))
"""

MATCH_LOG_COUNTS_SQL = """
WITH f AS (SELECT substring(line, 9, 18) AS song_id FROM mismatch_log WHERE starts_with(line, 'ERROR: ')),
     a AS (SELECT substring(line, 11, 18) AS song_id FROM accepted_log WHERE starts_with(line, '< ERROR: '))
SELECT (SELECT count(*) FROM f) AS mismatch_lines,
       (SELECT count(DISTINCT song_id) FROM f) AS flagged_songs,
       (SELECT count(*) FROM a) AS accepted_lines,
       (SELECT count(DISTINCT song_id) FROM a) AS accepted_songs,
       (SELECT count(*) FROM (SELECT DISTINCT song_id FROM a WHERE song_id IN (SELECT song_id FROM f))) AS accepted_flagged,
       (SELECT count(*) FROM (SELECT DISTINCT song_id FROM f WHERE song_id NOT IN (SELECT song_id FROM a))) AS unresolved_songs
"""


def parse_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The mismatch log as ``line_no``, song id, artist and title, track id, artist and title."""
    return parse_match_lines(read_table(spark, root, "mismatch_log"), MISMATCH_LAYOUT)


def parse_accepted_matches(spark: SparkSession, root: str) -> DataFrame:
    """The accepted side of the match diff listing, in the mismatch log's six fields."""
    return parse_match_lines(read_table(spark, root, "accepted_log"), ACCEPTED_LAYOUT)


def unresolved_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Mismatch lines whose song was never accepted under any track (repeats kept)."""
    lines = parse_mismatches(spark, root).select("line_no", "song_id", "track_id")
    accepted = accepted_song_ids(read_table(spark, root, "accepted_log"))
    return lines.join(accepted, "song_id", "left_anti").select("line_no", "song_id", "track_id")


def match_log_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed mismatch lines, distinct flagged, accepted and unresolved songs, in one row."""
    flagged = flagged_song_ids(read_table(spark, root, "mismatch_log")).withColumn("_f", F.lit(1))
    accepted = accepted_song_ids(read_table(spark, root, "accepted_log")).withColumn("_a", F.lit(1))
    per_song = (
        flagged.groupBy("song_id").agg(F.count(F.lit(1)).alias("f_lines"))
        .join(accepted.groupBy("song_id").agg(F.count(F.lit(1)).alias("a_lines")), "song_id", "full_outer")
    )
    f = F.col("f_lines").isNotNull()
    a = F.col("a_lines").isNotNull()
    return per_song.agg(
        F.coalesce(F.sum("f_lines"), F.lit(0)).cast("long").alias("mismatch_lines"),
        F.count_if(f).alias("flagged_songs"),
        F.coalesce(F.sum("a_lines"), F.lit(0)).cast("long").alias("accepted_lines"),
        F.count_if(a).alias("accepted_songs"),
        F.count_if(f & a).alias("accepted_flagged"),
        F.count_if(f & ~a).alias("unresolved_songs"),
    )
