"""Jobs over the listening log: cleaning, quarantine, stage counts and activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.validation import valid_play_line
from tunelake.operators import activity as act
from tunelake.operators.cleaning import (
    PLAY_COLUMNS,
    clean_plays,
    drop_unresolved,
    keyed_lines,
    quarantine_from_keyed,
    quarantined_lines,
    valid_from_keyed,
    valid_lines,
)
from tunelake.operators.profile import approx_quantiles, describe_columns, distinct_counts, exact_quantiles
from tunelake.plans.matches import unresolved_mismatches
from tunelake.session import materialized, run_dir
from tunelake.sources.csv_files import read_csv_with_header, write_csv
from tunelake.sources.tables import read_table

# ---------------------------------------------------------------------------------------------
# SQL statements of the same reports, over the landed tables.

#: Distinct valid lines of songs without an unresolved mismatch, as a CTE prefix.
CLEANED_PLAYS_CTE = """
WITH unresolved AS (
    SELECT DISTINCT substring(line, 9, 18) AS song_id
    FROM mismatch_log WHERE starts_with(line, 'ERROR: ')
    EXCEPT
    SELECT substring(line, 11, 18) FROM accepted_log WHERE starts_with(line, '< ERROR: ')
),
valid AS (
    SELECT src_file, line_no, user_id, song_id, plays FROM (
        SELECT *, row_number() OVER (
            PARTITION BY src_file, line_no ORDER BY landed_at, user_id, song_id, plays) AS copy_no
        FROM taste_plays
        WHERE regexp_full_match(user_id, '[0-9a-f]{40}')
          AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}')
          AND plays >= 1
    ) WHERE copy_no = 1
),
cleaned AS (
    SELECT v.* FROM valid v
    WHERE NOT EXISTS (SELECT 1 FROM unresolved u WHERE u.song_id = v.song_id)
),
user_act AS (
    SELECT user_id, count(*) AS song_count, sum(plays)::BIGINT AS play_count
    FROM cleaned GROUP BY user_id
),
song_act AS (
    SELECT song_id, count(*) AS user_count, sum(plays)::BIGINT AS play_count
    FROM cleaned GROUP BY song_id
),
active_users AS (
    SELECT c.* FROM cleaned c
    WHERE c.user_id IN (SELECT user_id FROM cleaned GROUP BY user_id HAVING count(*) > 5)
),
active AS (
    SELECT a.* FROM active_users a
    WHERE a.song_id IN (SELECT song_id FROM active_users GROUP BY song_id HAVING count(*) > 34)
)
"""

CLEAN_TASTE_PLAYS_SQL = CLEANED_PLAYS_CTE + "SELECT src_file, line_no, user_id, song_id, plays FROM cleaned"

QUARANTINE_BAD_PLAYS_SQL = """
WITH checked AS (
    SELECT *, CASE
        WHEN user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9a-f]{40}') THEN 'user_id'
        WHEN song_id IS NULL OR NOT regexp_full_match(song_id, 'SO[A-Z0-9]{16}') THEN 'song_id'
        WHEN plays IS NULL OR plays < 1 THEN 'plays'
    END AS reason
    FROM taste_plays
)
SELECT src_file, line_no, user_id, song_id, plays, reason FROM (
    SELECT *, row_number() OVER (
        PARTITION BY src_file, line_no
        ORDER BY landed_at, user_id NULLS FIRST, song_id NULLS FIRST, plays NULLS FIRST, reason) AS copy_no
    FROM checked WHERE reason IS NOT NULL
) WHERE copy_no = 1
"""

PLAY_LOAD_COUNTS_SQL = CLEANED_PLAYS_CTE + """
SELECT 'raw' AS stage, count(*) AS rows FROM taste_plays
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT src_file, line_no FROM taste_plays)
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'active', count(*) FROM active
"""

LISTENER_ACTIVITY_SQL = CLEANED_PLAYS_CTE + "SELECT user_id, song_count, play_count FROM user_act"

SONG_POPULARITY_SQL = CLEANED_PLAYS_CTE + "SELECT song_id, user_count, play_count FROM song_act"

TOP_LISTENERS_SQL = CLEANED_PLAYS_CTE + """
SELECT (row_number() OVER (ORDER BY play_count DESC, user_id))::INTEGER AS rank,
       user_id, song_count, play_count
FROM user_act ORDER BY play_count DESC, user_id LIMIT 10
"""

TOP_SONGS_SQL = CLEANED_PLAYS_CTE + """
SELECT (row_number() OVER (ORDER BY play_count DESC, song_id))::INTEGER AS rank,
       song_id, user_count, play_count
FROM song_act ORDER BY play_count DESC, song_id LIMIT 10
"""

_MEASURES_CTE = """,
measures AS (
    SELECT 'user' AS entity, 'song_count' AS measure, user_id AS id, song_count AS value FROM user_act
    UNION ALL SELECT 'user', 'play_count', user_id, play_count FROM user_act
    UNION ALL SELECT 'song', 'user_count', song_id, user_count FROM song_act
    UNION ALL SELECT 'song', 'play_count', song_id, play_count FROM song_act
)
"""

ACTIVITY_SUMMARY_SQL = CLEANED_PLAYS_CTE + _MEASURES_CTE + """
SELECT entity, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value)::BIGINT AS min, max(value)::BIGINT AS max
FROM measures GROUP BY entity, measure
"""

ACTIVITY_QUANTILES_EXACT_SQL = CLEANED_PLAYS_CTE + _MEASURES_CTE + """,
ranked AS (
    SELECT entity, measure, value,
           row_number() OVER (PARTITION BY entity, measure ORDER BY value, id) AS r,
           count(*) OVER (PARTITION BY entity, measure) AS n
    FROM measures
)
SELECT entity, measure, ps.p::DOUBLE AS p, value::BIGINT AS value
FROM ranked JOIN (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) ps(p)
  ON r = greatest(1, ceil(ps.p * n))
"""

ACTIVITY_QUANTILES_FILTERED_SQL = CLEANED_PLAYS_CTE + """,
measures AS (
    SELECT 'user' AS entity, 'song_count' AS measure, count(*) AS value FROM active GROUP BY user_id
    UNION ALL
    SELECT 'song', 'user_count', count(*) FROM active GROUP BY song_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY value) AS r, count(*) OVER (PARTITION BY entity) AS n
    FROM measures
)
SELECT entity, measure, ps.p::DOUBLE AS p, value::BIGINT AS value
FROM ranked JOIN (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) ps(p)
  ON r = greatest(1, ceil(ps.p * n))
"""

DISTINCT_LISTENERS_SONGS_SQL = CLEANED_PLAYS_CTE + """
SELECT 'cleaned' AS stage, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs FROM cleaned
UNION ALL
SELECT 'active', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM active
"""

ACTIVITY_EXPORTS_SQL = CLEANED_PLAYS_CTE + "SELECT user_id, song_count FROM user_act"

LISTENER_RETENTION_SQL = """
WITH unresolved AS (
    SELECT DISTINCT substring(line, 9, 18) AS song_id
    FROM mismatch_log WHERE starts_with(line, 'ERROR: ')
    EXCEPT
    SELECT substring(line, 11, 18) FROM accepted_log WHERE starts_with(line, '< ERROR: ')
),
valid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY src_file, line_no ORDER BY landed_at, user_id, song_id, plays) AS copy_no
        FROM taste_plays
        WHERE regexp_full_match(user_id, '[0-9a-f]{40}')
          AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}')
          AND plays >= 1
    ) WHERE copy_no = 1
),
days AS (
    SELECT DISTINCT user_id, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM valid v
    WHERE NOT EXISTS (SELECT 1 FROM unresolved u WHERE u.song_id = v.song_id)
),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT d.day, count(*) AS listeners,
       count(*) FILTER (WHERE d.day = f.first_day) AS new_listeners,
       count(*) FILTER (WHERE d.day > f.first_day) AS returning_listeners
FROM days d JOIN firsts f ON d.user_id = f.user_id
GROUP BY d.day
"""

ACTIVITY_FILTER_SQL = CLEANED_PLAYS_CTE + "SELECT src_file, line_no, user_id, song_id, plays FROM active"

#: The fixed-point activity core as a recursive statement: each round keeps the pairs of
#: listeners with more than 5 lines, then of songs with more than 34 lines among those, and the
#: rounds stop at the first one that removes nothing (``size = prev_size``).
ACTIVITY_CORE_FIXED_POINT_SQL = CLEANED_PLAYS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """,
pair_counts AS (
    SELECT user_id, song_id, count(*) AS n FROM cleaned GROUP BY user_id, song_id
),
core_rounds(user_id, song_id, n, size, prev_size) AS (
    SELECT user_id, song_id, n, count(*) OVER (), NULL::BIGINT FROM pair_counts
    UNION ALL
    SELECT user_id, song_id, n, count(*) OVER (), size FROM (
        SELECT *, sum(n) OVER (PARTITION BY song_id) AS song_lines FROM (
            SELECT *, sum(n) OVER (PARTITION BY user_id) AS user_lines FROM core_rounds
            WHERE prev_size IS NULL OR size < prev_size
        ) WHERE user_lines > 5
    ) WHERE song_lines > 34
)
SELECT c.src_file, c.line_no, c.user_id, c.song_id, c.plays FROM cleaned c
WHERE EXISTS (
    SELECT 1 FROM core_rounds r
    WHERE r.size = r.prev_size AND r.user_id = c.user_id AND r.song_id = c.song_id
)
"""

# ---------------------------------------------------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "taste_plays"),
        read_table(spark, root, "mismatch_log"),
        read_table(spark, root, "accepted_log"),
    )


def cleaned_plays(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """Distinct valid listening lines whose song has no unresolved track mismatch.

    With ``materialize`` the lines are checkpointed once, for jobs that read them several times.
    """
    lines = clean_plays(*_inputs(spark, root))
    return materialized(lines) if materialize else lines


def load_stage_counts(
    raw: DataFrame,
    mismatch_log: DataFrame,
    accepted_log: DataFrame,
    cleaned: DataFrame | None = None,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Row counts of each loading stage: raw, distinct lines, valid, cleaned and active.

    The first three come from one aggregation per line key (``keyed``, as built by
    :func:`keyed_lines`, or a fixed-width hash aggregation of copies and validity when not
    given); the later stages build on the cleaned lines, which can be passed in when they are
    already written.
    """
    if keyed is None:
        keyed = raw.groupBy("src_file", "line_no").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(valid_play_line().cast("int")).alias("any_valid"),
        )
    else:
        keyed = keyed.select("copies", F.col("_valid").isNotNull().cast("int").alias("any_valid"))
    early = keyed.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum("any_valid"), F.lit(0)).cast("long").alias("valid"),
    ).select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("rows")),
        F.struct(F.lit("distinct").alias("stage"), F.col("distinct").alias("rows")),
        F.struct(F.lit("valid").alias("stage"), F.col("valid").alias("rows")),
    )))
    if cleaned is None:
        cleaned = clean_plays(raw, mismatch_log, accepted_log)
    late = cleaned.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("cleaned").alias("stage"), "rows")
    active = act.activity_filter(cleaned.select("user_id", "song_id"), materialize=True).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("active").alias("stage"), "rows"
    )
    return early.unionByName(late).unionByName(active)


# ---------------------------------------------------------------------------------------------
# Jobs


def clean_taste_plays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, de-duplicate and clean the listening log, and write the results.

    Writes three tables under ``out`` (a new run folder under the checkpoint folder by default),
    each replaced on a rerun: ``plays`` (cleaned lines), ``quarantine`` (invalid lines with the
    first rule they break) and ``stage_counts``. Returns the cleaned table as written.
    """
    out = out or run_dir(spark, "clean_taste_plays")
    raw, mismatch_log, accepted_log = _inputs(spark, root)
    # one read and one shuffle of the raw log feed all three outputs
    keyed = materialized(keyed_lines(raw))
    quarantine_from_keyed(keyed).write.mode("overwrite").parquet(f"{out}/quarantine")
    drop_unresolved(valid_from_keyed(keyed), mismatch_log, accepted_log).write.mode("overwrite").parquet(f"{out}/plays")
    written = spark.read.parquet(f"{out}/plays").select(*PLAY_COLUMNS)
    load_stage_counts(raw, mismatch_log, accepted_log, written, keyed).write.mode("overwrite").parquet(
        f"{out}/stage_counts"
    )
    return written


def quarantine_bad_plays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the listening lines that fail validation, one row per line with its reason."""
    out = out or run_dir(spark, "quarantine_bad_plays")
    quarantined_lines(read_table(spark, root, "taste_plays")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def play_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each stage of loading and cleaning the listening log."""
    raw, mismatch_log, accepted_log = _inputs(spark, root)
    keyed = materialized(keyed_lines(raw))
    cleaned = drop_unresolved(valid_from_keyed(keyed), mismatch_log, accepted_log)
    cleaned = cleaned.select("user_id", "song_id")
    return load_stage_counts(raw, mismatch_log, accepted_log, cleaned, keyed)


def listener_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: cleaned lines and total plays."""
    return act.user_activity(cleaned_plays(spark, root))


def song_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per song: cleaned lines (listeners) and total plays."""
    return act.song_popularity(cleaned_plays(spark, root))


def top_listeners(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` listeners with most plays after cleaning, ties by ascending id."""
    return act.top_n(listener_activity(spark, root), "play_count", "user_id", n)


def top_songs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most played songs after cleaning, ties by ascending id."""
    return act.top_n(song_popularity(spark, root), "play_count", "song_id", n)


def activity_measures(lines: DataFrame, users: DataFrame | None = None, songs: DataFrame | None = None) -> DataFrame:
    """Long table ``(entity, measure, id, value)`` of the four activity measures.

    ``users`` and ``songs``, the activity of ``lines`` per listener and per song, can be passed in when
    they are already written; ``lines`` is then not read.
    """
    users = act.user_activity(lines) if users is None else users
    songs = act.song_popularity(lines) if songs is None else songs
    parts = [
        users.select(F.lit("user").alias("entity"), F.lit("song_count").alias("measure"),
                     F.col("user_id").alias("id"), F.col("song_count").alias("value")),
        users.select(F.lit("user"), F.lit("play_count"), "user_id", "play_count"),
        songs.select(F.lit("song"), F.lit("user_count"), "song_id", "user_count"),
        songs.select(F.lit("song"), F.lit("play_count"), "song_id", "play_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def activity_summary_of(lines: DataFrame, users: DataFrame | None = None, songs: DataFrame | None = None) -> DataFrame:
    """Moments of the four activity measures; ``users`` and ``songs`` as in :func:`activity_measures`."""
    users = act.user_activity(lines) if users is None else users
    songs = act.song_popularity(lines) if songs is None else songs
    u = describe_columns(users, ["song_count", "play_count"], "measure").select(F.lit("user").alias("entity"), "*")
    s = describe_columns(songs, ["user_count", "play_count"], "measure").select(F.lit("song").alias("entity"), "*")
    return u.unionByName(s)


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the activity measures."""
    return activity_summary_of(cleaned_plays(spark, root, materialize=True))


def activity_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact five-number summary of the four activity measures."""
    return exact_quantiles(
        activity_measures(cleaned_plays(spark, root, materialize=True)), ["entity", "measure"], "value"
    )


def activity_quantiles_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Exact five-number summary of lines per listener and per song after the activity filter."""
    active = act.activity_filter(cleaned_plays(spark, root, materialize=True))
    lines = activity_measures(active).filter("measure in ('song_count', 'user_count')")
    return exact_quantiles(lines, ["entity", "measure"], "value")


def activity_quantiles_approx(spark: SparkSession, root: str, relative_error: float = 0.05) -> DataFrame:
    """Approximate five-number summary with at most ``relative_error`` rank error."""
    return approx_quantiles(
        activity_measures(cleaned_plays(spark, root, materialize=True)), ["entity", "measure"], "value",
        relative_error=relative_error,
    )


def distinct_listeners_songs(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct listeners and distinct songs before and after the activity filter."""
    cleaned = cleaned_plays(spark, root, materialize=True)
    parts = []
    for stage, df in (("cleaned", cleaned), ("active", act.activity_filter(cleaned))):
        parts.append(
            distinct_counts(df, ["user_id", "song_id"]).select(
                F.lit(stage).alias("stage"), "rows",
                F.col("user_id").alias("users"), F.col("song_id").alias("songs"),
            )
        )
    return parts[0].unionByName(parts[1])


def export_activity(lines: DataFrame, out: str) -> None:
    """Write per-listener song counts and per-song play counts as CSV folders with headers,
    with the activity summary and exact quantiles beside them (all replaced on a rerun).

    The lines are summed up once per listener and once per song; all four outputs are made from those sums.
    """
    users = materialized(act.user_activity(lines), "activity")
    songs = materialized(act.song_popularity(lines), "activity")
    write_csv(users.select("user_id", "song_count"), f"{out}/user_song_counts")
    write_csv(songs.select("song_id", "play_count"), f"{out}/song_play_counts")
    write_csv(activity_summary_of(lines, users, songs), f"{out}/activity_summary")
    write_csv(
        exact_quantiles(activity_measures(lines, users, songs), ["entity", "measure"], "value"),
        f"{out}/activity_quantiles",
    )


def activity_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean and profile the log, export the activity tables, and return the listener export
    as read back from its CSV folder."""
    out = out or run_dir(spark, "activity_exports")
    lines = cleaned_plays(spark, root, materialize=True)
    export_activity(lines, out)
    return read_csv_with_header(spark, f"{out}/user_song_counts", "user_id string, song_count bigint")


def activity_filter(spark: SparkSession, root: str, user_more_than: int = 5, song_more_than: int = 34) -> DataFrame:
    """Cleaned lines of busy listeners, then of popular songs among them (each filter once)."""
    return act.activity_filter(cleaned_plays(spark, root, materialize=True), user_more_than, song_more_than).select(*PLAY_COLUMNS)


def activity_core_fixed_point(spark: SparkSession, root: str, user_more_than: int = 5, song_more_than: int = 34) -> DataFrame:
    """The largest part of the cleaned log where every listener and every song is busy enough."""
    return act.activity_core(cleaned_plays(spark, root, materialize=True), user_more_than, song_more_than).select(*PLAY_COLUMNS)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day (UTC) of cleaned lines: listeners with a line landed that day, those
    seen for the first time, and those returning from an earlier day.

    Lines are reduced to distinct (listener, day) pairs first, so the per-listener first day is
    a window over at most one row per listener and landing day.
    """
    raw, mismatch_log, accepted_log = _inputs(spark, root)
    lines = drop_unresolved(valid_lines(raw, with_landing=True), mismatch_log, accepted_log)
    # the UTC day from epoch seconds, whatever the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.col("first_landed_at").cast("long") / 86400).cast("int"))
    days = lines.select("user_id", utc_day.alias("day")).distinct()
    # a listener has at most one row per landing day, so this window stays small
    joined = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_listeners"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_listeners"),
    )


MISMATCH_PLAY_LOSS_SQL = CLEANED_PLAYS_CTE + """,
flagged AS (
    SELECT substring(line, 9, 18) AS song_id, count(DISTINCT substring(line, 28, 18)) AS tracks
    FROM mismatch_log WHERE starts_with(line, 'ERROR: ') GROUP BY 1
)
SELECT f.song_id, f.tracks, count(v.line_no) AS lines, count(DISTINCT v.user_id) AS listeners,
       coalesce(sum(v.plays), 0)::BIGINT AS plays
FROM flagged f JOIN unresolved USING (song_id) LEFT JOIN valid v ON v.song_id = f.song_id
GROUP BY f.song_id, f.tracks
"""


def mismatch_play_loss(spark: SparkSession, root: str) -> DataFrame:
    """Listening that each unresolved track mismatch removes from the cleaned log: ``song_id``, its
    flagged ``tracks``, and the ``lines``, ``listeners`` and ``plays`` lost (0 if nobody played it)."""
    songs = unresolved_mismatches(spark, root).groupBy("song_id").agg(F.countDistinct("track_id").alias("tracks"))
    lines = valid_lines(read_table(spark, root, "taste_plays"))
    per_listener = (
        lines.join(songs.select("song_id"), "song_id", "left_semi")
        .groupBy("song_id", "user_id")
        .agg(F.count("*").alias("lines"), F.sum("plays").alias("plays"))
    )
    lost = per_listener.groupBy("song_id").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("listeners"), F.sum("plays").alias("plays")
    )
    return songs.join(lost, "song_id", "left").na.fill(0)
