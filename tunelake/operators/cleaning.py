"""Cleaning of the landed listening log.

A landed line is identified by ``(src_file, line_no)``. The same line can land several times
(exact repeats, and tails of files re-sent days later), so every stage first collapses copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.validation import play_failure_reason, valid_play_line
from tunelake.operators.joins import sized_keys
from tunelake.sources.match_logs import unresolved_song_ids

LINE_KEY = ["src_file", "line_no"]
PLAY_COLUMNS = ["src_file", "line_no", "user_id", "song_id", "plays"]


def packed_user() -> Column:
    """``user``: the bytes that a valid ``user_id`` spells in hexadecimal, half as long to shuffle and
    in the same order."""
    return F.unhex("user_id").alias("user")


def unpacked_user(user: str) -> Column:
    """The ``user_id`` of :func:`packed_user`."""
    return F.lower(F.hex(user))


def collapse_copies(lines: DataFrame, extra_first: bool = False) -> DataFrame:
    """One row per ``(src_file, line_no)`` of valid lines, with the values of its earliest copy.

    The smallest ``(landed_at, values)`` struct per line is deterministic and picks the first
    landing. Lines are dealt by their key before they are combined. Most land once, so combining them
    before the shuffle would sort, and spill, the whole log to save little. All copies of one line meet
    in one task.
    """
    copy = F.struct("landed_at", packed_user(), "song_id", "plays").alias("_copy")
    out = lines.select(*LINE_KEY, copy).repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(F.min("_copy").alias("_first"))
    cols = [
        "src_file",
        "line_no",
        unpacked_user("_first.user").alias("user_id"),
        F.col("_first.song_id").alias("song_id"),
        F.col("_first.plays").alias("plays"),
    ]
    if extra_first:
        cols.append(F.col("_first.landed_at").alias("first_landed_at"))
    return out.select(*cols)


def valid_lines(raw: DataFrame, with_landing: bool = False) -> DataFrame:
    """Distinct valid lines: every rule passes, copies count once."""
    return collapse_copies(raw.where(valid_play_line()), extra_first=with_landing)


def quarantined_lines(raw: DataFrame, with_landing: bool = False) -> DataFrame:
    """Distinct lines that fail validation, with the first rule each one breaks (values of the
    earliest failing copy; copies are combined before the shuffle)."""
    bad = raw.withColumn("reason", play_failure_reason()).where(F.col("reason").isNotNull())
    first = F.min(F.struct("landed_at", "user_id", "song_id", "plays", "reason")).alias("_first")
    out = bad.groupBy(*LINE_KEY).agg(first).select("src_file", "line_no", "_first.*")
    return out.withColumnRenamed("landed_at", "first_landed_at") if with_landing else out.drop("landed_at")


def keyed_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(src_file, line_no)`` with ``copies``, ``_valid`` (the earliest valid copy)
    and ``_bad`` (the earliest failing copy with its ``reason``), in one aggregation.

    Cleaned lines, quarantined lines and stage counts can all be derived from this table, so the
    raw log is read and shuffled once; copies are combined on the map side.
    """
    reason = play_failure_reason()
    return raw.withColumn("reason", reason).groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.when(F.col("reason").isNull(), F.struct("landed_at", packed_user(), "song_id", "plays"))).alias("_valid"),
        F.min(
            F.when(F.col("reason").isNotNull(), F.struct("landed_at", "user_id", "song_id", "plays", "reason"))
        ).alias("_bad"),
    )


def valid_from_keyed(keyed: DataFrame) -> DataFrame:
    """Distinct valid lines from :func:`keyed_lines`."""
    return keyed.where(F.col("_valid").isNotNull()).select(
        "src_file", "line_no", unpacked_user("_valid.user").alias("user_id"), "_valid.song_id", "_valid.plays"
    )


def quarantine_from_keyed(keyed: DataFrame) -> DataFrame:
    """Quarantined lines from :func:`keyed_lines`."""
    return keyed.where(F.col("_bad").isNotNull()).select(
        "src_file", "line_no", "_bad.user_id", "_bad.song_id", "_bad.plays", "_bad.reason"
    )


def drop_unresolved(lines: DataFrame, mismatch_log: DataFrame, accepted_log: DataFrame) -> DataFrame:
    """Drop lines whose song has an unresolved track mismatch.

    The unresolved list grows with the song catalogue, not with the plays, so it is broadcast
    after a size check; hit songs that appear in most lines then need no shuffle at all.
    """
    unresolved = sized_keys(unresolved_song_ids(mismatch_log, accepted_log))
    return lines.join(unresolved, "song_id", "left_anti").select(*lines.columns)


def clean_plays(raw: DataFrame, mismatch_log: DataFrame, accepted_log: DataFrame) -> DataFrame:
    """Distinct valid lines whose song has no unresolved mismatch."""
    return drop_unresolved(valid_lines(raw), mismatch_log, accepted_log)
