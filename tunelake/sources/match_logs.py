"""Parsers for the song-to-track match logs.

A mismatch line reads ``ERROR: <SOxxxxxxxxxxxxxxxx TRxxxxxxxxxxxxxxxx> Artist  -  Title  !=  Artist  -  Title``.
The accepted listing is a diff of two such logs; its ``< ERROR: `` lines carry accepted songs.
Fields are cut at fixed 1-based character positions after the prefix; the text splits once at
``"  !=  "`` into a song side and a track side, and each side once at ``"  -  "`` into artist
and title (two blanks on each side of both separators). Text is kept exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIDE_SEPARATOR = "  !=  "
FIELD_SEPARATOR = "  -  "


@dataclass(frozen=True)
class LineLayout:
    """Where the fields of one kind of match line sit (1-based character positions)."""

    prefix: str
    song_start: int
    track_start: int
    text_start: int
    id_length: int = 18


#: Lines of the mismatch log.
MISMATCH_LAYOUT = LineLayout(prefix="ERROR: ", song_start=9, track_start=28, text_start=48)
#: Accepted lines of the diff listing (the left-hand side of the diff).
ACCEPTED_LAYOUT = LineLayout(prefix="< ERROR: ", song_start=11, track_start=30, text_start=50)


def _split_once(text: Column, separator: str) -> Column:
    """Array of the pieces of ``text`` split at a literal separator (all pieces kept)."""
    return F.split(text, "\\Q" + separator + "\\E", -1)


def parse_match_lines(lines: DataFrame, layout: LineLayout, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Parse match-log lines into ids and artist/title fields.

    Only lines starting with the layout's prefix (case-sensitive) are kept. A line whose text
    holds the side separator other than exactly once, or a side holding the field separator
    other than exactly once, keeps its ids and gets null text fields; with ``strict`` such a
    line fails the job instead. Other columns pass through.
    """
    line = F.col(line_col)
    parsed = lines.where(line.startswith(layout.prefix))
    text = F.substring(line, layout.text_start, 1 << 30)
    sides = _split_once(text, SIDE_SEPARATOR)
    song_side = _split_once(F.get(sides, 0), FIELD_SEPARATOR)
    track_side = _split_once(F.get(sides, 1), FIELD_SEPARATOR)
    well_formed = F.coalesce((F.size(sides) == 2) & (F.size(song_side) == 2) & (F.size(track_side) == 2), F.lit(False))
    if strict:
        parsed = parsed.where(
            F.when(well_formed, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed match line: "), line))
            )
        )

    def field(arr: Column, i: int) -> Column:
        return F.when(well_formed, F.get(arr, i))

    others = [c for c in lines.columns if c != line_col]
    return parsed.select(
        *others,
        F.substring(line, layout.song_start, layout.id_length).alias("song_id"),
        field(song_side, 0).alias("song_artist"),
        field(song_side, 1).alias("song_title"),
        F.substring(line, layout.track_start, layout.id_length).alias("track_id"),
        field(track_side, 0).alias("track_artist"),
        field(track_side, 1).alias("track_title"),
    )


def flagged_song_ids(mismatch_log: DataFrame) -> DataFrame:
    """Song ids of parsed mismatch lines (with repeats); only the id is cut from each line."""
    line = F.col("line")
    return mismatch_log.where(line.startswith(MISMATCH_LAYOUT.prefix)).select(
        F.substring(line, MISMATCH_LAYOUT.song_start, MISMATCH_LAYOUT.id_length).alias("song_id")
    )


def accepted_song_ids(accepted_log: DataFrame) -> DataFrame:
    """Song ids of the accepted lines of the diff listing (with repeats)."""
    line = F.col("line")
    return accepted_log.where(line.startswith(ACCEPTED_LAYOUT.prefix)).select(
        F.substring(line, ACCEPTED_LAYOUT.song_start, ACCEPTED_LAYOUT.id_length).alias("song_id")
    )


def unresolved_song_ids(mismatch_log: DataFrame, accepted_log: DataFrame) -> DataFrame:
    """Distinct flagged song ids that were never accepted, under any track."""
    return (
        flagged_song_ids(mismatch_log)
        .distinct()
        .join(accepted_song_ids(accepted_log), "song_id", "left_anti")
    )


def read_match_log_files(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read match-log text files (gzipped or not) and parse their lines; each row keeps the
    file it came from in ``src_file``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line")
    )
    return parse_match_lines(lines, layout)
