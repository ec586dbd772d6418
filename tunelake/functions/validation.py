"""Validation rules for listening-log lines.

Ids are compared exactly: nothing is trimmed or case-folded, so a padded, upper-cased or cut
id fails. ``\\A`` and ``\\z`` anchor the whole value (``$`` would also accept a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A listener id is 40 lower-case hexadecimal characters.
USER_ID_PATTERN = r"\A[0-9a-f]{40}\z"
#: A song id is ``SO`` followed by 16 upper-case letters or digits.
SONG_ID_PATTERN = r"\ASO[A-Z0-9]{16}\z"


def valid_user_id(col: str = "user_id") -> Column:
    return F.coalesce(F.col(col).rlike(USER_ID_PATTERN), F.lit(False))


def valid_song_id(col: str = "song_id") -> Column:
    return F.coalesce(F.col(col).rlike(SONG_ID_PATTERN), F.lit(False))


def valid_plays(col: str = "plays") -> Column:
    return F.coalesce(F.col(col) >= 1, F.lit(False))


def valid_play_line() -> Column:
    """True when a listening line passes every rule."""
    return valid_user_id() & valid_song_id() & valid_plays()


def play_failure_reason() -> Column:
    """The first rule a listening line breaks, checked in the order user, song, plays; null if none."""
    return (
        F.when(~valid_user_id(), F.lit("user_id"))
        .when(~valid_song_id(), F.lit("song_id"))
        .when(~valid_plays(), F.lit("plays"))
    )
