"""Activity profiles of cleaned listening lines: per listener, per song, and their filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.joins import sized_keys
from tunelake.session import materialized


def user_activity(lines: DataFrame) -> DataFrame:
    """Per ``user_id``: ``song_count`` (lines, not distinct songs) and ``play_count`` (sum of plays)."""
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("song_count"), F.sum("plays").cast("long").alias("play_count")
    )


def song_popularity(lines: DataFrame) -> DataFrame:
    """Per ``song_id``: ``user_count`` (lines) and ``play_count`` (sum of plays)."""
    return lines.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("user_count"), F.sum("plays").cast("long").alias("play_count")
    )


def top_n(df: DataFrame, measure: str, key: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ties by ascending ``key``, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so nothing close to the input size is sorted in one place.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    # at most n rows reach this window
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def first_keys(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct values of ``key`` (plain string order for ids): a fixed,
    reproducible choice of a few listeners to review. Planned as a top-n, not a full sort."""
    return df.select(key).distinct().orderBy(key).limit(n)


def keep_keys_with_more_than(lines: DataFrame, key: str, more_than: int, materialize: bool = False) -> DataFrame:
    """Lines whose ``key`` has more than ``more_than`` lines (strict).

    Counts are partial on the map side. Adaptive execution broadcasts the kept keys if their
    measured size allows it, and otherwise joins by shuffle and splits skewed partitions. With
    ``materialize`` the keys are written and counted first, so few keys never shuffle ``lines``.
    """
    busy = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > more_than).select(key)
    return lines.join(sized_keys(busy) if materialize else busy, key, "left_semi")


def lines_of_busy_users(lines: DataFrame, more_than: int) -> DataFrame:
    """Lines of listeners with more than ``more_than`` lines, ordered by listener in each partition.

    The list of busy listeners grows with the log, so it is too long to broadcast for a large one. The
    lines themselves are shuffled by listener, once, and counted there; ``lines`` is read only once.
    """
    count = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    counted = lines.where("user_id is not null").withColumn("_n", count)
    return counted.where(F.col("_n") > more_than).select("user_id", *(c for c in lines.columns if c != "user_id"))


def activity_filter(
    lines: DataFrame, user_more_than: int = 5, song_more_than: int = 34, materialize: bool = False
) -> DataFrame:
    """Listeners with more than ``user_more_than`` lines, then songs with more than
    ``song_more_than`` lines among those. Each filter runs once, users first. With ``materialize``
    ``lines`` is read once, and the lines of busy listeners are written. Without it ``lines`` is read
    several times, so pass a materialised table when it is expensive to compute."""
    if materialize:
        by_user = materialized(lines_of_busy_users(lines, user_more_than), "activity")
    else:
        by_user = keep_keys_with_more_than(lines, "user_id", user_more_than)
    return keep_keys_with_more_than(by_user, "song_id", song_more_than, materialize)


def activity_core(lines: DataFrame, user_more_than: int = 5, song_more_than: int = 34) -> DataFrame:
    """The unique largest subset of ``lines`` in which every listener has more than
    ``user_more_than`` lines and every song more than ``song_more_than`` lines.

    Offending listeners and songs are removed in rounds until a round removes nothing; the
    result does not depend on the order of removal. Rounds run on the table of distinct
    ``(user_id, song_id)`` pairs with their line counts, which is no larger than the log. Each round
    writes the pairs of its busy listeners and the list of busy songs to the shared checkpoint folder,
    so the plan stays short and a lost executor only recomputes the current round. A line goes only
    with its listener or its song, so the last lists of both select the lines.
    """
    pairs = lines.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = materialized(pairs, "activity")
    size = pairs.agg(F.sum("n")).first()[0]
    while True:
        users = pairs.groupBy("user_id").agg(F.sum("n").alias("_t")).where(F.col("_t") > user_more_than)
        users = materialized(users.select("user_id"), "activity")
        by_user = materialized(pairs.join(users, "user_id", "left_semi"), "activity")
        songs = by_user.groupBy("song_id").agg(F.sum("n").alias("_t")).where(F.col("_t") > song_more_than)
        songs = materialized(songs, "activity")
        kept_size = songs.agg(F.sum("_t")).first()[0]
        if kept_size is None or kept_size == size:
            break
        pairs = by_user.join(songs.select("song_id"), "song_id", "left_semi")
        size = kept_size
    return lines.join(songs.select("song_id"), "song_id", "left_semi").join(users, "user_id", "left_semi")
