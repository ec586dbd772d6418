"""Songs that share listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.operators.activity import activity_filter
from tunelake.plans.plays import CLEANED_PLAYS_CTE, cleaned_plays
from tunelake.session import materialized

SONGS_PLAYED_TOGETHER_SQL = CLEANED_PLAYS_CTE + """,
heard AS (SELECT DISTINCT user_id, song_id FROM active),
sizes AS (SELECT song_id, count(*) AS n FROM heard GROUP BY song_id),
pairs AS (
    SELECT a.song_id, b.song_id AS similar_song_id, count(*) AS shared
    FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id HAVING count(*) >= 2
),
ranked AS (
    SELECT p.*, shared / (x.n + y.n - shared) AS similarity,
           row_number() OVER (PARTITION BY p.song_id ORDER BY shared / (x.n + y.n - shared) DESC, similar_song_id) AS rank
    FROM pairs p JOIN sizes x ON x.song_id = p.song_id JOIN sizes y ON y.song_id = p.similar_song_id
)
SELECT song_id, rank::INTEGER AS rank, similar_song_id, shared, similarity FROM ranked WHERE rank <= 10
"""


def similar_by_listeners(lines: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """The ``k`` songs most similar to each song by the Jaccard index of their listeners.

    Songs meet in the listeners they share. A pair with ``min_shared`` common listeners also meets
    in one outside the ``min_shared - 1`` most active ones, so those few, who may have heard nearly
    every song, make no pairs; they are counted on the pairs that the others make. Returns
    ``song_id, rank, similar_song_id, shared, similarity``, ties by ascending id.
    """
    heard = materialized(lines.select("user_id", "song_id").distinct())
    by_activity = heard.groupBy("user_id").agg(F.count("*").alias("songs")).orderBy(F.desc("songs"), "user_id")
    busiest = [r.user_id for r in by_activity.limit(min_shared - 1).collect()]
    is_busiest = F.col("user_id").isin(busiest)
    songs = heard.groupBy("song_id").agg(
        F.count("*").alias("n"), F.collect_set(F.when(is_busiest, F.col("user_id"))).alias("busiest")
    )
    others = heard.filter(~is_busiest)
    pairs = (
        others.withColumnRenamed("song_id", "a")
        .join(others.withColumnRenamed("song_id", "b"), "user_id")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )
    side = lambda name: songs.select(F.col("song_id").alias(name), F.col("n").alias(f"{name}_n"), F.col("busiest").alias(f"{name}_busiest"))
    shared = F.col("met") + F.size(F.array_intersect("a_busiest", "b_busiest"))
    counted = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", shared.alias("shared"), (F.col("a_n") + F.col("b_n")).alias("both"))
        .filter(F.col("shared") >= min_shared)
        .select("a", "b", "shared", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("similarity"))
    )
    two_ways = F.array(
        F.struct(F.col("a").alias("song_id"), F.col("b").alias("similar_song_id")),
        F.struct(F.col("b").alias("song_id"), F.col("a").alias("similar_song_id")),
    )
    order = Window.partitionBy("song_id").orderBy(F.desc("similarity"), "similar_song_id")
    return (
        counted.select(F.inline(two_ways), "shared", "similarity")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("song_id", "rank", "similar_song_id", "shared", "similarity")
    )


def songs_played_together(spark: SparkSession, root: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For every song, the songs that share most of its listeners after the activity filter."""
    return similar_by_listeners(activity_filter(cleaned_plays(spark, root, materialize=True)), k, min_shared)
