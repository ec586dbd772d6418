"""Implicit-feedback matrix factorisation with Spark ML's ALS, and top-k lists from it.

Ids are coded as dense integers first (ALS needs 32-bit ids); lists are decoded back to the
original ids. Within a list, songs are ordered by descending score, ties by ascending song id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.factor_search import best_songs


def fit_als(
    train: DataFrame,
    seed: int = 42,
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    alpha: float = 1.0,
    user: str = "user_code",
    item: str = "song_code",
    rating: str = "plays",
):
    """Implicit-preference ALS on raw play counts (confidence ``1 + alpha * plays``).

    Unseen users or songs score NaN. Scores are preferences, not predicted play counts.
    """
    from pyspark.ml.recommendation import ALS

    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
        userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy="nan", nonnegative=False,
    )
    return als.fit(train.select(user, item, F.col(rating).cast("float").alias(rating)))


def score_pairs(model, pairs: DataFrame, score: str = "score") -> DataFrame:
    """The model's preference for each (user, song) row of ``pairs``; NaN when the user or the
    song has no training data."""
    return model.transform(pairs).withColumn(score, F.col("prediction").cast("float")).drop("prediction")


def rank_lists(candidates: DataFrame, k: int, user: str = "user_id") -> DataFrame:
    """Keep each user's k best candidates by score, ties by ascending ``song_id``, ranked 1..k.
    Candidates are a user's k best songs and those that share the k-th score."""
    order = Window.partitionBy(user).orderBy(F.col("score").desc(), F.col("song_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(user, F.col("rank").cast("int").alias("rank"), "song_id", "score")
    )


def recommend(
    model, users: DataFrame | None, k: int, user_ids: DataFrame, song_ids: DataFrame, played: DataFrame | None = None
) -> DataFrame:
    """The k best songs for the given users (``user_code`` column), or for every user with
    training data when ``users`` is None: ``user_id, rank, song_id, score``.

    Songs in ``played`` (``user_code, song_code``) are left out of the user's list. Lists are exact, and
    equal scores are ordered by ascending song id, also at the k-th place. Songs too short in their
    factors to reach a list are never scored (:mod:`tunelake.operators.factor_search`).
    """
    factors = model.userFactors.select(F.col("id").alias("user_code"), "features")
    if users is not None:
        factors = factors.join(users.select("user_code"), "user_code", "left_semi")
    none = F.array().cast("array<int>")
    if played is None:
        listeners = factors.withColumn("played", none)
    else:
        # at most the catalogue per user
        codes = played.groupBy("user_code").agg(F.collect_set("song_code").alias("played"))
        listeners = factors.join(codes, "user_code", "left").withColumn("played", F.coalesce("played", none))
    songs = model.itemFactors.select(F.col("id").alias("song_code"), "features").join(song_ids, "song_code")
    return rank_lists(best_songs(listeners, songs, k).join(user_ids, "user_code"), k)
