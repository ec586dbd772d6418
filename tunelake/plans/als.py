"""Song recommendation jobs with an implicit-feedback factorisation model.

Lines are cleaned, activity-filtered, split at random and repaired so that every evaluated
listener has training lines; ids are coded by activity rank; the model is fitted on the
training lines' raw play counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.metrics import ranking_metrics
from tunelake.operators.activity import first_keys
from tunelake.operators.joins import sized_keys
from tunelake.operators.recommend import fit_als, recommend, score_pairs
from tunelake.plans.recommend import SEED, active_plays, id_index, relevant_songs, repaired_plays
from tunelake.session import materialized


@dataclass
class FittedRecommender:
    split: DataFrame  # repaired lines with user_code, song_code and is_train
    user_ids: DataFrame  # user_code, user_id
    song_ids: DataFrame  # song_code, song_id
    model: object  # None when there are no training lines


def fit_recommender(spark: SparkSession, root: str, seed: int = SEED) -> FittedRecommender:
    """Clean, filter, split, repair, code ids and fit the factorisation on training lines."""
    split = repaired_plays(active_plays(spark, root), seed)
    # the split holds every active line once, so the index is built from its checkpoint
    index = id_index(split)
    user_ids = sized_keys(index.where(F.col("kind") == "user").select(F.col("code").alias("user_code"), F.col("id").alias("user_id")))
    song_ids = sized_keys(index.where(F.col("kind") == "song").select(F.col("code").alias("song_code"), F.col("id").alias("song_id")))
    coded = split.join(user_ids, "user_id").join(song_ids, "song_id")
    coded = materialized(coded, "coded_plays")
    train = coded.where(F.col("is_train"))
    model = fit_als(train, seed) if train.limit(1).count() else None
    return FittedRecommender(coded, user_ids, song_ids, model)


LIST_SCHEMA = "user_id string, rank int, song_id string, score float"


def _lists(fitted: FittedRecommender, users: DataFrame | None, k: int) -> DataFrame:
    if fitted.model is None:
        return fitted.split.sparkSession.createDataFrame([], LIST_SCHEMA)
    return recommend(fitted.model, users, k, fitted.user_ids, fitted.song_ids)


def _test_users(fitted: FittedRecommender) -> DataFrame:
    return fitted.split.where(~F.col("is_train")).select("user_code").distinct()


def _relevant_pairs(fitted: FittedRecommender) -> DataFrame:
    return fitted.split.where(~F.col("is_train")).select("user_id", "song_id").distinct()


def song_recommendation_als(spark: SparkSession, root: str, seed: int = SEED, k: int = 10) -> DataFrame:
    """Precision@10, NDCG@10 and MAP of the factorisation's top 10 songs per listener with
    held-out lines (played songs not excluded)."""
    fitted = fit_recommender(spark, root, seed)
    recs = _lists(fitted, _test_users(fitted), k)
    rel = _relevant_pairs(fitted)
    hits = recs.join(rel, ["user_id", "song_id"]).select("user_id", "rank")
    return ranking_metrics(hits, rel, k)


def als_recommendations(spark: SparkSession, root: str, seed: int = SEED, k: int = 10) -> DataFrame:
    """The ten best songs for every listener with training lines."""
    fitted = fit_recommender(spark, root, seed)
    return _lists(fitted, None, k)


def als_recommendations_unplayed(spark: SparkSession, root: str, seed: int = SEED, k: int = 10) -> DataFrame:
    """The ten best songs per listener among songs it has no training line of."""
    fitted = fit_recommender(spark, root, seed)
    if fitted.model is None:
        return _lists(fitted, None, k)
    played = fitted.split.where(F.col("is_train")).select("user_code", "song_code").distinct()
    return recommend(fitted.model, None, k, fitted.user_ids, fitted.song_ids, played)


def als_heldout_scores(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The model's preference score for every held-out line (NaN for a song without training lines)."""
    fitted = fit_recommender(spark, root, seed)
    test = fitted.split.where(~F.col("is_train"))
    if fitted.model is None:
        return test.select(
            "src_file", "line_no", "user_id", "song_id", "plays", F.lit(float("nan")).cast("float").alias("score")
        )
    return score_pairs(fitted.model, test).select("src_file", "line_no", "user_id", "song_id", "plays", "score")


def user_subset_recommendations(spark: SparkSession, root: str, seed: int = SEED, users: int = 3, k: int = 10) -> DataFrame:
    """Recommended and held-out songs side by side for the first few listeners (by id) with
    held-out lines."""
    fitted = fit_recommender(spark, root, seed)
    test = fitted.split.where(~F.col("is_train"))
    chosen = first_keys(test, "user_id", users).join(fitted.user_ids, "user_id")
    recs = _lists(fitted, chosen.select("user_code"), k)
    lists = recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "song_id"))).alias("_r")
    ).select("user_id", F.transform("_r", lambda r: r["song_id"]).alias("recommended"))
    relevant = relevant_songs(fitted.split.join(chosen.select("user_id"), "user_id", "left_semi")).withColumnRenamed(
        "songs", "relevant"
    )
    return chosen.select("user_id").join(lists, "user_id", "left").join(relevant, "user_id", "left").select(
        "user_id",
        F.coalesce("recommended", F.array().cast("array<string>")).alias("recommended"),
        "relevant",
    )
