"""Classification and ranking quality, computed as distributed aggregations.

Nothing here collects predictions: confusion counts are one aggregation, AUROC is a sum
over distinct scores, and ranking metrics join recommendations with relevant items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.ranking import with_running_total


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def harmonic_mean(a: Column, b: Column) -> Column:
    return safe_ratio(F.lit(2.0) * a * b, a + b)


def auroc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group, with tied scores counting half.

    With P positives and N negatives it equals ``sum over scores s of p_s * (negatives below s
    + n_s / 2) / (P * N)``. Rows are counted per score first; only the distinct scores are put in
    order, for a running total of the negatives. Returns ``groups..., positives, negatives, auroc``
    with auroc null when either class is empty. Rows with a null score or label are skipped; a
    group that has no others keeps its row, with no positives or negatives.
    """
    groups = list(groups)
    usable = F.col(score).isNotNull() & F.col(label).isNotNull()
    positive = F.col(label).cast("long")
    per_score = df.groupBy(*groups, F.when(usable, F.col(score)).alias("_score")).agg(
        F.coalesce(F.sum(F.when(usable, positive)), F.lit(0)).alias("_p"),
        F.coalesce(F.sum(F.when(usable, 1 - positive)), F.lit(0)).alias("_n"),
    )
    ordered = with_running_total(per_score, groups, [F.col("_score")], "_n", "_below")
    # twice the number of pairs in which the positive wins; exact whatever the order of summing
    wins = F.col("_p").cast("decimal(18,0)") * (2 * F.col("_below") + F.col("_n")).cast("decimal(19,0)")
    p, n = F.sum("_p"), F.sum("_n")
    area = F.try_divide(F.sum(wins).cast("double"), 2.0 * p * n)
    return ordered.groupBy(*groups).agg(p.alias("positives"), n.alias("negatives"), area.alias("auroc"))


def probability_of_one(probability: str = "probability") -> Column:
    """P(class 1) from a Spark ML probability vector."""
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(F.col(probability)), 1)


def apply_threshold(score: Column, threshold: float) -> Column:
    """Predict 1 when the score is strictly above the threshold."""
    return (score > F.lit(threshold)).cast("int")


def binary_confusion(df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()) -> DataFrame:
    """``tp, fp, fn, tn`` per group in one aggregation."""
    y = F.col(label) == 1
    p = F.col(prediction) == 1
    aggs = [
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    ]
    return df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, accuracy and F1 to a table of ``tp, fp, fn, tn``; each ratio is
    0 when its denominator is 0 (accuracy null on an empty test set)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("accuracy", F.try_divide((tp + tn).cast("double"), (tp + fp + fn + tn).cast("double")))
        .withColumn("f1", harmonic_mean(F.col("precision"), F.col("recall")))
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()) -> DataFrame:
    """Count per ``(groups..., predicted, actual)`` over every pair of classes that occur as
    true labels, zero cells included."""
    groups = list(groups)
    # The set of true classes per group is bounded by the number of classes.
    classes = df.groupBy(*groups).agg(F.collect_set(label).alias("_c")) if groups else df.agg(
        F.collect_set(label).alias("_c")
    )
    cells = classes.select(*groups, F.explode("_c").alias("predicted"), "_c").select(
        *groups, "predicted", F.explode("_c").alias("actual")
    )
    counts = df.groupBy(*groups, F.col(prediction).alias("predicted"), F.col(label).alias("actual")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return cells.join(counts, groups + ["predicted", "actual"], "left").select(
        *groups, "predicted", "actual", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def per_class_metrics(df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per true class: support, precision (correct / predicted as the class), recall and F1,
    each 0 when its denominator is 0."""
    groups = list(groups)
    actual = df.groupBy(*groups, F.col(label).alias("cls")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"),
    )
    predicted = df.groupBy(*groups, F.col(prediction).alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    out = actual.join(predicted, groups + ["cls"], "left").fillna(0, ["predicted"])
    out = out.withColumn("precision", safe_ratio(F.col("correct"), F.col("predicted"))).withColumn(
        "recall", safe_ratio(F.col("correct"), F.col("support"))
    )
    return out.withColumn("f1", harmonic_mean(F.col("precision"), F.col("recall")))


def weighted_metrics(per_class: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from :func:`per_class_metrics`."""
    total = F.sum("support")
    aggs = [
        total.alias("test_rows"),
        (F.sum("correct") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"),
    ]
    return per_class.groupBy(*groups).agg(*aggs) if groups else per_class.agg(*aggs)


def ranking_metrics(hits: DataFrame, relevant: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Precision@k, NDCG@k and mean average precision, averaged over the users of ``relevant``.

    ``hits`` has ``user_id, rank``: the 1-based list positions of a user's recommended songs
    that are relevant (each song once). ``relevant`` has ``user_id, song_id`` pairs; relevance
    is set membership, so duplicates count once. With m relevant songs and the j-th hit at
    position h_j: precision@k counts hits at positions <= k over k; NDCG@k sums
    ``1/log2(h+1)`` over those hits and divides by the same sum over positions 1..min(m, k);
    average precision sums ``j/h_j`` over all hits and divides by m. A user's hits are at most
    its list length, so the per-user window below is small. ``users`` (``user_id``) widens the
    average to users without relevant songs, who score 0.
    """
    rel = relevant.select("user_id", "song_id").distinct()
    m = rel.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    if users is not None:
        m = users.select("user_id").distinct().join(m, "user_id", "left").fillna(0, ["m"])
    hit_order = Window.partitionBy("user_id").orderBy("rank")
    hits = hits.select("user_id", "rank").withColumn("j", F.row_number().over(hit_order))
    per_user_hits = hits.groupBy("user_id").agg(
        F.count_if(F.col("rank") <= k).alias("hits_k"),
        F.sum(F.when(F.col("rank") <= k, 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("dcg"),
        F.sum(F.col("j") / F.col("rank")).alias("ap_sum"),
    )
    per_user = m.join(per_user_hits, "user_id", "left").fillna(0, ["hits_k", "dcg", "ap_sum"])
    ideal = F.when(
        F.col("m") > 0,
        F.aggregate(
            F.sequence(F.lit(1), F.least(F.col("m"), F.lit(k)).cast("int")),
            F.lit(0.0),
            lambda acc, i: acc + 1.0 / F.log2(i.cast("double") + 1.0),
        ),
    ).otherwise(F.lit(0.0))
    per_user = per_user.select(
        (F.col("hits_k") / F.lit(float(k))).alias("p"),
        safe_ratio(F.col("dcg"), ideal).alias("ndcg"),
        safe_ratio(F.col("ap_sum"), F.col("m")).alias("ap"),
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.avg("p"), F.lit(0.0)).alias(f"precision_at_{k}"),
        F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias(f"ndcg_at_{k}"),
        F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"),
    )
