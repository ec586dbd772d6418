"""Reproducible splits and resampling.

Every random choice uses :func:`tunelake.functions.randomness.uniform` on a row key, so results
do not depend on partitioning, row order or retries. Class sizes are met exactly by selecting the
draw at the cut (:mod:`tunelake.operators.selection`), without sorting a class. Sizes that steer a draw (class sizes) are small per-class tables or, where a
single ratio is needed, numbers computed by one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.randomness import (
    binomial_cdf,
    count_at_or_below,
    poisson_cdf,
    poisson_terms,
    uniform,
)
from tunelake.operators.joins import sized_keys
from tunelake.operators.ranking import rank_within_groups
from tunelake.operators.selection import values_at_ranks


def _dec(x: float | str | Decimal) -> Column:
    return F.lit(Decimal(str(x)))


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    seed: int = 42,
    fraction: float | str = "0.7",
    purpose: str = "stratify",
) -> DataFrame:
    """Add ``is_train``: within each class of n rows, rows ordered by ``u(purpose, key)`` then
    ``key`` and numbered 1..n are training rows when their number is below ``n * fraction``
    (exact decimal arithmetic), so a class gets ``ceil(n * fraction) - 1`` training rows.

    No rows are ordered for that: the draw of each class's last training row is selected by
    histograms, and every row is compared with it. ``key`` identifies a row in its class; rows that
    repeat one go to the same side.
    """
    drawn = df.withColumn("_u", uniform(seed, purpose, key))
    last = lambda n: F.array((F.ceil(n.cast("decimal(20,0)") * _dec(fraction)) - 1).cast("long"))
    cuts = values_at_ranks(drawn, [label], "_u", last, bounds=(0.0, 1.0)).select(
        F.col(label).alias("_class"), F.col("value").alias("_cut"), (F.col("rank") - F.col("below")).alias("_take"), "rows"
    )
    in_class = F.col(label).eqNullSafe(F.col("_class"))
    shared = cuts.where("_take < rows")  # the last training row shares its draw with rows after it
    if shared.isEmpty():
        cuts = cuts.withColumn("_last", F.lit(None).cast(df.schema[key].dataType))
    else:
        keys = drawn.join(shared, [in_class, F.col("_u") == F.col("_cut")]).groupBy("_class").agg(
            F.get(F.sort_array(F.collect_set(key)), F.first("_take").cast("int") - 1).alias("_last")
        )
        cuts = cuts.join(keys.withColumnRenamed("_class", "_same"), F.col("_class").eqNullSafe(F.col("_same")), "left")
    before = (F.col("_u") < F.col("_cut")) | (
        (F.col("_u") == F.col("_cut")) & (F.col("_last").isNull() | (F.col(key) <= F.col("_last")))
    )
    return drawn.join(cuts.select("_class", "_cut", "_last"), in_class, "left").select(
        *df.columns, F.coalesce(before, F.lit(False)).alias("is_train")
    )


def random_split(df: DataFrame, key: Column, seed: int = 42, fraction: float = 0.75, purpose: str = "split") -> DataFrame:
    """Add ``is_train``: each row independently, training when ``u(purpose, key) < fraction``."""
    return df.withColumn("is_train", uniform(seed, purpose, key) < F.lit(fraction))


def cold_users(split: DataFrame, user: str = "user_id") -> DataFrame:
    """Users that have test rows and no training row."""
    per_user = split.groupBy(user).agg(F.max(F.col("is_train").cast("int")).alias("_has_train"))
    return per_user.where(F.col("_has_train") == 0).select(user)


def cold_rows(split: DataFrame, user: str = "user_id") -> DataFrame:
    """Rows of users that have test rows and no training row."""
    return split.join(cold_users(split, user), user, "left_semi")


def repair_cold_start(
    split: DataFrame,
    key: Column,
    line_key: Sequence[str],
    seed: int = 42,
    fraction: float | str = "0.75",
    min_train: int = 1,
    user: str = "user_id",
    purpose: str = "repair",
) -> DataFrame:
    """Move part of each cold user's rows into training.

    A cold user has test rows and no training row. Its n rows are ordered by
    ``u(purpose, key)`` then ``key``; the first ``max(min_train, ceil(n * fraction) - 1)`` move
    to training. Other rows keep their side. ``line_key`` columns identify a row.

    Cold users and their moved rows are usually few. Both are written first, so that their size is
    known and small ones are broadcast instead of shuffling the split (``split`` should be
    materialised, e.g. checkpointed, since it is read several times).
    """
    cold = split.join(sized_keys(cold_users(split, user)), user, "left_semi")
    cold = cold.withColumn("_key", key).withColumn("_u", uniform(seed, purpose, "_key"))
    ranked = rank_within_groups(cold, [user], [F.col("_u").asc(), F.col("_key").asc()], "_rank", "_n")
    moves = F.greatest(F.lit(min_train), (F.ceil(F.col("_n").cast("decimal(20,0)") * _dec(fraction)) - 1).cast("long"))
    moved = ranked.where(F.col("_rank") <= moves).select(*line_key).withColumn("_moved", F.lit(True))
    out = split.join(sized_keys(moved), list(line_key), "left")
    return out.withColumn("is_train", F.col("is_train") | F.coalesce(F.col("_moved"), F.lit(False))).drop("_moved").select(*split.columns)


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class, as a small dict on the driver (one row per class)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def downsample(
    train: DataFrame,
    label: str,
    key: str,
    seed: int = 42,
    ratio: float = 1.0,
    majority: int = 0,
    minority: int = 1,
    purpose: str = "downsample",
) -> DataFrame:
    """Keep every non-majority row and a majority row when ``u(purpose, key) <
    ratio * minority_size / majority_size``: the expected kept majority is ``ratio`` times the
    minority size."""
    # only the two classes that set the rate reach the driver
    sizes = class_sizes(train.where(F.col(label).isin(majority, minority)), label)
    p = sizes.get(minority, 0)
    n = sizes.get(majority, 0)
    keep_rate = ratio * p / n if n else 0.0
    keep = (F.col(label) != F.lit(majority)) | (uniform(seed, purpose, key) < F.lit(keep_rate))
    return train.where(keep)


def upsample_copies(
    train: DataFrame,
    label: str,
    key: str,
    seed: int = 42,
    trials: int = 19,
    mean_copies: int = 9,
    minority: int = 1,
    majority: int = 0,
    purpose: str = "upsample",
) -> DataFrame:
    """Add ``copies``: 1 for a majority row and ``Binomial(trials, mean_copies / trials)`` for a
    minority row (possibly 0), drawn by inverse CDF from ``u(purpose, key)``; other labels get 0."""
    cdf = F.array(*[F.lit(v) for v in binomial_cdf(trials, Fraction(mean_copies, trials))])
    draw = count_at_or_below(cdf, uniform(seed, purpose, key))
    copies = (
        F.when(F.col(label) == F.lit(majority), F.lit(1))
        .when(F.col(label) == F.lit(minority), draw)
        .otherwise(F.lit(0))
    )
    return train.withColumn("copies", copies.cast("int"))


def band_copies(
    train: DataFrame,
    label: str,
    key: str,
    seed: int = 42,
    lower: int = 500,
    upper: int = 50000,
    purpose: str = "band",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``copies`` that bring each class's size c into ``[lower, upper]`` on average.

    Above ``upper`` a row is kept once with probability ``upper / c``; below ``lower`` it is
    emitted ``1 + Poisson((lower - c) / c)`` times; otherwise once. c is the class size in
    ``train``, or in ``counts`` (``label`` and ``rows`` columns) when given, for instance the
    sizes of the whole data set. The per-class table (size, Poisson CDF) has one row per class
    and is joined back after a size check.
    """
    if counts is not None:
        sizes = counts.select(label, F.col("rows").cast("long").alias("_c"))
    else:
        sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    mean = (F.lit(float(lower)) - F.col("_c")) / F.col("_c")
    sizes = sizes.withColumn(
        "_cdf", F.when(F.col("_c") < lower, poisson_cdf(mean, poisson_terms(mean)))
    )
    u = uniform(seed, purpose, key)
    sized = sizes.withColumnRenamed(label, "_class")
    # null-safe, so rows of a null class keep their class size too
    joined = train.join(sized, train[label].eqNullSafe(sized["_class"])).drop("_class")
    copies = (
        F.when(F.col("_c") > upper, (u < F.lit(float(upper)) / F.col("_c")).cast("int"))
        .when(F.col("_c") < lower, F.lit(1) + count_at_or_below(F.col("_cdf"), u))
        .otherwise(F.lit(1))
    )
    return joined.withColumn("copies", copies.cast("int")).drop("_c", "_cdf")


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (0 drops it); the copies column is removed."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(copies)))).drop("_copy", copies)
