"""Profiles of tables: counts, moments, quantiles, class shares and correlations.

Every result is a DataFrame of numbers; aggregations are single passes with map-side partial
aggregation, so a hot key or class costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.selection import values_at_ranks
from tunelake.session import materialized

FIVE_NUMBER_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def row_counts(**stages: DataFrame) -> DataFrame:
    """One row per named stage with its row count (``stage``, ``rows``), in argument order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, df in stages.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def value_counts(df: DataFrame, col: str, distinct_of: str | None = None) -> DataFrame:
    """Rows per value of ``col`` (nulls form one group), and optionally distinct ``distinct_of``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias(f"{distinct_of.lower()}s"))
    return df.groupBy(col).agg(*aggs)


def class_balance(df: DataFrame, label: str, group: str | None = None) -> DataFrame:
    """Rows and share of each class (within each ``group`` when given); shares sum to 1."""
    keys = [group, label] if group else [label]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    # The grouped table has one row per class, so the total is a window over classes only.
    whole = Window.partitionBy(group) if group else Window.partitionBy()
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(whole))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and exact distinct counts of each column; nulls don't count.

    Each column is counted by an aggregation of its own that reads nothing else, so rows are neither
    copied per column nor shuffled whole. ``df`` should be cheap to read, such as a written table.
    """
    names = ["rows", *cols]
    parts = [df.agg(F.count(F.lit(1)).alias("n"))] + [df.select(c).distinct().agg(F.count(c).alias("n")) for c in cols]
    counts = reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("of"), "n") for name, part in zip(names, parts)])
    return counts.agg(*(F.max(F.when(F.col("of") == name, F.col("n"))).alias(name) for name in names))


def describe_columns(df: DataFrame, cols: Sequence[str], name_col: str = "feature") -> DataFrame:
    """One row per column: ``n`` (non-null values), ``mean``, ``stddev`` (sample; null when
    n < 2), ``min`` and ``max`` as numbers. All columns are profiled in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def _target_rank(p: float, n: Column) -> Column:
    """1-based rank of the p-quantile among n sorted values: ``max(1, ceil(p*n))``, exact."""
    return F.greatest(F.lit(1), F.ceil(n * F.lit(Decimal(str(p)))).cast("long"))


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float] = FIVE_NUMBER_PROBS
) -> DataFrame:
    """Per group and p, the smallest value v such that at least ``p*n`` of the n values are at
    most v (p = 0 gives the minimum). Values come from the data and are never interpolated; nulls
    don't count.

    Equal values are counted first, and the counts are searched by histograms, so no rows are sorted.
    """
    counts = materialized(df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows")), "quantiles/counts")
    targets = lambda n: F.array_distinct(F.array(*(_target_rank(p, n) for p in probs)))
    found = values_at_ranks(counts, groups, value, targets, rows="_rows")
    wanted = F.array(*(F.struct(F.lit(float(p)).alias("p"), _target_rank(p, F.col("size")).alias("r")) for p in probs))
    hits = F.explode(F.filter(wanted, lambda t: t["r"] == F.col("rank"))).alias("_t")
    return found.select(*groups, "value", hits).select(*groups, F.col("_t.p").alias("p"), "value")


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float] = FIVE_NUMBER_PROBS,
    relative_error: float = 0.05,
) -> DataFrame:
    """Per group and p, a value of the data whose rank is within ``relative_error * n`` of
    ``p * n``. Uses Spark's mergeable quantile sketch, so memory per group is bounded whatever
    its size; the sketch is asked for half the allowed error to leave a margin."""
    accuracy = max(1, int(round(2.0 / relative_error)))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    sketch = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(value), ps, accuracy).alias("_q")
    )
    return sketch.select(
        *groups, F.posexplode("_q").alias("_i", "value")
    ).select(*groups, F.get(ps, F.col("_i")).alias("p"), "value")


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair ``(feature_a, feature_b, r)``, a before b in
    column order, over rows where every listed column is non-null. ``r`` is null when a column
    is constant. One aggregation computes all pairs; suitable for tens of columns (for very
    wide families use :func:`correlation_matrix`)."""
    complete = df.dropna(subset=list(cols))
    pairs = list(combinations(range(len(cols)), 2))
    # r = cov(a, b) / (sd(a) * sd(b)); a constant column has sd 0, and try_divide turns that
    # into null where corr would raise under ANSI mode.
    # The extremes tell whether it is constant; the rounded deviation may not.
    sds = [F.when(F.min(c) < F.max(c), F.stddev_samp(c)) for c in cols]
    wide = complete.agg(
        *[
            F.try_divide(F.covar_samp(cols[i], cols[j]), sds[i] * sds[j]).alias(f"r{i}_{j}")
            for i, j in pairs
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(cols[i]).alias("feature_a"),
                F.lit(cols[j]).alias("feature_b"),
                F.col(f"r{i}_{j}").alias("r"),
            )
            for i, j in pairs
        ]
    )
    out = wide.select(F.inline(rows))
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("r")))
    # greatest/least skip nulls, so the clamp applies only to a defined r
    return out.withColumn("r", F.when(F.col("r").isNotNull() & ~F.isnan("r"), clamped))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair for wide tables, via Spark ML's distributed
    Gram matrix; returns the same long form ``(feature_a, feature_b, r)``."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    complete = df.select(*cols).dropna()
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(complete).select("_v")
    matrix = Correlation.corr(vec, "_v").head()[0].toArray()
    spark = df.sparkSession
    rows = [
        (cols[i], cols[j], None if matrix[i][j] != matrix[i][j] else float(matrix[i][j]))
        for i, j in combinations(range(len(cols)), 2)
    ]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")
