"""Selection of values by rank without sorting: histograms narrow each rank down to one value.

A histogram over the values of a group tells in which bin a rank falls. Only the rows of that bin go
on, and get a finer histogram, until a bin holds a single value. Every pass is an aggregation that
combines rows before the shuffle, so a group with most of the rows costs no more than another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import materialized

#: Bins of a histogram.
BINS = 4096


def _bin(low: Column, high: Column) -> Column:
    """Bin of ``_v`` between two bounds; each bound has a bin of its own, so every pass narrows."""
    v = F.col("_v")
    width = high.cast("double") - low.cast("double")
    place = F.try_divide((v.cast("double") - low.cast("double")) * F.lit(float(BINS)), width)
    return F.when(v == low, -1).when(v == high, BINS + 1).otherwise(F.coalesce(F.floor(place), F.lit(0)))


def values_at_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: Callable[[Column], Column],
    rows: str | None = None,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """The values at given ranks of each group: groups, rank, value, below, rows, size.

    ``ranks`` turns a group's number of rows into an array of 1-based ranks; ranks outside the group
    give nothing. ``below`` counts the group's rows with smaller values, ``rows`` those with this
    one and ``size`` all. With ``rows``, a column of counts, each row stands for so many. Null values don't count; a
    null group is a group. If all values are known to lie within ``bounds``, a pass is saved: then
    ``df`` is read twice, and once more for a rank among many equal values.
    """
    names = [f"_g{i}" for i in range(len(groups))]
    table = df.select(
        *(F.col(g).alias(n) for g, n in zip(groups, names)),
        F.col(value).alias("_v"),
        (F.col(rows) if rows else F.lit(1)).cast("long").alias("_n"),
    ).where(F.col("_v").isNotNull())
    parts = [F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.sum("_n").alias("_rows")]

    def with_ranks(bins: DataFrame, interval: Sequence[str]) -> DataFrame:
        """Bins in which a rank falls; an interval has at most ``BINS + 2`` bins."""
        earlier = Window.partitionBy(*interval).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
        below = F.col("_before") + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
        hit = lambda r: (r > F.col("_below")) & (r <= F.col("_below") + F.col("_rows"))
        placed = bins.withColumn("_below", below).withColumn("_ranks", F.filter("_ranks", hit))
        return placed.where(F.size("_ranks") > 0).select(*names, "_low", "_high", "_rows", "_below", "_ranks", "_size")

    first = _bin(*(F.lit(b) for b in bounds)) if bounds else F.lit(0)
    bins = table.groupBy(*names, first.alias("_bin")).agg(*parts).withColumn("_before", F.lit(0))
    bins = bins.withColumn("_size", F.sum("_rows").over(Window.partitionBy(*names)))
    open_bins = with_ranks(bins.withColumn("_ranks", ranks(F.col("_size"))), names)
    found = None
    while True:
        open_bins = materialized(open_bins, "selection/bins")
        single = open_bins.where("_low = _high").select(
            *(F.col(n).alias(g) for g, n in zip(groups, names)),
            F.explode("_ranks").alias("rank"),
            F.col("_low").alias("value"),
            F.col("_below").alias("below"),
            F.col("_rows").alias("rows"),
            F.col("_size").alias("size"),
        )
        found = found.unionByName(single) if found else single
        open_bins = open_bins.where("_low < _high")
        if open_bins.isEmpty():
            return found
        renamed = open_bins.drop("_rows").withColumnsRenamed({n: f"_of{n}" for n in names})
        inside = [F.col(n).eqNullSafe(F.col(f"_of{n}")) for n in names] + [F.col("_v").between(F.col("_low"), F.col("_high"))]
        near = table.join(renamed, inside).select(*names, "_v", "_n", "_low", "_high", "_below", "_ranks", "_size")
        near = materialized(near, "selection/rows")
        table = near.select(*names, "_v", "_n")
        bins = near.groupBy(*names, F.col("_low").alias("_from"), _bin(F.col("_low"), F.col("_high")).alias("_bin")).agg(
            *parts, F.first("_below").alias("_before"), *(F.first(c).alias(c) for c in ("_ranks", "_size"))
        )
        open_bins = with_ranks(bins, [*names, "_from"])
