"""Global and per-group positions without funnelling a group through one task.

``row_number()`` over a window with no partition, or partitioned by a column with a few huge
values (a class label, a hot listener), sorts that whole group in a single task. Here rows are
range-partitioned on the full sort order instead, so the sort is spread evenly over tasks even
when one group holds most rows. Each range partition is numbered locally, and the sizes of the
partitions, a table with one row per partition, give the offsets that turn local numbers into
global positions. The numbered rows are written once, so positions stay fixed if a task or an
executor is lost and part of the plan is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import materialized

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "pos",
    partitions: int | None = None,
    keep_part: bool = False,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key); then positions are exactly
    ``0..n-1`` and do not depend on partitioning. Range bounds come from a sample of the sort
    keys, so a key value shared by many rows is still split across partitions by the key.
    ``keep_part`` keeps ``_part``, the range partition of each row.
    """
    # Without an explicit count, adaptive execution may merge small adjacent range partitions;
    # merged partitions are still contiguous ranges, so the numbering stays correct.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Range bounds come from a sample of the shuffled input, whose order is not fixed, so a
    # recomputation could draw other bounds. The numbered rows are therefore written once to
    # the shared checkpoint folder; sizes and positions are both read from that copy.
    tagged = materialized(tagged, "positions")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: a bounded table, so a single ordered window is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_local", "_offset")
    )
    return out if keep_part else out.drop("_part")


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based number of each row within its group under ``order``.

    Rows are placed by the global order ``(groups..., order...)``; a group's first position
    and size are joined back per (group, range partition), so even a group holding most rows
    is spread over many tasks. A null group value forms a group of its own. ``size_col``
    optionally keeps the group size.
    """
    if not groups:
        ranked = rank_within_groups(df.withColumn("_all", F.lit(0)), ["_all"], order, rank_col, size_col, partitions)
        return ranked.drop("_all")
    keyed = ordered_positions(df, [F.col(g) for g in groups] + list(order), "_pos", partitions, keep_part=True)
    # A group's rows are contiguous in the order, so its start is the smallest position over the
    # range partitions it spans. Starts and sizes are found per (group, range partition) and
    # joined back on both keys: a group holding most rows spans many range partitions, so the
    # join spreads it over many tasks. The table has at most groups + partitions rows.
    per_part = keyed.groupBy(*groups, "_part").agg(
        F.min("_pos").alias("_pmin"), F.count(F.lit(1)).alias("_pn")
    )
    whole = Window.partitionBy(*groups)
    starts = per_part.select(
        *groups, "_part", F.min("_pmin").over(whole).alias("_start"), F.sum("_pn").over(whole).alias("_size")
    )
    renamed = starts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_part").alias("_p"), "_start", "_size")
    cond = [keyed[g].eqNullSafe(renamed[f"_g{i}"]) for i, g in enumerate(groups)] + [keyed["_part"] == renamed["_p"]]
    out = keyed.join(renamed, cond).drop(*[f"_g{i}" for i in range(len(groups))], "_p")
    out = out.withColumn(rank_col, F.col("_pos") - F.col("_start") + 1).drop("_pos", "_start", "_part")
    if size_col:
        return out.withColumnRenamed("_size", size_col)
    return out.drop("_size")


def with_running_total(df: DataFrame, groups: Sequence[str], order: Sequence[Column], amount: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the rows of the group that come earlier in ``order``.

    ``order`` must tell a group's rows apart. Rows are range-partitioned by group and order and summed
    within each part; the sums of whole parts, a table of at most groups + partitions rows, are added.
    """
    ranged = df.repartitionByRange(*(F.col(g) for g in groups), *order).withColumn("_part", F.spark_partition_id())
    # written once, since a recomputation could draw other range bounds
    placed = materialized(ranged, "running_totals")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*groups, "_part").agg(F.sum(amount).alias("_sum"))
    offsets = sums.select(
        *(F.col(g).alias(f"_of_{g}") for g in groups),
        F.col("_part").alias("_of_part"),
        F.sum("_sum").over(earlier(Window.partitionBy(*groups).orderBy("_part"))).alias("_offset"),
    )
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups] + [F.col("_part") == F.col("_of_part")]
    local = F.sum(amount).over(earlier(Window.partitionBy(*groups, "_part").orderBy(*order)))
    summed = placed.withColumn("_local", local).join(offsets, same)
    return summed.select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.coalesce("_local", F.lit(0))).alias(total))
