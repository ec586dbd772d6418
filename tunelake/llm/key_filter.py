"""A fixed-size filter that keeps rows whose key cannot be in a set from being shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; it is broadcast and takes 4 MB at most, whatever the number of keys.
SLOTS = 1 << 25


def maybe_among(df: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``columns`` may equal a row of ``keys``, compared in order.

    Every row that does is kept. Of the others, few pass while there are far fewer keys than
    ``SLOTS``; an exact join or check must follow.
    """
    slot: callable = lambda cols: F.pmod(F.xxhash64(*cols), F.lit(SLOTS)) + 1
    marks = (
        keys.select(slot(keys.columns).alias("_key"))
        .groupBy(F.bitmap_bucket_number("_key").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_key")).alias("_bits"))
    )
    place: Column = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (
        df.withColumn("_slot", slot(columns))
        .join(F.broadcast(marks), F.bitmap_bucket_number("_slot") == F.col("_bucket"))
        .filter(F.bit_get(byte, (place % 8).cast("int")) == 1)
        .select(*df.columns)
    )
