"""Placement of records on shards through a permutation-filled lookup table.

Each shard walks its own permutation of the slots of a prime-sized table. The shards take turns,
each claiming the next slot of its permutation that is still free, until the table is full. Every
shard so owns nearly the same number of slots, and when a shard joins or leaves, few slots change
hands. A record is placed in constant time: hash its key to a slot and look the slot up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.tables import read_table

#: Slots of the lookup table: a prime far above the number of shards keeps the shares even.
TABLE_SIZE = 65_537

#: Shards of the training corpus.
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def slot_owners(shards: tuple[str, ...], table_size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot. ``table_size`` must be a prime of at least ``len(shards)``.

    The table depends on the shard names alone, so its size never grows with the data.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct and not empty")
    if table_size < len(shards) or any(table_size % d == 0 for d in range(2, int(table_size**0.5) + 1)):
        raise ValueError("table_size must be a prime of at least the number of shards")
    slots, steps = [], []
    for shard in shards:
        digest = hashlib.md5(shard.encode()).digest()
        slots.append(int.from_bytes(digest[:8], "big") % table_size)
        steps.append(int.from_bytes(digest[8:], "big") % (table_size - 1) + 1)
    owners: list[str | None] = [None] * table_size
    for turn in range(table_size):
        i = turn % len(shards)
        while owners[slots[i]] is not None:
            slots[i] = (slots[i] + steps[i]) % table_size
        owners[slots[i]] = shards[i]
    return owners


def place_on_shards(
    df: DataFrame,
    key: str,
    shards: tuple[str, ...] = SHARDS,
    table_size: int = TABLE_SIZE,
    slot_col: str = "slot",
    shard_col: str = "shard",
) -> DataFrame:
    """Add each row's slot and shard; rows are neither shuffled nor dropped.

    Equal keys, null among them, always meet on one shard. Columns of ``df`` that bear the names
    of the two new columns are replaced. An empty ``df`` gives an empty result.
    """
    owners = F.split(F.lit(",".join(str(shards.index(s)) for s in slot_owners(shards, table_size))), ",")
    table = df.sparkSession.range(1).select(F.posexplode(owners).alias("_slot", "_owner")).select(
        "_slot", F.get(F.array(*map(F.lit, shards)), F.col("_owner").cast("int")).alias("_shard")
    )
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (slot_col, shard_col)]
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(table_size)).cast("int")
    keyed = df.withColumn("_key_slot", slot)
    return keyed.join(F.broadcast(table), keyed["_key_slot"] == table["_slot"]).select(
        *kept, F.col("_slot").alias(slot_col), F.col("_shard").alias(shard_col)
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document: doc_id, slot, shard."""
    return place_on_shards(read_table(spark, root, "documents").select("doc_id"), "doc_id")
