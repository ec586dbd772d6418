"""Joins by key that keep, drop or append rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import materialized

#: Keys that are sent to every executor, at most: about 200 MB of text ids.
FEW_KEYS = 2_000_000


def sized_keys(keys: DataFrame) -> DataFrame:
    """The same rows, written once and counted, to be joined with a table of any size.

    Up to ``FEW_KEYS`` rows are broadcast, so the large table isn't shuffled; more join by shuffle.
    """
    keys = materialized(keys, "keys")
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def filter_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join; ``keys`` may repeat)."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols), cols, "left_semi")


def remove_rows(df: DataFrame, taken: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``taken``: the complement of a subset (an anti join)."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(taken.select(*cols), cols, "left_anti")


def append_rows(df: DataFrame, extra: DataFrame) -> DataFrame:
    """``UNION ALL`` after aligning columns by name."""
    return df.unionByName(extra)
