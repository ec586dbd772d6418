"""Array expressions over recommendation and ground-truth lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_k_items(col: str | Column, k: int, item: str = "song_id", score: str = "rating") -> Column:
    """From an array of ``struct(item, score)``, the ids of the k best entries: descending score,
    ties by ascending id; shorter arrays give all their ids."""
    arr = F.col(col) if isinstance(col, str) else col

    def compare(a: Column, b: Column) -> Column:
        return (
            F.when(a[score] > b[score], F.lit(-1))
            .when(a[score] < b[score], F.lit(1))
            .when(a[item] < b[item], F.lit(-1))
            .when(a[item] > b[item], F.lit(1))
            .otherwise(F.lit(0))
        )

    return F.slice(F.transform(F.array_sort(arr, compare), lambda x: x[item]), 1, k)
