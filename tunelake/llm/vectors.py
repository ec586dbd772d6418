"""Shared parts of the vector searches: usable vectors, and search in blocks.

Vectors and queries are dealt into blocks of bounded size, and every pair of a vector block and a
query block is one task. Each task gives its best hits per query; the best of those win.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of one task, on average.
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 2_048

#: Takes ids, vectors and queries as arrays; yields per query the ids and scores of its hits.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vec) of the rows whose vector is neither null nor empty and has finite parts only."""
    vec = F.col(f"`{vector_col}`").cast("array<double>")
    return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), vec.alias("vec")).filter(
        F.col("id").isNotNull() & is_usable("vec")
    )


def is_usable(vector_col: str) -> Column:
    """Whether a vector is neither null nor empty and has finite parts only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (F.size(vector_col) > 0) & F.forall(vector_col, finite)


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, equal scores by ascending id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= kth)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search_in_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str) -> DataFrame:
    """The ``k`` best hits of every query: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` are (id, vec). A query never finds its own id. Vectors of another
    length than the query's are no candidates.
    """
    n_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    n_parts = max(1, -(-queries.count() // BLOCK_QUERIES))
    deal: Callable[[int], Column] = lambda n: F.pmod(F.xxhash64("id", "vec"), F.lit(n)).cast("int")
    each: Callable[[int], Column] = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = [F.size("vec").alias("dims"), "block", "part"]
    left = vectors.withColumn("block", deal(n_blocks)).withColumn("part", each(n_parts)).select("id", "vec", *keys)
    right = queries.withColumn("part", deal(n_parts)).withColumn("block", each(n_blocks)).select("id", "vec", *keys)

    def hits(some_vectors: pd.DataFrame, some_queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(some_vectors) and len(some_queries):
            order = np.argsort(some_vectors["id"].to_numpy(), kind="stable")
            asked = some_queries["id"].to_numpy()
            found = search(
                some_vectors["id"].to_numpy()[order],
                np.stack(some_vectors["vec"].to_numpy())[order],
                asked,
                np.stack(some_queries["vec"].to_numpy()),
            )
            out = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": s}) for q, (ids, s) in zip(asked, found)]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("dims", "block", "part").cogroup(right.groupBy("dims", "block", "part")).applyInPandas(
        hits, f"query_id long, vec_id long, score {score_type}"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
