"""Approximate nearest neighbours by an inverted multi-index.

The two halves of the vectors are quantised separately, each to its own centroids. A cell is a pair
of centroids, so few centroids make many fine cells. A query walks the pairs by ascending summed
distance with a heap, gathers the entries of the cells it meets until it has its share, and ranks
them by the true inner product. All vectors are indexed; only the centroids come from a sample.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.vectors import best_first, search_in_blocks, usable_vectors
from tunelake.sources.tables import read_table

#: Centroids of each half.
CENTROIDS = 24

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 10_000

#: Share of the vectors that a query ranks. It sets the recall.
VISITED = 0.6


def fit_centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's algorithm from evenly spread first points; the same on every run."""
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (centroids**2).sum(1) - 2 * points @ centroids.T
        owner = nearest.argmin(1)
        sizes = np.bincount(owner, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


class MultiIndex:
    """Inverted lists of one block of vectors by pair of centroids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, halves: tuple[np.ndarray, np.ndarray]):
        self.halves, self.cut = halves, halves[0].shape[1]
        parts = rows[:, : self.cut], rows[:, self.cut :]
        first, second = (((c**2).sum(1) - 2 * p @ c.T).argmin(1) for p, c in zip(parts, halves))
        cells = first * len(halves[1]) + second
        order = np.lexsort((ids, cells))
        self.ids, self.rows = ids[order], rows[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(halves[0]) * len(halves[1]) + 1))

    def top(self, query_id: int, query: np.ndarray, k: int, visited: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best entries among the share ``visited`` met first."""
        # the inner product with a centroid, turned round, is the distance to it in this measure
        far = [-(c @ q) for c, q in zip(self.halves, (query[: self.cut], query[self.cut :]))]
        orders = [np.argsort(f, kind="stable") for f in far]
        ranked = [f[o] for f, o in zip(far, orders)]
        wanted = max(visited * len(self.ids), 4 * k)
        heap, gathered, spans = [(ranked[0][0] + ranked[1][0], 0, 0)], 0, []
        while heap and gathered < wanted:
            _, i, j = heapq.heappop(heap)
            cell = orders[0][i] * len(orders[1]) + orders[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                spans.append((start, end))
                gathered += end - start
            if j + 1 < len(ranked[1]):
                heapq.heappush(heap, (ranked[0][i] + ranked[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(ranked[0]):
                heapq.heappush(heap, (ranked[0][i + 1] + ranked[1][0], i + 1, 0))
        ids = np.concatenate([self.ids[a:b] for a, b in spans])
        scores = np.concatenate([self.rows[a:b] @ query for a, b in spans])
        scores[ids == query_id] = -np.inf
        near = best_first(scores, ids, k + 8)
        near = near[scores[near] > -np.inf]
        places = np.concatenate([np.arange(a, b) for a, b in spans])[near]
        exact = (self.rows[places] * query).sum(1)
        at = best_first(exact, ids[near], k)
        return ids[near][at], exact[at]


def near_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = CENTROIDS, visited: float = VISITED
) -> DataFrame:
    """About the ``k`` largest inner products of every query: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` are (id, vec); zero vectors take no part. Scores are exact, equal
    ones go by ascending vec_id. A query gets ``k`` hits if there are as many other vectors.
    Vectors of another length than most are compared too, but among their own length only.
    """
    nonzero = lambda df: df.filter(F.exists("vec", lambda x: x != 0))
    vectors, queries = nonzero(vectors), nonzero(queries)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vec").toPandas()["vec"]
    books: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for dims in sorted(set(map(len, sample))):
        points = np.stack([v for v in sample if len(v) == dims])
        books[dims] = tuple(fit_centroids(p, centroids) for p in (points[:, : dims // 2], points[:, dims // 2 :]))

    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, asked: np.ndarray) -> list:
        dims = rows.shape[1]
        halves = books.get(dims) or (np.zeros((1, dims // 2)), np.zeros((1, dims - dims // 2)))
        index = MultiIndex(ids, rows, halves)
        return [index.top(i, q, k, visited) for i, q in zip(query_ids, asked)]

    return search_in_blocks(vectors, queries, search, k, "double")


def embedding_near_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty largest inner products for every twentieth embedding, against all others."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return near_neighbours(vectors, vectors.filter("id % 20 = 0"))
