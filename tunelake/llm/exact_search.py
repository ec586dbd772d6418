"""Exact top-k search by inner product over an impact-ordered index, score at a time.

The index of a block of integer vectors keeps one posting segment per dimension and value (or short
range of values): the rows that hold such a value there. For a query, a segment's impact is the most it
can add to a score. Segments are read by descending impact. At any point, what a row has met and the
most that it can still meet bound its score from above; rows whose bound is below the k-th best exact
score found are proven out. Reading stops when the bounds leave no more than k rows, or at the end of
the index. The rows left are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.vectors import best_first, search_in_blocks, usable_vectors
from tunelake.sources.tables import read_table

#: Posting segments of a dimension, at most; a segment holds one value if there are no more values.
LEVELS = 256

#: Share of a block's postings read before each look at the bounds.
STEP = 0.1


class ImpactIndex:
    """Posting segments of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        low, high = rows.min(0), rows.max(0)
        width = np.ceil((high - low + 1) / LEVELS)
        codes = np.minimum((rows - low) // width, LEVELS - 1).astype(np.int16)
        self.postings = np.argsort(codes, axis=0, kind="stable").T.astype(np.int32).ravel()
        sizes = np.concatenate([np.bincount(column, minlength=LEVELS) for column in codes.T])
        self.ends = np.cumsum(sizes)
        self.filled = np.flatnonzero(sizes)
        self.sizes = sizes
        self.floor = np.minimum(low[:, None] + width[:, None] * np.arange(LEVELS), high[:, None])
        self.ceiling = np.minimum(self.floor + width[:, None] - 1, high[:, None])

    def possible(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Places of the rows other than ``query_id`` that the bounds don't prove out of the ``k`` best."""
        q = query[:, None]
        impact = np.maximum(q * self.floor, q * self.ceiling)
        least = impact.min(1)
        gain = (impact - least[:, None]).ravel()[self.filled]
        order = np.argsort(-gain, kind="stable")
        gain, segments = gain[order], self.filled[order]
        sizes, ends = self.sizes[segments], self.ends[segments]
        read_until = np.cumsum(sizes)
        count, dims = self.rows.shape
        bound, met = np.full(count, least.sum()), np.zeros(count, np.int64)
        others = self.ids != query_id
        left = np.flatnonzero(others)
        done, best = 0, -np.inf
        while done < len(segments) and len(left) > k:
            target = (read_until[done - 1] if done else 0) + STEP * len(self.postings)
            upto = min(len(segments), int(np.searchsorted(read_until, target)) + 1)
            rows = np.concatenate([self.postings[e - n : e] for e, n in zip(ends[done:upto].tolist(), sizes[done:upto].tolist())])
            bound += np.bincount(rows, np.repeat(gain[done:upto], sizes[done:upto]), count)
            met += np.bincount(rows, minlength=count)
            done = upto
            unread = np.zeros(dims)  # the most that a row not yet met in a dimension can gain there
            np.maximum.at(unread, segments[done:] // LEVELS, gain[done:])
            most = np.concatenate(([0], np.cumsum(np.sort(unread)[::-1])))  # by number of dimensions not met
            upper = bound + most[dims - met]
            likely = left[np.argpartition(-upper[left], min(4 * k, len(left) - 1))[: 4 * k]]
            best = max(best, np.partition(self.rows[likely] @ query, len(likely) - k)[len(likely) - k])
            left = left[upper[left] >= best - 1e-6 * (1 + abs(best))]
        return left

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows other than ``query_id``."""
        left = self.possible(query_id, query, k)
        scores = self.rows[left] @ query
        at = best_first(scores, self.ids[left], k)
        return self.ids[left][at], scores[at]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The exact ``k`` best inner products of every query: query_id, rank, vec_id, score (long).

    ``vectors`` and ``queries`` are (id, vec); each part x becomes floor(scale * x). Scores are
    exact while they stay below 2^53. Equal scores go by ascending vec_id; repeated vectors count
    one by one. Without queries or vectors the result is empty.
    """
    whole = F.transform("vec", lambda x: F.floor(x * F.lit(scale)).cast("double"))

    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, asked: np.ndarray) -> list:
        index = ImpactIndex(ids, rows)
        found = [index.top(i, q, k) for i, q in zip(query_ids, asked)]
        return [(i, s.astype(np.int64)) for i, s in found]

    return search_in_blocks(
        vectors.select("id", whole.alias("vec")), queries.select("id", whole.alias("vec")), search, k, "long"
    )


def embedding_exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return exact_top_k(vectors, vectors.filter("id % 50 = 0"))
