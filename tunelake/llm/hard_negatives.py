"""Mining of hard negatives with packed R-trees.

The vectors of a block are packed into a tree by sorting and tiling (STR): sort by a coordinate, cut
into slices, and go on within each slice by the next one. Every node keeps the box around its vectors.
The box bounds each coordinate, and so the inner product with an anchor from below and above. A search
takes the most promising box first. It prunes boxes outside the wanted scores or strictly below the
k-th best score found, so what it finds is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.vectors import BLOCK_QUERIES, BLOCK_VECTORS, best_first, is_usable
from tunelake.session import materialized

#: Vectors of a leaf, and children of an inner node.
LEAF, CHILDREN = 256, 16


def packed_order(rows: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Positions of the rows, tile by tile; tiles hold ``leaf`` rows but for the last of a slice."""
    by_spread = np.argsort(-rows.var(0), kind="stable")

    def tiles(at: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(at) // leaf)
        if pages <= 1 or depth == len(by_spread):
            return [at]
        at = at[np.argsort(rows[at, by_spread[depth]], kind="stable")]
        slices = max(2, round(pages ** (1 / (len(by_spread) - depth))))
        size = -(-pages // slices) * leaf
        return [tile for start in range(0, len(at), size) for tile in tiles(at[start : start + size], depth + 1)]

    return np.concatenate(tiles(np.arange(len(rows)), 0))


class PackedTree:
    """R-tree over the labelled vectors of one block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = packed_order(rows)
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        cuts = np.arange(0, len(rows), LEAF)
        self.levels = [(np.minimum.reduceat(self.rows, cuts), np.maximum.reduceat(self.rows, cuts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            cuts = np.arange(0, len(low), CHILDREN)
            self.levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def search(
        self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the ``k`` best ``allowed`` rows in it."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        found = [(np.empty(0, np.int64), np.empty(0))] * len(low)
        least = low.astype(float)  # what a row must score to enter a window's list
        queue = []

        def enqueue(level: int, start: int, end: int) -> None:
            lows, highs = (side[start:end] for side in self.levels[level])
            above, below = highs @ up + lows @ down, lows @ up + highs @ down
            useful = ((above[:, None] >= least) & (below[:, None] <= high)).any(1)
            for node in np.flatnonzero(useful).tolist():
                heapq.heappush(queue, (-above[node], level, start + node))

        enqueue(len(self.levels) - 1, 0, 1)
        while queue:
            above, level, node = heapq.heappop(queue)
            if -above < least.min():
                break  # no box left reaches a score that is still wanted
            if level:
                enqueue(level - 1, node * CHILDREN, (node + 1) * CHILDREN)
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            scores = self.rows[rows] @ query
            wanted = (scores[:, None] >= least) & (scores[:, None] <= high) & allowed[rows, None]
            for window in np.flatnonzero(wanted.any(0)):
                at = wanted[:, window]
                ids = np.concatenate((found[window][0], self.ids[rows][at]))
                all_scores = np.concatenate((found[window][1], scores[at]))
                best = best_first(all_scores, ids, k)
                found[window] = ids[best], all_scores[best]
                if len(best) == k:
                    least[window] = all_scores[best[-1]]
        return found


def labelled_vectors(df: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float = 256.0) -> DataFrame:
    """(id, label, vec) with each part x as floor(scale * x), of the rows that can take part in mining.

    Left out are rows without an id or label, and vectors that are null, empty or not finite.
    """
    columns = {"id": id_col, "label": label_col, "vec": vector_col}
    rows = df.select(*(F.col(f"`{column}`").alias(name) for name, column in columns.items()))
    whole = F.transform(F.col("vec").cast("array<double>"), lambda x: F.floor(x * F.lit(scale)).cast("double"))
    return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable("vec")).withColumn("vec", whole)


def _search_blocks(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors in each of an anchor's windows, by block: id, window, vec_id, score.

    ``anchors`` are (id, label, vec, windows), windows being (low, high) pairs. They meet the blocks of
    their own label or, with other labels wanted, all blocks. Blocks and groups of anchors are of
    bounded size, and each pair of them is one group of work.
    """
    keyed = lambda df: df.withColumn("kind", F.col("label") if same_label else F.lit(0)).withColumn("dims", F.size("vec"))
    vectors, anchors = keyed(vectors), keyed(anchors)
    number = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("int")
    sizes = (
        vectors.groupBy("kind", "dims").agg(number(BLOCK_VECTORS).alias("blocks"))
        .join(anchors.groupBy("kind", "dims").agg(number(BLOCK_QUERIES).alias("parts")), ["kind", "dims"])
    )
    deal = lambda count: F.pmod(F.xxhash64("id", "vec"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = vectors.join(sizes, ["kind", "dims"]).withColumn("block", deal("blocks")).withColumn("part", every("parts"))
    right = anchors.join(sizes, ["kind", "dims"]).withColumn("part", deal("parts")).withColumn("block", every("blocks"))
    keys = ["kind", "dims", "block", "part"]

    def hits(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        anchor_ids, windows, lists = [], [], [(np.empty(0, np.int64), np.empty(0))]
        if len(some) and len(asked):
            tree = PackedTree(some["id"].to_numpy(), some["label"].to_numpy(), np.stack(some["vec"].to_numpy()))
            for anchor in asked.itertuples():
                allowed = (tree.ids != anchor.id) & ((tree.labels == anchor.label) == same_label)
                low, high = (np.array([w[side] for w in anchor.windows], float) for side in ("low", "high"))
                for window, found in enumerate(tree.search(anchor.vec, allowed, low, high, k)):
                    anchor_ids += [anchor.id] * len(found[0])
                    windows += [window] * len(found[0])
                    lists.append(found)
        ids, scores = (np.concatenate(part) for part in zip(*lists))
        return pd.DataFrame({"id": anchor_ids, "window": windows, "vec_id": ids, "score": scores})

    found = (
        left.select("id", "label", "vec", *keys).groupBy(*keys)
        .cogroup(right.select("id", "label", "vec", "windows", *keys).groupBy(*keys))
        .applyInPandas(hits, "id long, window int, vec_id long, score long")
    )
    order = Window.partitionBy("id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as one of its positives.

    ``vectors`` and ``anchors`` are (id, label, vec) with whole numbers as parts; the score of a row is
    its inner product with the anchor, exact below 2^53. An anchor's positives are the ``positives``
    best rows of its label. A positive's negatives are the ``negatives`` best rows of other labels
    that score from ``low`` to ``high`` percent of it, so a positive with a score below 0 has none.
    Equal scores go by ascending id. Rows without an id or label take no part, and vectors of another
    length than the anchor's are never its candidates. Of anchors that repeat an id, one is asked.

    Gives anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    vectors = vectors.filter("id is not null and label is not null").select("id", "label", "vec")
    anchors = anchors.filter("id is not null and label is not null").select("id", "label", "vec")
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vec")).alias("first"))
    anchors = anchors.select(F.col("id").alias("id"), "first.*")  # an id column of its own
    bounds = lambda least, most: F.struct(least.cast("double").alias("low"), most.cast("double").alias("high"))
    anything = F.array(bounds(F.lit("-Infinity"), F.lit("Infinity")))
    best = _search_blocks(vectors, anchors.withColumn("windows", anything), True, positives)
    share = lambda percent: F.col("score") * percent / 100
    window = bounds(F.ceil(share(low)), F.floor(share(high)))
    lists = best.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score", window.alias("window")))).alias("positives")
    )
    asked = materialized(anchors.join(lists, "id"), "negatives/anchors")
    found = _search_blocks(vectors, asked.withColumn("windows", F.col("positives.window")), False, negatives)
    return found.join(asked.select("id", "positives"), "id").select(
        F.col("id").alias("anchor_id"),
        F.get("positives", "window")["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.get("positives", "window")["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
