"""Exact best songs per listener from factors, without scoring every pair.

A score is the inner product of two factors, so it is at most the product of their lengths. Songs are
scored in blocks by falling length. A listener is done as soon as the longest song left can't reach its
k-th best score. Only a slab of songs of bounded size is sent to the tasks at a time; listeners that a
slab settles don't meet the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.ranking import ordered_positions
from tunelake.session import materialized

#: Songs sent to the tasks at once, songs scored between two looks at the bound, and listeners together.
SLAB, BLOCK, LISTENERS = 500_000, 512, 2_048


class SongSlab:
    """Codes, ids and factors of songs by falling length of the factor."""

    def __init__(self, songs: pd.DataFrame):
        factors = np.stack(songs["features"].to_numpy()).astype(float)
        lengths = np.sqrt((factors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.factors, self.lengths = factors[order], lengths[order]
        self.codes, self.ids = songs["song_code"].to_numpy()[order], songs["song_id"].to_numpy()[order]
        self.by_code = np.argsort(self.codes)

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Where the songs with these codes stand; codes of other slabs are left out."""
        at = np.searchsorted(self.codes, codes, sorter=self.by_code)
        at = self.by_code[np.minimum(at, len(self.codes) - 1)]
        return at[self.codes[at] == codes]

    def search(
        self, listeners: np.ndarray, played: list[np.ndarray], best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Songs that reach a listener's best scores: listeners, places, scores, and how many were scored.

        ``best`` holds each listener's k best scores so far, the lowest first, and is brought up to date.
        All songs that share the k-th score are given.
        """
        lengths = np.sqrt((listeners**2).sum(1)) * (1 + 1e-6)  # room for rounding
        places = [self.places(codes) for codes in played]
        owner, taken = np.repeat(np.arange(len(played)), [len(p) for p in places]), np.concatenate([np.empty(0, int), *places])
        order = np.argsort(taken, kind="stable")
        owner, taken = owner[order], taken[order]
        still, found, scored, k = np.arange(len(listeners)), [], 0, best.shape[1]
        for start in range(0, len(self.codes), BLOCK):
            still = still[lengths[still] * self.lengths[start] >= best[still, 0]]
            if not len(still):
                break
            block = self.factors[start : start + BLOCK]
            scores = np.full((len(listeners), len(block)), -np.inf, np.float32)
            scores[still] = listeners[still] @ block.T
            known = slice(*np.searchsorted(taken, [start, start + BLOCK]))
            scores[owner[known], taken[known] - start] = -np.inf
            scores, scored = scores[still], scored + len(still) * len(block)
            best[still] = np.partition(np.hstack([best[still], scores]), -k, axis=1)[:, -k:]
            best[still] = np.sort(best[still], axis=1)
            row, column = np.nonzero((scores >= best[still, :1]) & (scores > -np.inf))
            found.append((still[row], start + column, scores[row, column]))
        row, place, score = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, int),) * 3
        kept = score >= best[row, 0]
        return row[kept], place[kept], score[kept], scored


def best_songs(listeners: DataFrame, songs: DataFrame, k: int) -> DataFrame:
    """Each listener's ``k`` best songs and all that share the k-th score: user_code, song_id, score.

    ``listeners`` are (user_code, features, played), where ``played`` is an array of song codes to leave
    out; ``songs`` are (song_code, song_id, features).
    """
    n = songs.count()
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    if n > SLAB:
        songs = materialized(ordered_positions(songs, [-length, F.col("song_code")], "_place"), "songs_by_length")
    waiting = listeners.withColumn("best", F.array_repeat(F.lit(float("-inf")).cast("float"), k))
    parts = []
    for start in range(0, max(n, 1), SLAB):
        rows = songs.where(F.col("_place").between(start, start + SLAB - 1)) if n > SLAB else songs
        rows = rows.select("song_code", "song_id", "features").toPandas()  # at most SLAB rows
        if not len(rows):
            break
        slab = SongSlab(rows)

        def search(batches: Iterator[pd.DataFrame], slab: SongSlab = slab) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), LISTENERS):
                    some = batch.iloc[at : at + LISTENERS]
                    best = np.stack(some["best"].to_numpy())
                    factors = np.stack(some["features"].to_numpy()).astype(float)
                    row, place, score, _ = slab.search(factors, some["played"].tolist(), best)
                    order = np.argsort(row, kind="stable")
                    cuts = np.searchsorted(row[order], np.arange(1, len(some)))
                    ids, scores = np.split(slab.ids[place[order]], cuts), np.split(score[order], cuts)
                    yield pd.DataFrame({"user_code": some["user_code"].to_numpy(), "ids": ids, "scores": scores, "best": list(best)})

        columns = "user_code int, ids array<string>, scores array<float>, best array<float>"
        found = waiting.mapInPandas(search, columns)
        if start + SLAB < n:
            found = materialized(found, "best_songs")
            longest_left = float(slab.lengths[-1]) * (1 + 1e-6)
            own = F.sqrt(length)
            waiting = waiting.drop("best").join(found.select("user_code", "best"), "user_code")
            waiting = waiting.where(own * longest_left >= F.get("best", F.lit(0)))
        parts.append(found.select("user_code", F.inline(F.arrays_zip(F.col("ids").alias("song_id"), F.col("scores").alias("score")))))
    if not parts:
        return listeners.sparkSession.createDataFrame([], "user_code int, song_id string, score float")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
