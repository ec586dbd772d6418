"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

One weight per term is shared by all severity thresholds: P(grade > k) = s(w.x - t_k), with
thresholds t_0 < t_1 < ... The expected severity of a text is the sum of these probabilities.
Terms are whole words and word beginnings, so that coined forms of a known stem count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.tables import read_table

#: Lengths of the word beginnings that are terms, marked by a trailing ``*``.
STEMS = (4, 5, 6)

#: Occurrences of telling terms from which a toxic document has grade 1, 2, 3.
GRADES = (0, 3, 8)

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter:
    """Occurrences of each term of a whole text."""
    words = Counter(_WORD.findall(text.lower())) if text else Counter()
    found = Counter(words)
    for word, n in words.items():
        for k in STEMS:
            if len(word) > k:
                found[word[:k] + "*"] += n
    return found


@dataclass
class SeverityModel:
    """Weights by term, and the ordered thresholds between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        score = 0.0
        if text:
            hits: dict[str, int] = {}
            for word, n in Counter(_WORD.findall(text.lower())).items():
                for term in (word, *(word[:k] + "*" for k in STEMS if len(word) > k)):
                    if term in self.weights:
                        hits[term] = hits.get(term, 0) + n
            score = sum(self.weights[t] * np.log1p(n) for t, n in hits.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_ordinal(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 1e-4, steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ordered thresholds to sparse rows (row, column, value) by their
    likelihood under P(grade > k) = s(w.x - t_k)."""
    levels = int(grades.max(initial=1))
    n = len(grades)
    params = np.zeros(width + levels)
    params[width] = 1.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    above = grades[:, None] > np.arange(levels)[None, :]
    for step in range(1, steps + 1):
        w, gaps = params[:width], np.exp(params[width + 1 :])
        cuts = params[width] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, w[cols] * values, n)
        p = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -50, 50)))
        p = np.concatenate((np.ones((n, 1)), p, np.zeros((n, 1))), axis=1)
        at = np.arange(n)
        upper, lower = p[at, grades], p[at, grades + 1]
        mass = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / mass, lower * (1 - lower) / mass
        by_score = -(d_upper - d_lower) / n
        by_cut = np.zeros(levels)
        np.add.at(by_cut, grades[grades > 0] - 1, d_upper[grades > 0] / n)
        np.add.at(by_cut, grades[grades < levels], -d_lower[grades < levels] / n)
        grad = np.concatenate((
            np.bincount(cols, by_score[rows] * values, width) + penalty * w,
            [by_cut.sum()],
            np.cumsum(by_cut[::-1])[::-1][1:] * gaps,
        ))
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:width], params[width] + np.concatenate(([0.0], np.cumsum(np.exp(params[width + 1 :]))))


def _term_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [terms(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc": np.repeat(batch["doc"].to_numpy(), [len(f) for f in found]),
            "toxic": np.repeat(batch["toxic"].to_numpy(), [len(f) for f in found]),
            "term": [t for f in found for t in f],
            "n": [n for f in found for n in f.values()],
        })


def fit_severity_model(
    docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", sample_rows: int = 10_000, max_terms: int = 5_000
) -> SeverityModel:
    """Learn severity from ``labels`` (key, toxic 0/1) of ``docs`` (key, text).

    At most about ``sample_rows`` toxic and as many other labelled documents are read, drawn by a
    hash of the key. The ``max_terms`` terms that tell the two classes apart best become
    features. A toxic document's grade follows from how often its telling terms occur
    (``GRADES``). Null labels teach nothing; without toxic examples every severity is 0.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(key_col).alias("doc"), "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return SeverityModel({}, np.full(len(GRADES), np.inf))
    draw = F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, sample_rows / sizes[1]).otherwise(sample_rows / sizes[0])
    sample = F.broadcast(known.filter(draw < share))  # at most about 2 * sample_rows keys
    read = docs.select(F.col(key_col).alias("doc"), "text").join(sample, "doc").select("doc", "toxic", "text")
    found = read.mapInPandas(_term_rows, "doc long, toxic int, term string, n int")
    by_term = found.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    ).filter("toxic + other >= 10")
    seen = {k: min(v, sample_rows) for k, v in sizes.items()}
    odds = F.log((F.col("toxic") + 0.5) / (seen[1] + 1.0)) - F.log((F.col("other") + 0.5) / (seen[0] + 1.0))
    evidence = F.abs(odds) * F.sqrt(F.col("toxic") + F.col("other"))
    best = by_term.select("term", odds.alias("odds"), "toxic").orderBy(evidence.desc(), "term").limit(max_terms).toPandas()
    chosen = {t: i for i, t in enumerate(best["term"])}
    telling = {t for t, o in zip(best["term"], best["odds"]) if o > 2}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, toxic, text in zip(batch["doc"], batch["toxic"], batch["text"]):
                hits = [(t, n) for t, n in terms(text).items() if t in chosen]
                strong = max([sum(n for t, n in hits if t in telling and t[-1] != "*"),
                              *(n for t, n in hits if t in telling)])
                grade = sum(strong >= g for g in GRADES) if toxic else 0
                out.append((doc, grade, [chosen[t] for t, _ in hits], [float(np.log1p(n)) for _, n in hits]))
            yield pd.DataFrame(out, columns=["doc", "grade", "cols", "vals"])

    data = read.mapInPandas(features, "doc long, grade int, cols array<int>, vals array<double>").toPandas().sort_values("doc")
    lengths = data["cols"].map(len).to_numpy()
    weights, thresholds = fit_ordinal(
        np.repeat(np.arange(len(data)), lengths),
        np.concatenate([*data["cols"], []]).astype(int),
        np.concatenate([*data["vals"], []]).astype(float),
        data["grade"].to_numpy().astype(int),
        len(chosen),
    )
    return SeverityModel({t: float(weights[i]) for t, i in chosen.items()}, thresholds)


def severity(model: SeverityModel, text: Column) -> Column:
    """Struct (severity, grade, toxic) of each text: expected and most likely grade from 0 (clean)
    to 3, and whether any toxicity is more likely than none. Null and empty texts are clean."""
    @F.pandas_udf("severity double, grade int, toxic boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.probabilities(t) for t in texts]).reshape(len(texts), -1)
        exact = np.concatenate((np.ones((len(above), 1)), above), 1) - np.concatenate((above, np.zeros((len(above), 1))), 1)
        toxic = above[:, 0] >= 0.5
        likely = np.where(toxic, exact[:, 1:].argmax(1) + 1, 0)
        return pd.DataFrame({"severity": above.sum(1), "grade": likely.astype("int32"), "toxic": toxic})

    return grade(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity, grade and toxic flag of every document, learned from the labels."""
    docs = read_table(spark, root, "documents")
    model = fit_severity_model(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", severity(model, F.col("text")).alias("s")).select("doc_id", "s.severity", "s.grade", "s.toxic")
