"""Whitening of vectors: uncorrelated components of unit variance.

The covariance is summed over all partitions after centring, in a second pass. Its eigenvectors come
from a small symmetric matrix, as wide as the vectors: Householder reflections make it tridiagonal,
bisection with Sturm counts finds the leading eigenvalues, and inverse iteration their vectors, made
orthogonal where eigenvalues lie close together. Every row is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.session import materialized
from tunelake.sources.tables import read_table

#: Parts of a vector beyond this size would not leave room for exact sums.
LARGEST = 2.0**31


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix made tridiagonal."""
    a, n, mirrors = matrix.copy(), len(matrix), []
    for i in range(n - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        mirrors.append(v)
        rest = a[i + 1 :, i + 1 :]
        p = 2 * rest @ v
        w = p - (v @ p) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[i + 1 :, i] -= 2 * v * (v @ a[i + 1 :, i])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    scale = max(np.abs(diagonal).max() + reach.max(), np.finfo(float).tiny)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    smallest = np.finfo(float).eps ** 2 * scale
    wanted = np.arange(1, k + 1)
    for _ in range(110):
        middle = (low + high) / 2
        pivot, above = diagonal[0] - middle, np.zeros(k, int)
        for i in range(len(diagonal)):
            if i:
                pivot = diagonal[i] - middle - off[i - 1] ** 2 / pivot
            pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
            above += pivot > 0
        low, high = np.where(above >= wanted, middle, low), np.where(above >= wanted, high, middle)
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, smallest: float) -> np.ndarray:
    """Solve (T - shift) x = b for a tridiagonal T by elimination with row exchanges."""
    n, x = len(diagonal), b.tolist()
    main, upper, second = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    for i, below in enumerate(off.tolist()):
        following = main[i + 1], upper[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i + 1], upper[i + 1] = upper[i] - factor * following[0], -factor * following[1]
            main[i], upper[i], second[i] = below, *following
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (main[i] if abs(main[i]) > smallest else smallest)
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        known = (upper[i] * x[i + 1] if i + 1 < n else 0) + (second[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > smallest else smallest)
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, as columns."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    vectors, random = np.zeros((len(matrix), k)), np.random.default_rng(0)
    for j, value in enumerate(values):
        close = vectors[:, :j][:, values[:j] - value <= 1e-3 * size]
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = _solve_shifted(diagonal, off, value, x / np.linalg.norm(x), np.finfo(float).eps * size)
            for _ in range(2):
                x = x / np.abs(x).max()
                x = x - close @ (close.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for i, v in reversed(list(enumerate(mirrors))):
        vectors[i + 1 :] -= 2 * np.outer(v, v @ vectors[i + 1 :])
    return values, vectors


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of each batch of vectors, an array of one shape.

    Every partition gives one array. Spark adds them up by position before the driver sees the sums.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part(np.stack(batch["x"].to_numpy())) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = rows.mapInPandas(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project whole-numbered vectors on their leading components, each scaled to variance 1.

    ``vectors`` is (id, x) with x an array of longs. Mean and covariance count each distinct vector
    once, so copies don't weigh more; every row gets its own values, in one row per component: id,
    component (from 1, by falling variance), n (distinct vectors), deviation (sum of the squares of
    n * x less the sum of all x, exact; null if that doesn't fit into a long), whitened, explained
    (share of the whole variance) and identity_error (largest difference between the covariance of the
    whitened distinct vectors and the identity).

    Vectors of another length than most take no part. Components without variance are left out, so a
    table with fewer than two distinct vectors gives no rows.
    """
    spark = vectors.sparkSession
    schema = "id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(vectors.schema["id"].dataType.simpleString())
    distinct = materialized(vectors.select("x").distinct(), "whitening/distinct")
    lengths = distinct.groupBy(F.size("x").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.filter("dims > 0").orderBy(F.desc("n"), F.desc("dims")).first()
    if most is None or most["n"] < 2:
        return spark.createDataFrame([], schema)
    dims, n = most["dims"], most["n"]
    fit, rows = (df.filter(F.size("x") == dims) for df in (distinct, vectors))
    total = _summed(fit, lambda x: x.sum(0), "long")
    centred = lambda x: (n * x - total) / n
    covariance = _summed(fit, lambda x: centred(x).T @ centred(x), "double").reshape(dims, dims) / n
    values, axes = leading_components(covariance, min(components, dims))
    kept = values > 1e-12 * np.trace(covariance)
    scaled = axes[:, kept] / np.sqrt(values[kept])
    k = scaled.shape[1]
    squares = lambda rows: rows.T @ rows
    achieved = _summed(fit, lambda x: squares(centred(x) @ scaled), "double").reshape(k, k) / n
    error = float(np.abs(achieved - np.eye(k)).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(xs: pd.Series) -> pd.DataFrame:
        if not len(xs):
            return pd.DataFrame({"deviation": [], "whitened": []})
        apart = n * np.stack(xs.to_numpy()) - total
        fits = (apart.astype(float) ** 2).sum(1) < 2.0**62
        deviation = pd.Series((apart**2).sum(1)).astype("Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "whitened": list((apart / n) @ scaled)})

    shares = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values[kept]))
    found = rows.select("id", projected("x").alias("p"))
    each = found.select("id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return each.select(
        "id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float = 64.0, shift: int = 1_000_000) -> DataFrame:
    """(id, x) with each part c as floor(scale * c) + shift, of the rows with finite parts only.

    Null vectors and vectors with a null, non-finite or too large part are left out.
    """
    vec = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.forall(vec, lambda c: F.coalesce(F.abs(c * scale) < LARGEST, F.lit(False)))
    whole = F.transform(vec, lambda c: F.floor(c * scale) + F.lit(shift).cast("long"))
    return df.filter(usable).select(F.col(f"`{id_col}`").alias("id"), whole.alias("x"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return whiten(vectors).withColumnRenamed("id", "vec_id")
