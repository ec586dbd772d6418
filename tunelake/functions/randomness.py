"""Reproducible random draws as column expressions.

A draw ``u`` in [0, 1) is derived from the md5 of ``"<seed>:<purpose>:<key>"``: the first 13
hexadecimal digits (52 bits) read as an integer and divided by 2**52. It depends only on the
seed, the purpose and the row's key, never on partitioning, row order or task retries, so a
recomputed partition makes the same choices. Each operator uses its own purpose so that a
sample drawn after a split is independent of that split.

Discrete draws (binomial, Poisson) use the inverse CDF: the number of CDF values at or below
``u`` is the smallest ``k`` with ``CDF(k) > u``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform(seed: int, purpose: str, key: Column | str) -> Column:
    """Uniform draw in [0, 1) for ``key`` under ``seed`` and ``purpose``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)


def line_key(file_col: str = "src_file", line_col: str = "line_no") -> Column:
    """Text key of a landed line: ``<file>#<line number>``."""
    return F.concat(F.col(file_col), F.lit("#"), F.col(line_col).cast("string"))


def binomial_cdf(trials: int, p: Fraction | float) -> list[float]:
    """CDF of Binomial(trials, p) at 0..trials, summed exactly and rounded once per value."""
    p = Fraction(p).limit_denominator(10**12) if not isinstance(p, Fraction) else p
    total = Fraction(0)
    out = []
    for k in range(trials + 1):
        total += math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        out.append(float(total))
    return out


def count_at_or_below(cdf: Column, u: Column) -> Column:
    """Number of entries of the array ``cdf`` that are <= ``u``: the inverse-CDF draw."""
    return F.size(F.filter(cdf, lambda c: c <= u))


def poisson_cdf(mean: Column, terms: Column) -> Column:
    """Array column of the Poisson CDF with the given mean at 0..terms-1.

    One pass over ``k`` carries the running ``ln k!`` and CDF total, so each term is
    ``exp(-mean + k*ln(mean) - ln k!)`` computed in log space: large means do not underflow
    ``exp(-mean)``. A mean of 0 gives a CDF of all ones.
    """
    log_mean = F.log(F.greatest(mean, F.lit(1e-300)))
    init = F.struct(
        F.array().cast("array<double>").alias("cdf"),
        F.lit(0.0).alias("log_fact"),
        F.lit(0.0).alias("total"),
    )

    def step(acc: Column, k: Column) -> Column:
        log_fact = acc["log_fact"] + F.log(F.greatest(k, F.lit(1)).cast("double"))
        term = F.when(mean <= 0, F.when(k == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
            F.exp(-mean + k.cast("double") * log_mean - log_fact)
        )
        total = acc["total"] + term
        return F.struct(
            F.array_append(acc["cdf"], total).alias("cdf"),
            log_fact.alias("log_fact"),
            total.alias("total"),
        )

    return F.aggregate(F.sequence(F.lit(0), terms - 1), init, step, lambda acc: F.transform(acc["cdf"], lambda c: c / acc["total"]))


def poisson_terms(mean: Column) -> Column:
    """CDF terms for the given mean; what lies beyond them (about 1e-11) is shared among them."""
    return (F.ceil(mean + F.lit(12.0) * F.sqrt(mean) + F.lit(40.0))).cast("int")
