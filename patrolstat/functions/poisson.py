"""Poisson tail probability as a Spark column expression.

Spark has no gamma function, so the tail is summed term by term, starting from
the largest term, whose logarithm is a sum of logarithms.  Terms fall at least
as fast as those of a normal curve, which bounds how many matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _series(n: Column, factor) -> Column:
    """1 + f(1) + f(1) f(2) + ... up to ``n`` factors."""
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state.term * factor(i)
        return F.struct(term.alias("term"), (state.total + term).alias("total"))

    steps = F.when(n > 0, F.sequence(F.lit(1).cast("long"), n)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda state: state.total)


def poisson_tail(count: Column | str, mean: Column | str) -> Column:
    """Probability that a Poisson variable of this mean is at least ``count``; null if either is null.

    Where the count lies above the mean the terms from it upwards are added, so
    small probabilities keep their precision; else those below it are taken from 1.
    """
    k = (F.col(count) if isinstance(count, str) else count).cast("long")
    m = (F.col(mean) if isinstance(mean, str) else mean).cast("double")

    def probability(at: Column) -> Column:
        steps = F.when(at > 0, F.sequence(F.lit(1).cast("long"), at)).otherwise(F.array().cast("array<long>"))
        return F.exp(F.aggregate(steps, -m, lambda total, i: total + F.ln(m / i)))

    terms = (60 + 9 * F.sqrt(F.greatest(k, m))).cast("long")
    above = probability(k) * _series(terms, lambda i: m / (k + i))
    below = 1 - probability(k - 1) * _series(F.least(terms, k - 1), lambda i: (k - i) / m)
    return F.when(k <= 0, m * 0 + 1).when(m == 0, 0.0).when(k > m, above).otherwise(below)
