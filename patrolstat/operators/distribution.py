"""Log-normal tables per parameter group: density, CDF, quantile dots, stacks.

Every function takes a parameter table with one row per group
(``grp, mu, sigma``) and generates its grid with ``explode(sequence(...))``
inside Spark, so many groups are evaluated in parallel and no grid is
built on the driver.  The dot-stacking step works per group on at most
``n`` dots (the number of quantiles requested), never on fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.functions.normal import normal_cdf, normal_quantile

SQRT_2PI = 2.5066282746310002


def lognormal_params(df: DataFrame, grp: str, value: str, sigma: float | None = 0.2) -> DataFrame:
    """``grp, mu, sigma`` with ``mu = ln(value)``, so ``value`` is the median.

    ``sigma`` is fixed; pass ``None`` to estimate it as the sample standard
    deviation of ``ln(value)`` over the frame (one group per frame).
    Rows with a non-positive or null value are dropped.
    """
    rows = df.where(F.col(value) > 0).select(F.col(grp).alias("grp"), F.log(F.col(value)).alias("mu"))
    if sigma is None:
        sd = rows.agg(F.stddev_samp("mu")).scalar()
        return rows.withColumn("sigma", sd)
    return rows.withColumn("sigma", F.lit(float(sigma)))


def _grid(params: DataFrame, lo: float, hi: float, n: int) -> DataFrame:
    step = (hi - lo) / n
    return params.select(
        "grp", "mu", "sigma", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("i")
    ).withColumn("x", F.lit(lo) + F.col("i") * F.lit(step))


def lognormal_density(params: DataFrame, lo: float = 0.01, hi: float = 50.0, n: int = 10000) -> DataFrame:
    """Density at ``x_i = lo + i (hi - lo) / n`` for ``i = 0..n``: ``grp, i, x, d``."""
    g = _grid(params, lo, hi, n)
    z = (F.log("x") - F.col("mu")) / F.col("sigma")
    d = F.exp(-z * z / 2.0) / (F.col("x") * F.col("sigma") * F.lit(SQRT_2PI))
    return g.select("grp", "i", "x", d.alias("d"))


def lognormal_cdf(params: DataFrame, lo: float = 0.01, hi: float = 20.0, n: int = 1000) -> DataFrame:
    """Cumulative probability on the same kind of grid: ``grp, i, x, p_less_than_x``."""
    g = _grid(params, lo, hi, n)
    z = (F.log("x") - F.col("mu")) / F.col("sigma")
    return g.select("grp", "i", "x", normal_cdf(z).alias("p_less_than_x"))


def quantile_dots(params: DataFrame, n: int = 200) -> DataFrame:
    """Quantiles at ``p_i = (i - 0.5) / n``: ``grp, i, p_less_than_x, x``."""
    g = params.select("grp", "mu", "sigma", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    p = (F.col("i") - 0.5) / F.lit(float(n))
    return g.select(
        "grp",
        "i",
        p.alias("p_less_than_x"),
        F.exp(F.col("mu") + F.col("sigma") * normal_quantile(p)).alias("x"),
    )


def dotplot_stacks(dots: DataFrame, grp: str = "grp", value: str = "x", width: float = 1.25) -> DataFrame:
    """Wilkinson stacks of fixed width: ``grp, stack, center, n``.

    Values are taken in ascending order.  A stack opens at the lowest value
    not yet stacked and takes every remaining value below that value plus
    ``width``.  The centre is the midpoint of the stack's extreme values.
    """
    state = F.struct(F.lit(None).cast("double").alias("start"), F.lit(0).alias("k"),
                     F.array().cast("array<int>").alias("ids"))

    def step(acc, x):
        opens = acc["start"].isNull() | (x >= acc["start"] + F.lit(width))
        k = F.when(opens, acc["k"] + 1).otherwise(acc["k"])
        return F.struct(
            F.when(opens, x).otherwise(acc["start"]).alias("start"),
            k.alias("k"),
            F.array_append(acc["ids"], k).alias("ids"),
        )

    per_group = dots.groupBy(grp).agg(F.array_sort(F.collect_list(value)).alias("__v"))
    assigned = per_group.select(
        grp, "__v", F.aggregate("__v", state, step)["ids"].alias("__ids")
    ).select(grp, F.inline(F.arrays_zip(F.col("__v").alias("v"), F.col("__ids").alias("stack"))))
    return assigned.groupBy(grp, "stack").agg(
        ((F.min("v") + F.max("v")) / 2.0).alias("center"), F.count(F.lit(1)).alias("n")
    ).withColumnRenamed(grp, "grp")


def lower_tail_interval(params: DataFrame, dots: DataFrame, p: float = 0.1) -> DataFrame:
    """One-sided lower bound per group: the ``p`` quantile and dots below it."""
    below = dots.groupBy("grp").agg(F.count_if(F.col("p_less_than_x") < p).alias("n_below"))
    bound = params.select("grp", F.exp(F.col("mu") + F.col("sigma") * normal_quantile(F.lit(p))).alias("bound"))
    return bound.join(below, "grp", "left").select(
        "grp", "bound", F.coalesce("n_below", F.lit(0)).cast("long").alias("n_below")
    )
