"""Generic relational operators: shares, extremes, zero-fill, pivots, top-k.

Each takes column names and knows nothing about police data.  Grouped
totals are computed by aggregation and joined back on the group key rather
than with a window partitioned by the group, so one very large group is
pre-aggregated map-side instead of being sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    scale: float = 1.0,
    out: str = "share",
) -> DataFrame:
    """Add ``out = scale * value / sum(value)`` over rows with the same ``by`` keys.

    With no keys the total is a scalar subquery over the whole frame.
    """
    by = list(by)
    if not by:
        total = df.agg(F.sum(value)).scalar()
        return df.withColumn(out, F.lit(scale) * F.try_divide(F.col(value).cast("double"), total.cast("double")))
    totals = df.groupBy(*by).agg(F.sum(value).alias("__total"))
    joined = _null_safe_join(df, totals, by)
    return joined.withColumn(
        out, F.lit(scale) * F.try_divide(F.col(value).cast("double"), F.col("__total").cast("double"))
    ).drop("__total")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def rows_at_extreme(df: DataFrame, metric: str, which: str = "max") -> DataFrame:
    """Rows whose ``metric`` equals its global maximum (or minimum); ties all kept."""
    agg = F.max(metric) if which == "max" else F.min(metric)
    return df.where(F.col(metric) == df.agg(agg).scalar())


def nearest_to_mean(df: DataFrame, metric: str, tiebreak: str) -> DataFrame:
    """The one row whose ``metric`` is closest to the unweighted mean of ``metric``.

    Ties go to the smallest ``tiebreak``.  This is a top-1 query: Spark keeps
    one candidate per partition and merges them, with no full sort.
    """
    mean = df.agg(F.avg(metric)).scalar()
    return (
        df.withColumn("__dist", F.abs(F.col(metric) - mean))
        .orderBy(F.col("__dist").asc_nulls_last(), F.col(tiebreak).asc_nulls_last())
        .limit(1)
        .drop("__dist")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """First ``k`` rows in ``order``, optionally numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own best ``k`` and only those are merged.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top


def category_domain(df: DataFrame, category: str) -> Column:
    """The distinct non-null values of a column, as one array that is computed within the plan."""
    return df.agg(F.array_sort(F.collect_set(category))).scalar()


def densify_categories(
    counts: DataFrame,
    group: Sequence[str],
    category: str,
    value: str,
    domain: Sequence | Column,
    null_blocks_fill: bool = True,
) -> DataFrame:
    """Zero-fill the grid of observed groups by a fixed category domain.

    ``counts`` holds one row per (group, category) with ``value``.  Every
    group gets a row for each domain category it lacks, with value 0.  When
    ``null_blocks_fill`` is set, a group that has a row with a null category
    gets no zero rows (the behaviour of ``NOT IN`` against a list holding a
    null).  Rows with a null category are returned unchanged; callers
    decide whether to keep them.

    The domain is an array, exploded per group: no join against a second
    relation is needed to enumerate the grid.
    """
    group = list(group)
    per_group = counts.groupBy(*group).agg(
        F.max(F.col(category).isNull().cast("int")).alias("__has_null"),
        F.collect_set(category).alias("__seen"),
    )
    if null_blocks_fill:
        per_group = per_group.where(F.col("__has_null") == 0)
    if not isinstance(domain, Column):
        domain = F.array(*[F.lit(v) for v in domain]).cast(f"array<{counts.schema[category].dataType.simpleString()}>")
    fills = per_group.withColumn("__domain", domain).select(
        *group, F.explode(F.array_except("__domain", "__seen")).alias(category)
    ).withColumn(value, F.lit(0).cast(counts.schema[value].dataType))
    return counts.unionByName(fills.select(*counts.columns))


def pivot_values(
    df: DataFrame,
    key: Sequence[str],
    category: str,
    value: str,
    names: dict,
) -> DataFrame:
    """One row per key with one column per listed category (absent gives null).

    ``names`` maps category values to output column names.  The category
    values are passed to ``pivot`` so no discovery job runs.
    """
    wide = df.where(F.col(category).isin(list(names))).groupBy(*key).pivot(category, list(names)).agg(F.first(value))
    return wide.select(*key, *[F.col(f"`{k}`").alias(v) for k, v in names.items()])


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram from minimum to maximum; the last bin is closed.

    A constant column is widened by 0.5 on each side.  Empty bins have n = 0.
    Returns ``bin, lo, hi, n``.  One aggregation finds the range, a second
    counts per bin; the bins are an exploded literal range.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    # The range as one scalar subquery, projected into a column where used.
    r = rng.select(
        F.struct(
            F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo0"),
            F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi0"),
        )
    ).scalar()
    lo0 = F.col("__r.lo0")
    width = (F.col("__r.hi0") - lo0) / F.lit(float(bins))
    # Multiplied first, so that a whole number on an edge starts its bin exactly.
    b = F.least(F.floor((F.col("v") - lo0) * bins / (F.col("__r.hi0") - lo0)).cast("int") + 1, F.lit(bins))
    counts = vals.select("v", r.alias("__r")).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = vals.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), r.alias("__r"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo0 + (F.col("bin") - 1) * width).alias("lo"),
            (lo0 + F.col("bin") * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def nonnull_counts(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Per non-null ``key``: row count and non-null count of each column.

    ``columns`` maps input column names to output names.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(o) for c, o in columns.items()])
    )
