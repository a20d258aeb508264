"""Joins and counts on time intervals that share a key.

A plain join on the key compares each event with every interval of that key,
which for a busy key (an officer with thousands of shifts) is a large per-key
product.  Instead both sides get a time bucket, and the bucket's width follows
the interval's length: a shift of hours lies in one bucket of some days, seldom in
two, an interval of years in a few dozen of them or of wider ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
#: Time buckets are wide enough that few shifts reach into a second one, which would need another row.
BUCKET_MICROS = 16 * DAY_MICROS
#: Buckets of each level are 2**LEVEL_BITS times as wide as those of the level below.
LEVEL_BITS = 6
#: Every timestamp lies within so many microseconds of the epoch.
TIME_MICROS = 10_000 * 366 * DAY_MICROS


def _valid(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Rows with a key that don't end before they start; a null in any of the three fails the test."""
    return intervals.where(F.col(key).isNotNull() & (F.col(start) <= F.col(end)))


def _bucket(ts: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / bucket_micros)


def _widened(bucket: Column, level: Column) -> Column:
    return F.call_function("shiftright", bucket, level * LEVEL_BITS)


def _dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _filed(intervals: DataFrame, start: str, end: str, levels: int, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """A row for each bucket that an interval touches, on the lowest level where those aren't too many."""
    touched = intervals.withColumns({"__first": _bucket(start, bucket_micros), "__last": _bucket(end, bucket_micros)})
    first, last = F.col("__first"), F.col("__last")
    # Most intervals are short: only others go through the levels.
    too_long = [(_widened(last, F.lit(k)) - _widened(first, F.lit(k)) >= 1 << LEVEL_BITS).cast("int") for k in range(levels - 1)]
    level = F.when(last - first < 1 << LEVEL_BITS, 0).otherwise(reduce(Column.__add__, too_long, F.lit(0)))
    touched = touched.withColumn("__level", level)
    buckets = F.sequence(_widened(first, F.col("__level")), _widened(last, F.col("__level")))
    return touched.select(*intervals.columns, "__level", F.explode(buckets).alias("__bucket"))


def events_in_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str,
    start: str,
    end: str,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Inner join of events to intervals with ``start <= ts <= end`` on equal ``key``.

    Both ends are inclusive.  Null keys, null times, and intervals that end
    before they start never match.  The output carries every column of both
    inputs once (``key`` appears once); other column names must not clash.

    An interval takes the lowest level on which it touches at most
    ``2**LEVEL_BITS`` buckets, and gets one row for each of them.  An event
    gets one row a level, so each matching pair meets in exactly one bucket.
    """
    levels = 1
    while (2 * TIME_MICROS // bucket_micros) >> (LEVEL_BITS * (levels - 1)) >= 1 << LEVEL_BITS:
        levels += 1
    numbers = [F.lit(k) for k in range(levels)]

    at = _bucket(ts, bucket_micros)
    places = F.array(*[F.struct(k.alias("__level"), _widened(at, k).alias("__bucket")) for k in numbers])
    placed = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select("*", F.inline(places))

    touched = _filed(_valid(intervals, key, start, end), start, end, levels, bucket_micros)
    in_range = (F.col(start) <= F.col(ts)) & (F.col(ts) <= F.col(end))
    return placed.join(touched, [key, "__level", "__bucket"]).where(in_range).drop("__level", "__bucket")


def overlap_counts(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    others: tuple[str, ...] = (),
    bucket_micros: int = BUCKET_MICROS,
    tasks: int | None = None,
) -> DataFrame:
    """Per distinct interval: how many other rows of the same key overlap it.

    Rows are collapsed to distinct ``(key, start, end, *others)`` with their
    number of copies ``n_rows``.  Two rows overlap when each starts no later
    than the other ends (both ends inclusive, as in
    :func:`events_in_intervals`); copies overlap one another.  Rows with a
    null key or time, or ending before they start, are left out.

    No pairs are made: the rows that overlap an interval are those that start
    by its end, less those that end before its start, less the row itself.
    Both numbers are running counts over the key's starts and ends.  They are
    taken within each time bucket and added to the totals of the buckets
    before it, so a key with very many rows is spread over its buckets.

    Rows are dealt out by key and bucket once, and all counting is done there.
    Few intervals reach into another bucket; those have a row in both.
    ``tasks`` is the least number of tasks to deal them to.
    """
    if tasks:
        # With fewer than the session's shuffles have, the join below would deal all rows out again.
        tasks = max(tasks, int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ident = [key, start, end, *others]
    touched = F.array_distinct(F.array(_bucket(start, bucket_micros), _bucket(end, bucket_micros)))
    placed = _dealt(_valid(intervals, key, start, end).select(*ident, F.explode(touched).alias("__bucket")), tasks, key, "__bucket")
    distinct = placed.groupBy("__bucket", *ident).agg(F.count(F.lit(1)).alias("n_rows"))
    # At equal times starts come before ends, so touching intervals overlap.
    ends = F.array(
        F.struct(F.col(start).alias("__at"), F.lit(False).alias("__ends")),
        F.struct(F.col(end).alias("__at"), F.lit(True).alias("__ends")),
    )
    points = distinct.select("*", F.inline(ends)).where(_bucket("__at", bucket_micros) == F.col("__bucket"))
    started = F.sum(F.when(~F.col("__ends"), F.col("n_rows")).otherwise(0))
    ended = F.sum(F.when(F.col("__ends"), F.col("n_rows")).otherwise(0))

    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy(key, "__bucket").agg(started.alias("__started"), ended.alias("__ended"))
    totals = totals.select(
        key,
        "__bucket",
        F.coalesce(F.sum("__started").over(earlier), F.lit(0)).alias("__started"),
        F.coalesce(F.sum("__ended").over(earlier), F.lit(0)).alias("__ended"),
    )
    within = Window.partitionBy(key, "__bucket").orderBy("__at", "__ends")
    counted = points.withColumns({"__s": started.over(within), "__e": ended.over(within)}).join(totals, [key, "__bucket"])
    share = F.when(F.col("__ends"), F.col("__started") + F.col("__s")).otherwise(-F.col("__ended") - F.col("__e"))
    shares = counted.groupBy("__bucket", *ident, "n_rows").agg(F.sum(share).alias("__share"))
    return shares.groupBy(*ident, "n_rows").agg((F.sum("__share") - 1).alias("n_overlapping"))


def merged_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tasks: int | None = None,
    dealt_by: Sequence[str] = (),
    **totals: Column,
) -> DataFrame:
    """Join intervals of equal ``keys`` that overlap or touch, directly or through others, into one.

    Returns the keys, the first ``start``, the last ``end``, and for each name
    in ``totals`` the sum of its column over the merged rows.  Rows with a null
    key or time, or ending before they start, are left out.

    Intervals are merged by the day they start on first.  What is left of a day
    are separate stretches, few however many rows it had, so that the second
    merge, over all days of a key, stays small for the busiest key too.
    ``tasks`` is the number of tasks to deal the rows to.

    Where some of the keys are a period of time, no key has many rows.  With these
    in ``dealt_by``, rows are dealt out once, by them alone, and merged right there.
    The result stays dealt like that, for later steps on the same keys.
    """
    keys = list(keys)
    valid = intervals.where(F.col(start) <= F.col(end)).dropna(subset=keys)
    rows = valid.select(*keys, start, end, *[value.alias(name) for name, value in totals.items()])
    for group in [keys] if dealt_by else [[*keys, "__bucket"], keys]:
        order = Window.partitionBy(*group).orderBy(start, end)
        reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = _dealt(rows.withColumn("__bucket", _bucket(start, DAY_MICROS)), tasks, *(dealt_by or group))
        rows = rows.withColumn("__new", (F.col(start) > reached).cast("int"))
        rows = rows.withColumn("__part", F.coalesce(F.sum("__new").over(order), F.lit(0)))
        sums = [F.sum(name).alias(name) for name in totals]
        rows = rows.groupBy(*group, "__part").agg(F.min(start).alias(start), F.max(end).alias(end), *sums).drop("__part", "__bucket")
    return rows
