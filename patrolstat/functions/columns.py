"""Column expressions for keys, local time, durations and ratios.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  The time helpers work on epoch microseconds and never
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CITY_ZONE = "America/Chicago"
MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal_number(name: Column | str) -> Column:
    """District number of an ordinal name: ``'8th'`` gives 8, ``'Loop'`` null.

    Drops the last two characters and reads the rest as an integer; text
    that does not parse gives null instead of an error.
    """
    name = _col(name)
    head = F.substring(name, F.lit(1), F.greatest(F.length(name) - 2, F.lit(0)))
    return text_to_int(head)


def text_to_int(text: Column | str) -> Column:
    """Read text as an integer (``'008'`` gives 8); malformed text gives null."""
    return _col(text).try_cast("int")


def local_epoch_micros(ts: Column | str, zone: str = CITY_ZONE) -> Column:
    """Wall-clock time in ``zone`` expressed as microseconds since 1970."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts: Column | str, zone: str = CITY_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    days = F.floor(local_epoch_micros(ts, zone) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_year(ts: Column | str, zone: str = CITY_ZONE) -> Column:
    """Calendar year of an instant in ``zone`` (null for a null instant)."""
    return F.year(local_date(ts, zone))


def local_midnight(date: Column | str, zone: str = CITY_ZONE) -> Column:
    """The instant at which a calendar date starts in ``zone``."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY)), zone)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double; null if either is null."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(MICROS_PER_HOUR)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Double division that yields null instead of failing on a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round through a decimal so halves go away from zero (1.005 -> 1.01)."""
    return F.round(_col(c).cast("decimal(38,12)"), places).cast("double")
