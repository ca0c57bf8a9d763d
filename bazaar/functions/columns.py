"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.  Durations are computed as exact integer
microsecond differences of wall-clock (``timestamp_ntz``) values, from
zone-free date and time fields, and only then divided, so the result does
not depend on the session time zone and sums of durations stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, read as written.

    Built from the date and the time-of-day fields, which involve no time
    zone, so the value is the same whatever the session time zone is (a
    cast to a zoned timestamp would shift across daylight-saving changes).
    """
    t = col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        F.unix_date(t.cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("bigint") * F.lit(MICROS_PER_HOUR)
        + F.minute(t).cast("bigint") * F.lit(60 * MICROS_PER_SECOND)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in wall-clock microseconds (signed); NULL if either end is NULL."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional days (seconds / 86400)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional hours."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def month_start(ts: str | Column) -> Column:
    """First instant of the calendar month of a wall-clock timestamp."""
    return F.trunc(col(ts).cast("date"), "MM").cast("timestamp_ntz")


def mean_of_sum(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when ``count`` is 0 or NULL.

    Used for means whose sum is exact (decimal money, integer micros):
    summing first and dividing once gives the same double on every engine.
    """
    return F.try_divide(total.cast("double"), count.cast("double"))


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def display_category(english: str | Column, original: str | Column) -> Column:
    """English name, else the original name, else ``'Unknown'``."""
    return F.coalesce(col(english), col(original), F.lit("Unknown"))
