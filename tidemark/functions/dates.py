"""Date expressions for look-back windows.

A run's window is the ``num_days`` calendar dates ending on, and including, its
as-of date.  Real calendar arithmetic is used throughout, so year ends and
29 February need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_offset(as_of: Column, work_date: Column) -> Column:
    """Days from ``work_date`` back to ``as_of`` (0 for the as-of date itself)."""
    return F.datediff(as_of, work_date)


def in_window(work_date: Column, as_of: Column, num_days: Column) -> Column:
    """True when ``work_date`` is one of the ``num_days`` dates ending on ``as_of``."""
    off = F.datediff(as_of, work_date)
    return (off >= 0) & (off < num_days)


def window_offsets(num_days: Column) -> Column:
    """Generator of the offsets 0 .. num_days - 1; no rows for 0 or fewer days.

    ``sequence(0, -1)`` would count down, so empty windows are mapped to an
    empty array explicitly.
    """
    return F.explode(
        F.when(num_days > 0, F.sequence(F.lit(0), num_days - F.lit(1))).otherwise(
            F.array().cast("array<int>")
        )
    )


def window_start(as_of: Column, num_days: Column) -> Column:
    """Oldest date of the window (undefined for empty windows)."""
    return F.date_sub(as_of, num_days - F.lit(1))


def year_of(d: Column) -> Column:
    return F.year(d)


def day_of_year(d: Column) -> Column:
    """1-based day of the year: 31 December is day 365, or 366 in a leap year."""
    return F.dayofyear(d)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Exact timestamp arithmetic in microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def millis_between(start: Column, end: Column) -> Column:
    """Fractional milliseconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds, exact to the microsecond, from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)
