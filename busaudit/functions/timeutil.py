"""Wall-clock time helpers that never pass through a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamp_ntz), signed."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("long")


def microseconds_of_day(hhmmss: Column) -> Column:
    """Microseconds from midnight to an ``HH:MM:SS`` time of day, which may be 24:00:00 or later."""
    parts = F.split(hhmmss, ":")
    seconds = (
        parts.getItem(0).cast("long") * 3600
        + parts.getItem(1).cast("long") * 60
        + F.coalesce(parts.getItem(2).cast("double"), F.lit(0.0))
    )
    return (seconds * F.lit(1_000_000)).cast("long")


def plus_minutes(ts: Column, minutes: Column) -> Column:
    """Timestamp shifted by a (possibly fractional) number of minutes."""
    return F.timestamp_add("MICROSECOND", F.round(minutes * F.lit(60_000_000)).cast("long"), ts)


def time_of_day(ts: Column) -> Column:
    """``HH:MM:SS`` text of a local timestamp, read from its string form.

    Formatting through a zoned function would shift times that fall into a
    daylight-saving gap of the session zone.
    """
    return F.substring(ts.cast("string"), 12, 8)


def weekday_flag(day: Column, flags: list[Column]) -> Column:
    """Pick the flag of ``day``'s weekday from flags ordered Monday..Sunday."""
    # dayofweek: 1 = Sunday .. 7 = Saturday; reorder to Sunday-first.
    sunday_first = F.array(flags[6], *flags[:6])
    return F.element_at(sunday_first, F.dayofweek(day))


def full_hour(time: str) -> Column:
    """The full hour of a wall-clock time, whatever the session's time zone."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), second({time}))")
