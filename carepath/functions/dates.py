"""Date and time expressions: parsing, day counts, durations, period starts.

Timestamps are ``timestamp_ntz`` throughout, so nothing depends on a zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole value of year-month-day joined by '-', month and day of one or two digits.
_STRICT_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Day-first formats of the clinic exports, with and without a time.
DAY_FIRST_FORMATS = ("dd/MM/yyyy HH:mm", "dd/MM/yyyy")


def _parse_ntz(c: Column, fmt: str) -> Column:
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def strict_ymd_timestamp(c: Column) -> Column:
    """Midnight of a real ``yyyy-M-d`` date; anything else is NULL."""
    return F.when(c.rlike(_STRICT_YMD), _parse_ntz(c, "yyyy-M-d"))


def day_first_timestamp(c: Column, formats=DAY_FIRST_FORMATS) -> Column:
    """First format that reads the whole value as a real day-first date."""
    return F.coalesce(*[_parse_ntz(c, f) for f in formats])


def midnight(day) -> Column:
    """A date literal, or a date column, as a ``timestamp_ntz`` at 00:00."""
    if isinstance(day, (dt.date, str)):
        day = F.lit(day).cast("date")
    return day.cast("timestamp_ntz")


def elapsed_days(a: Column, b: Column) -> Column:
    """Whole 24-hour periods from ``a`` to ``b``, truncated toward zero."""
    return F.timestamp_diff("DAY", a, b).cast("int")


def guarded_days(a: Column, b: Column) -> Column:
    """``elapsed_days`` when ``b`` is not earlier than ``a``, else NULL."""
    return F.when(b >= a, elapsed_days(a, b))


def calendar_days(a: Column, b: Column) -> Column:
    """Calendar date of ``b`` minus calendar date of ``a``, in days."""
    return F.datediff(b.cast("date"), a.cast("date"))


def duration_minutes(a: Column, b: Column) -> Column:
    """Fractional minutes from ``a`` to ``b``; negative when ``b`` is earlier."""
    return F.timestamp_diff("MICROSECOND", a, b).cast("double") / F.lit(60_000_000.0)


def week_start(ts: Column) -> Column:
    """The Monday on or before the timestamp, as a date."""
    return F.trunc(ts.cast("date"), "week")


def month_start(ts: Column) -> Column:
    """The first day of the timestamp's month, as a date."""
    return F.trunc(ts.cast("date"), "month")
