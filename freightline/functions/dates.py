"""Calendar helpers as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.functions.text import col_of

# The warehouse calendar covers these years; facts dated outside are rejected.
CALENDAR_FIRST_YEAR = 2000
CALENDAR_LAST_YEAR = 2099

# Default load time and the open-ended expiry of a current dimension version.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
OPEN_EXPIRY = dt.datetime(2099, 12, 31)
UNKNOWN_EFFECTIVE = dt.datetime(1900, 1, 1)


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, the same in every session and process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(c: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def in_calendar(c: str | Column) -> Column:
    """True when the date falls in the warehouse calendar (false for null)."""
    y = F.year(col_of(c))
    return F.coalesce(y.between(CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR), F.lit(False))


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(col_of(c)).cast("int")


def weekday_monday1(c: str | Column) -> Column:
    """Day of week with Monday 1 to Sunday 7."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col_of(c)), "month")


def month_end(c: str | Column) -> Column:
    return F.last_day(F.to_date(col_of(c)))


def week_start_monday(c: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.to_date(col_of(c))).cast("date")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (time of day ignored)."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start)))


def floor_days_elapsed(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
