"""Date and time columns.

Event times are instants (TimestampType).  Calendar dates are always taken in
UTC with integer arithmetic, so the result does not depend on the session time
zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.operators.columns import as_col

SECONDS_PER_DAY = 86_400


def utc_timestamp(value) -> Column:
    """Literal instant.  Naive datetimes and strings are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc))
    raise TypeError(f"not a timestamp: {value!r}")


def as_date(value) -> dt.date:
    """A Python date from a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def utc_date(ts) -> Column:
    """UTC calendar date of an instant (floor of unix seconds / 86400)."""
    seconds = F.unix_seconds(as_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def days_between(start, end) -> Column:
    """Calendar days from start to end: midnights crossed, in UTC.

    23:59 to 00:01 the next day is one day; this is datediff on UTC dates,
    not the elapsed time.
    """
    return F.datediff(utc_date(end), utc_date(start))


def whole_seconds_between(start, end) -> Column:
    """Elapsed whole seconds from start to end, rounded down."""
    micros = F.unix_micros(as_col(end)) - F.unix_micros(as_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def add_days(ts, n: int) -> Column:
    """Instant plus n whole days."""
    return as_col(ts) + F.make_dt_interval(F.lit(n))


def timeframe(ts, grain: str) -> Column:
    """Entry time at a grain: time, date, week (Monday), month, quarter, year, day_of_week."""
    ts = as_col(ts)
    day = utc_date(ts)
    if grain == "time":
        return ts
    if grain == "date":
        return day
    if grain in ("week", "month", "quarter", "year"):
        return F.trunc(day, grain)
    if grain == "day_of_week":
        return F.date_format(day, "EEEE")
    raise ValueError(f"unknown grain {grain!r}")


def entry_period(ts, grain: str) -> Column:
    """First day of the week (Monday), month, quarter or year holding ts's UTC date."""
    if grain not in ("date", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period grain {grain!r}")
    return timeframe(ts, grain)


def past_window(anchor, window: int | Callable[[Column], Column], as_of) -> Column:
    """True once the anchor is more than `window` calendar days before as_of.

    A window given as a predicate on the days since the anchor is past where it
    doesn't hold for as_of.  That includes days before it first holds, so give the
    last day as a number where a window begins later than the entry.
    """
    as_of_date = F.lit(as_date(as_of)) if not isinstance(as_of, Column) else as_of
    days = F.datediff(as_of_date, utc_date(anchor))
    return ~window(days) if callable(window) else days > F.lit(window)
