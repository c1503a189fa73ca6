"""Date arithmetic on zone-less timestamps."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def to_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Parse an as-of value; a bare date means midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    return dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.fromisoformat(text + "T00:00:00")


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month shift; a day past the end of the target month is clamped to its last day."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def window_start(as_of: str | dt.date | dt.datetime, window_months: int) -> dt.datetime:
    """First instant of an observation window of ``window_months`` months ending at ``as_of``."""
    return add_months(to_datetime(as_of), -window_months)


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when ``end`` is earlier).

    Elapsed microseconds are floored, so 18:00 the day before a midnight
    ``end`` gives 0 and 06:00 after it gives -1.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_start(col: Column) -> Column:
    """First day of the column's calendar month, as a DATE."""
    return F.trunc(F.to_date(col), "month")
