"""Calendar helpers that do not depend on the session time zone.

All event times are UTC instants; dates derived from them are UTC dates no
matter which ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def week_start(d: Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.date_sub(d, F.weekday(d))


def plus_days(ts: Column, n: int) -> Column:
    """``ts`` moved by ``n`` times 24 hours; an interval would follow the session's daylight saving."""
    return F.timestamp_micros(F.unix_micros(ts) + n * MICROS_PER_DAY)


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(MICROS_PER_DAY)


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3_600_000_000.0


def utc_ts(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC instant, whatever the session time zone."""
    instant = as_utc_datetime(value)
    micros = (instant - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO date (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_utc_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ISO timestamp as a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return as_utc_datetime(parsed) if parsed.tzinfo else parsed
