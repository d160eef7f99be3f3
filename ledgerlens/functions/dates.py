"""Calendar helpers that do not depend on the session time zone.

Shop timestamps are instants.  Reports bucket them by their UTC calendar
day and month, so the day is computed from the epoch offset instead of from
the session zone; the same job then gives the same months on any cluster.
Filters are written on the raw timestamp so that they reach the Parquet
scan as a pushed range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant (``TimestampType``) as a ``DateType``."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_start(day: Column) -> Column:
    """First day of the month of a date or a zone-less timestamp."""
    return F.trunc(F.to_date(day), "month")


def utc_day_range(ts: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= UTC day of ts <= end``, whole days, as a pushable range on ``ts``."""
    lo = dt.datetime.combine(_as_date(start), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal.

    Built from text, because a naive Python datetime would pass through the
    Python process's zone and then the session zone on its way in.
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, in any session time zone."""
    seconds = F.extract(F.lit("SECOND"), ts) * 1_000_000
    return F.unix_date(F.to_date(ts)) * F.lit(_MICROS_PER_DAY) + (F.hour(ts) * 60 + F.minute(ts)).cast("long") * 60_000_000 + seconds.cast("long")


def local_day_range(ts: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= day of ts <= end`` for a zone-less timestamp, whole days."""
    lo = _as_date(start)
    hi = _as_date(end) + dt.timedelta(days=1)
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def calendar_months_between(later: Column, earlier: Column) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later`` (31 Jan -> 1 Feb is 1)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def previous_month_bounds(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``as_of``."""
    first_this = _as_date(as_of).replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev
