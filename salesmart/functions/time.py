"""Event time built from the date records' separate parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_OF_DAY = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def sale_moment(year: Column, month: Column, day: Column, time_of_day: Column) -> Column:
    """A zone-free timestamp from date parts and ``HH:mm:ss`` text; null if it does not exist."""
    parts = [F.regexp_extract(time_of_day, TIME_OF_DAY, i).try_cast("int") for i in (1, 2, 3)]
    return F.try_make_timestamp_ntz(year, month, day, parts[0], parts[1], parts[2])


def sale_instant_utc(year: Column, month: Column, day: Column, time_of_day: Column) -> Column:
    """The sale moment read as UTC wall-clock time, as an instant (``TIMESTAMP``).

    Streaming watermarks need an instant; reading the parts as UTC keeps windows aligned
    to calendar days whatever the session time zone.
    """
    parts = [F.regexp_extract(time_of_day, TIME_OF_DAY, i).try_cast("int") for i in (1, 2, 3)]
    return F.try_make_timestamp(year, month, day, parts[0], parts[1], parts[2], F.lit("UTC"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of the parts, or null when the date does not exist."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, both zone-free timestamps."""
    return F.timestamp_diff("SECOND", start, end)
