"""Calendar helpers as Spark column expressions.

Reports work on business dates: the UTC calendar day of a snapshot timestamp.
The day is derived from the epoch instant, so it does not depend on the
session time zone. Prior-day comparisons use the next-business-day rule of the
reports: a Friday maps to the following Monday, any other day to the next day.
There is deliberately no holiday calendar, so a day before a holiday maps to the
holiday and a stray Sunday maps to Monday alongside Friday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def is_midnight_utc(ts: str | Column) -> Column:
    """True when a timestamp falls exactly on 00:00:00 UTC."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) == 0


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``, for pushing a date bound to the scan."""
    micros = (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def is_friday(d: str | Column) -> Column:
    return F.dayofweek(_col(d)) == 6  # Spark numbers Sunday as 1


def next_business_day(d: str | Column) -> Column:
    """Friday + 3 days, any other day + 1 day (no holiday calendar)."""
    d = _col(d)
    return F.date_add(d, F.when(is_friday(d), F.lit(3)).otherwise(F.lit(1)))


def weekday_name(d: str | Column) -> Column:
    """Upper-case English day name, e.g. FRIDAY."""
    return F.upper(F.date_format(_col(d), "EEEE"))


def is_weekend(d: str | Column) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def business_day_before_col(d: str | Column) -> Column:
    """Business day before a date: Monday - 3, Sunday - 2, otherwise - 1."""
    d = _col(d)
    dow = F.dayofweek(d)
    return F.date_sub(d, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))
