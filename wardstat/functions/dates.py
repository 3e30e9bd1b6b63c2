"""UTC dates of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(c: str | Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def first_instant(date: Column) -> Column:
    """The first instant of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)
