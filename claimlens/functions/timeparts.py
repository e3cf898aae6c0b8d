"""Calendar parts of timestamps in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_DAY)) / 3600).cast("int")


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)
