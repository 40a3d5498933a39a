"""Calendar buckets of review times; the session zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def review_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(ts)


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.hour(ts)


def day_name(ts: Column) -> Column:
    """English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(ts, "EEEE")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of the timestamp."""
    return F.to_date(F.date_trunc("week", ts))
