"""Calendar arithmetic on wall-clock times, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "month", "year", "all")


def month_index(date: Column | str) -> Column:
    """Return a month index that is consecutive across years, so ``index - 1`` is always the previous month."""
    return F.year(date) * 12 + F.month(date) - 1


def date_to_month_index(date: dt.date) -> int:
    return date.year * 12 + date.month - 1


def month_index_to_date(index: int) -> dt.date:
    return dt.date(index // 12, index % 12 + 1, 1)


def year_and_month(index: Column) -> list[Column]:
    """Convert a :func:`month_index` to ``year`` and ``month`` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (F.pmod(index, 12) + 1).alias("month"),
    ]


def period_start(date: Column, grain: str) -> Column:
    """Truncate a date to the day, month or year. Return null for the ``all`` grain."""
    if grain == "all":
        return F.lit(None).cast("date")
    return date if grain == "day" else F.trunc(date, grain)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the sequential index of the fixed-width time bucket containing the timestamp."""
    elapsed = F.floor(
        seconds_between(F.lit("0001-01-01").cast("timestamp_ntz"), timestamp)
    ).cast("bigint")
    return F.floor(elapsed / bucket_seconds)
