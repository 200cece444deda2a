"""Sales lines in the schema of the ``sales`` serving table, which the reports read."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import conform_to_schema
from tillbook.schemas import MAX_PRODUCT_LENGTH, SALES_TABLE


@dataclass(frozen=True)
class Period:
    """Dashboard date filters. A line must match every filter that is set; undated lines match none."""

    years: Sequence[int] | None = None
    months: Sequence[int] | None = None
    days: Sequence[int] | None = None


def with_calendar_columns(sales: DataFrame) -> DataFrame:
    """Add ``date``, ``day``, ``month`` and ``year``, all null for undated lines."""
    date = F.col("sale_date").cast("date")
    return sales.withColumns(
        {"date": date, "day": F.day(date), "month": F.month(date), "year": F.year(date)}
    )


def to_sales_lines(sales: DataFrame) -> DataFrame:
    """Conform sales to the serving table schema, replacing the sale timestamp with calendar columns."""
    return conform_to_schema(with_calendar_columns(sales), SALES_TABLE)


def fits_serving_tables() -> Column:
    """Return a predicate that checks ``product`` is null or within the serving tables' length limit."""
    return F.isnull("product") | (F.length("product") <= MAX_PRODUCT_LENGTH)


def filter_period(lines: DataFrame, period: Period) -> DataFrame:
    for column, allowed_values in (
        ("year", period.years),
        ("month", period.months),
        ("day", period.days),
    ):
        if allowed_values is not None:
            lines = lines.filter(F.col(column).isin(list(allowed_values)))
    if period.years:
        # Redundant with the year filter, but a range is pushed down even when the year is derived from a timestamp.
        start_date = dt.date(min(period.years), 1, 1)
        end_date = dt.date(max(period.years), 12, 31)
        lines = lines.filter(F.col("date").between(start_date, end_date))
    return lines
