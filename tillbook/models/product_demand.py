"""Monthly demand forecasts per product: its current share of store volume times its own seasonal index.

The store's trading calendar is fitted on all products together, so even products with sparse sales inherit
store-wide seasonality such as Christmas. Only a product's deviation from that calendar is estimated from its own
history, weighted by the number of units observed. The deviation is smoothed over neighbouring months, except to the
extent that it recurs year over year. Large orders are not capped or down-weighted.
"""

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import (
    month_index_to_date,
    month_index,
    date_to_month_index,
    year_and_month,
)
from tillbook.models.trading_calendar import build_date_range, fit_trading_calendar
from tillbook.operators.demand import filter_dated_product_lines
from tillbook.session import materialize

# Concentration of the seasonal smoothing kernel around the same calendar month; adjacent months get weight 0.59.
_SEASONAL_CONCENTRATION = 4.0
# Strength, in units sold, of the prior that shrinks a product's seasonality towards the store's.
_PRIOR_UNITS = 3.0
# Exponential decay for the level estimate: the weight of each month relative to the next.
_RECENCY_DECAY = 0.8


@dataclass(frozen=True)
class DemandHistory:
    """Store-wide ``total`` units per ``date``, and ``units`` per ``product`` and ``month_index``."""

    days: DataFrame
    months: DataFrame


def summarize_demand(lines: DataFrame) -> DemandHistory:
    """Materialize daily and monthly aggregates so that fitting and backtesting do not rescan the sales lines."""
    dated_lines = filter_dated_product_lines(lines)
    units = F.zeroifnull(F.sum("quantity_sold"))
    daily = dated_lines.groupBy("date").agg(units.alias("total"))
    monthly = dated_lines.groupBy(
        "product", month_index("date").alias("month_index")
    ).agg(units.alias("units"))
    return DemandHistory(materialize(daily), materialize(monthly))


def _build_product_forecaster(past: dict[int, float], future: dict[int, float]):
    """Build a pandas UDF that forecasts each product from its monthly units, given the store's volume per month."""
    months = np.array(list(past))
    store_units = np.array(list(past.values()))
    angle = 2 * np.pi * (months[:, None] - np.array([*past, *future])) / 12
    seasonal_kernel = np.exp(_SEASONAL_CONCENTRATION * (np.cos(angle) - 1))
    same_month = ((months[:, None] - np.array([*past, *future])) % 12 == 0).astype(
        float
    )
    other_years = same_month[:, : len(months)] - np.eye(len(months))
    recency_weights = _RECENCY_DECAY ** np.arange(len(months))[::-1]

    # Nested so that it is pickled by value when sent to the executors.
    @F.pandas_udf("array<double>")
    def forecast_udf(month_indices: pd.Series, units_sold: pd.Series) -> pd.Series:
        # Build a product-by-month matrix. A product is treated as available from the month of its first sales line.
        indices = np.repeat(
            np.arange(len(units_sold)), units_sold.map(len)
        ), np.searchsorted(months, np.hstack(month_indices))
        units = np.full((len(units_sold), len(months)), np.nan)
        units[indices] = np.hstack(units_sold).clip(0)
        exposure = np.maximum.accumulate(~np.isnan(units), axis=1) * store_units
        units = np.nan_to_num(units)

        # The seasonal index compares sales around each month with a baseline of a constant share of store volume.
        baseline = exposure * (units.sum(axis=1) / exposure.sum(axis=1))[:, None]
        smoothed = (units @ seasonal_kernel + _PRIOR_UNITS) / (
            baseline @ seasonal_kernel + _PRIOR_UNITS
        )
        unsmoothed = (units @ same_month + _PRIOR_UNITS * smoothed) / (
            baseline @ same_month + _PRIOR_UNITS
        )

        # Weight the unsmoothed index by the year-over-year correlation of the residuals: full weight for a peak
        # every October, and none for a one-off bulk order.
        residuals = units - baseline * smoothed[:, : len(months)]
        covariance = (residuals * (residuals @ other_years)).sum(axis=1, keepdims=True)
        variance = ((residuals**2 + baseline) * ((exposure > 0) @ other_years)).sum(
            axis=1, keepdims=True
        )
        seasonality = smoothed + (covariance / (variance + 1)).clip(0) * (
            unsmoothed - smoothed
        )
        level = (units @ recency_weights) / (
            (exposure * seasonality[:, : len(months)]) @ recency_weights
        )
        return pd.Series(
            list(level[:, None] * seasonality[:, len(months) :] * list(future.values()))
        )

    return forecast_udf


def _estimate_monthly_units(
    history: DemandHistory, cutoff: dt.date, forecast_months: range
) -> dict[int, float]:
    """Estimate store-wide units for each month with sales before the cutoff, and for ``forecast_months``."""
    calendar = fit_trading_calendar(history.days, cutoff)
    active_months = (
        history.days.filter(F.col("date") < cutoff)
        .select(F.trunc("date", "month").alias("first"))
        .distinct()
    )
    past_dates = active_months.select(
        F.explode(F.sequence("first", F.last_day("first"))).alias("date")
    )
    start = month_index_to_date(forecast_months.start)
    end = month_index_to_date(forecast_months.stop)
    dates = past_dates.filter(F.col("date") < cutoff).union(
        build_date_range(past_dates.sparkSession, start, (end - start).days)
    )
    expected = F.greatest(F.sum(calendar.expected(F.col("date"))), F.lit(1e-9))
    return dict(sorted(dates.groupBy(month_index("date")).agg(expected).collect()))


def get_first_full_month_index(cutoff: dt.date) -> int:
    return date_to_month_index(cutoff - dt.timedelta(days=1)) + 1


def expected_units(history: DemandHistory, cutoff: dt.date, n_months: int) -> DataFrame:
    """Forecast ``expected`` units per ``product`` and ``month_index`` for ``n_months`` full months from the cutoff.

    The cutoff must be the first day of a month or fall after the end of the history. Data on or after the cutoff
    is ignored, and products with no earlier sales lines get no forecast.
    """
    first_month = get_first_full_month_index(cutoff)
    store_units = _estimate_monthly_units(
        history, cutoff, range(first_month, first_month + n_months)
    )
    forecast_udf = _build_product_forecaster(
        past={
            month: units for month, units in store_units.items() if month < first_month
        },
        future={
            month: units for month, units in store_units.items() if month >= first_month
        },
    )
    # The collected list is bounded: one entry per month for each product, regardless of sales volume.
    return (
        history.months.filter(F.col("month_index") < first_month)
        .groupBy("product")
        .agg(F.collect_list(F.struct("month_index", "units")).alias("series"))
        .select(
            "product", F.posexplode(forecast_udf("series.month_index", "series.units"))
        )
        .select(
            "product",
            (F.col("pos") + first_month).alias("month_index"),
            F.round("col", 4).alias("expected"),
        )
    )


def validate_month_start(cutoff: dt.date) -> None:
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}.")


def forecast_demand(lines: DataFrame, cutoff: dt.date, n_months: int = 3) -> DataFrame:
    """Return forecast and actual units, with the last month before the cutoff as a naive baseline."""
    validate_month_start(cutoff)
    history = summarize_demand(lines)
    last_month = history.months.filter(
        F.col("month_index") == date_to_month_index(cutoff) - 1
    )
    return (
        expected_units(history, cutoff, n_months)
        .join(
            last_month.select("product", F.col("units").alias("last_units")),
            "product",
            "left",
        )
        .join(history.months, ["product", "month_index"], "left")
        .select(
            "product",
            *year_and_month(F.col("month_index")),
            F.zeroifnull("units").alias("actual_units"),
            F.zeroifnull("last_units").alias("baseline_units"),
            F.col("expected").alias("forecast_units"),
        )
    )
