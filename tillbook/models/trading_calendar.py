"""Store-wide daily sales model with trend, day-of-week and month-of-year effects."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import share
from tillbook.operators.reports import TRAILING_DAYS, daily_sales
from tillbook.session import materialize

_DAYS_PER_YEAR = 365.25

# L2 penalties, in equivalent days of data, for the intercept, trend, weekday and month coefficients.
# Outweighing the trend penalty takes over a year of history, so seasonality or a launch spike is not extrapolated.
_RIDGE_PENALTIES = np.array([1e-6, 30.0, *[0.5] * 7, *[0.5] * 12])

_MAX_ITERATIONS = 200


def _build_calendar_features(date: Column, cutoff: dt.date) -> list[Column]:
    trend_years = F.least(F.datediff(date, F.lit(cutoff)) / _DAYS_PER_YEAR, F.lit(1.0))
    weekday_flags = [F.weekday(date) == weekday for weekday in range(7)]
    month_flags = [F.month(date) == month for month in range(1, 13)]
    return [
        F.lit(1.0),
        trend_years,
        *[flag.cast("double") for flag in weekday_flags + month_flags],
    ]


@dataclass(frozen=True)
class TradingCalendarModel:
    """A fitted model of daily totals. The trend is extrapolated for at most one year past the cutoff."""

    level: float
    effects: Sequence[float]
    cutoff: dt.date

    def expected(self, date: Column) -> Column:
        terms = [
            feature * effect
            for feature, effect in zip(
                _build_calendar_features(date, self.cutoff), self.effects
            )
        ]
        return self.level * F.exp(sum(terms, F.lit(0.0)))


def _fit_poisson_regression(features: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Maximize the quasi-likelihood by Newton's method. Unlike MLlib, this accepts negative totals (net refunds)."""
    coefficients = np.zeros(len(_RIDGE_PENALTIES))
    for _ in range(_MAX_ITERATIONS):
        expected = np.exp(features @ coefficients)
        hessian = features.T @ (features * expected[:, None]) + np.diag(
            _RIDGE_PENALTIES
        )
        step = np.linalg.solve(
            hessian, features.T @ (totals - expected) - _RIDGE_PENALTIES * coefficients
        )
        # Damp only steps that increase a prediction, since only those can overshoot.
        coefficients += step / max((features @ step).max(), 1)
        if np.abs(step).max() < 1e-9:
            return coefficients.round(8)
    raise ArithmeticError(
        f"The trading calendar did not converge in {_MAX_ITERATIONS} steps."
    )


def fit_trading_calendar(
    daily_totals: DataFrame, cutoff: dt.date
) -> TradingCalendarModel:
    """Fit a ridge Poisson regression to the ``total`` per ``date``, from the earliest date up to the cutoff.

    Missing dates are treated as zero sales. Collects one row per day to the driver.
    """
    observed = daily_totals.filter(F.col("date") < cutoff)
    start_date = observed.agg(F.min("date")).first()[0] or cutoff
    all_days = build_date_range(
        daily_totals.sparkSession, start_date, (cutoff - start_date).days
    ).join(observed, "date", "left")
    training_data = all_days.select(
        "date",
        F.zeroifnull("total").cast("double"),
        F.array(*_build_calendar_features(F.col("date"), cutoff)),
    )
    history = training_data.toDF("date", "total", "features").toArrow().sort_by("date")
    totals = history["total"].to_numpy()
    if totals.sum() <= 0:
        return TradingCalendarModel(0.0, [], cutoff)
    features = (
        history["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(totals), -1)
    )
    return TradingCalendarModel(
        float(totals.mean()),
        _fit_poisson_regression(features, totals / totals.mean()).tolist(),
        cutoff,
    )


def build_date_range(
    spark: SparkSession, start_date: dt.date, n_days: int
) -> DataFrame:
    return spark.range(n_days).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )


def forecast_daily_revenue(lines: DataFrame, cutoff: dt.date, n_days: int) -> DataFrame:
    """Forecast revenue for ``n_days`` from the cutoff, alongside actuals and a trailing-average baseline."""
    daily_totals = materialize(daily_sales(lines))
    model = fit_trading_calendar(
        daily_totals.withColumnRenamed("total_sales", "total"), cutoff
    )
    recent_days = daily_totals.filter(
        F.datediff(F.lit(cutoff), "date").between(1, TRAILING_DAYS)
    )
    baseline = recent_days.agg(
        share(F.zeroifnull(F.sum("total_sales")), F.lit(TRAILING_DAYS))
    ).scalar()
    return (
        build_date_range(lines.sparkSession, cutoff, n_days)
        .join(daily_totals, "date", "left")
        .select(
            "date",
            F.zeroifnull("total_sales").alias("actual_sales"),
            baseline.alias("baseline_sales"),
            F.round(model.expected(F.col("date")), 2).alias("forecast_sales"),
        )
    )
