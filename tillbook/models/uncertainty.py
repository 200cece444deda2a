"""Demand forecast uncertainty, estimated by backtesting on historical months."""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.periods import month_index_to_date, date_to_month_index
from tillbook.models.product_demand import DemandHistory, expected_units

# Products forecast to sell fewer units than this are treated as slow movers.
_SLOW_MOVER_THRESHOLD = 10

# Variance floor: demand is at least as variable as a Poisson count with a 10% error in its mean.
_MIN_POISSON_DISPERSION = 1.0
_MIN_DRIFT = 0.01

# Floor on the mean, since a product with a zero forecast may still sell.
_MIN_EXPECTED_UNITS = 0.1


@dataclass(frozen=True)
class DemandDistribution:
    """A log-logistic demand distribution with squared coefficient of variation ``chance / mean + drift``."""

    chance: float
    drift: float

    def _location_and_scale(self, expected: Column) -> tuple[Column, Column]:
        mean = F.greatest(expected, F.lit(_MIN_EXPECTED_UNITS))
        log_variance = F.log1p(self.chance / mean + self.drift)
        return F.ln(mean) - log_variance / 2, F.sqrt(3 * log_variance) / math.pi

    def chance_of_at_least(self, units: Column, expected: Column) -> Column:
        location, scale = self._location_and_scale(expected)
        return 1 / (1 + F.exp((F.ln(units - 0.5) - location) / scale))

    def quantile(self, q: float, expected: Column) -> Column:
        location, scale = self._location_and_scale(expected)
        return F.exp(location + scale * math.log(q / (1 - q)))


def fit_demand_distribution(
    history: DemandHistory, cutoff: dt.date, n_months: int, summed: bool
) -> DemandDistribution:
    """Fit the distribution to forecast errors over the last ``n_months`` before the cutoff, monthly or ``summed``.

    Dispersion (``chance``) is estimated from slow movers, and popularity ``drift`` from fast movers' residual variance.
    """
    forecast = expected_units(
        history, month_index_to_date(date_to_month_index(cutoff) - n_months), n_months
    )
    backtest = forecast.join(history.months, ["product", "month_index"], "left")
    if summed:
        backtest = backtest.groupBy("product").agg(
            F.sum("expected").alias("expected"), F.sum("units").alias("units")
        )

    # Treat net returns as zero demand. Use Poisson deviance so that a bulk order counts in full without
    # dominating all other months, as it would with squared error.
    expected = F.col("expected")
    units = F.greatest("units", F.lit(0))
    deviance = 2 * (F.zeroifnull(units * F.ln(units / expected)) - (units - expected))
    is_slow_mover = expected < _SLOW_MOVER_THRESHOLD
    metrics = [
        F.when(is_slow_mover, deviance),
        F.when(~is_slow_mover, deviance / expected),
        F.when(~is_slow_mover, 1 / expected),
    ]
    error_stats = backtest.filter(expected >= 1).agg(
        *[F.zeroifnull(F.avg(metric)) for metric in metrics]
    )
    slow_dispersion, fast_relative_variance, fast_inverse_mean = error_stats.first()
    dispersion = max(slow_dispersion, _MIN_POISSON_DISPERSION)
    drift = max(fast_relative_variance - dispersion * fast_inverse_mean, _MIN_DRIFT)
    return DemandDistribution(round(dispersion, 4), round(drift, 4))
