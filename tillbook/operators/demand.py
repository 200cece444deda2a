"""Product seasonality and demand estimates from dated sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = range(1, 13)


def filter_dated_product_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.isnotnull("product") & F.isnotnull("date"))


def sum_units_by_month_of_year(lines: DataFrame) -> DataFrame:
    """Sum each product's units across all years into ``monthly_units``, a January-to-December array."""
    month_sums = [
        F.sum(F.when(F.col("month") == month, F.col("quantity_sold")).otherwise(0))
        for month in MONTHS
    ]
    return (
        filter_dated_product_lines(lines)
        .groupBy("product")
        .agg(F.array(*month_sums).alias("monthly_units"))
    )


def compute_product_seasonality(lines: DataFrame) -> DataFrame:
    """Return each product's units in twelve monthly columns, plus its peak month (the earliest on a tie)."""
    units = F.col("monthly_units")
    return sum_units_by_month_of_year(lines).select(
        "product",
        *[units[month - 1].alias(f"units_{month:02}") for month in MONTHS],
        F.array_position(units, F.array_max(units)).cast("int").alias("peak_month"),
    )


def compute_smoothed_demand(lines: DataFrame, smoothing: float = 0.02) -> DataFrame:
    """Estimate each product's daily demand as of the latest sales date, using simple exponential smoothing.

    The level is initialized to the mean of the product's series, and days with net returns count as zero demand.
    The recurrence unrolls to a weighted sum in which days without sales add nothing, so no dense series is built.
    """
    lines_with_age = lines.withColumn(
        "age", F.datediff(lines.agg(F.max("date")).scalar(), "date")
    )
    daily = (
        filter_dated_product_lines(lines_with_age)
        .groupBy("product", "age")
        .agg(F.greatest(F.sum("quantity_sold"), F.lit(0)).alias("units"))
    )
    n_days, decay = F.max("age") + 1, 1 - smoothing
    initial_term = F.sum("units") / n_days * F.pow(decay, n_days)
    weighted_sum = smoothing * F.sum(F.col("units") * F.pow(decay, "age"))
    return daily.groupBy("product").agg(
        n_days.alias("n_days"), (initial_term + weighted_sum).alias("daily_demand")
    )
