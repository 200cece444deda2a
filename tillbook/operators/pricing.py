"""Median prices, price outliers, overstock valuation and price elasticity of demand."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import revenue, share
from tillbook.operators.demand import filter_dated_product_lines
from tillbook.operators.frames import broadcast_if_small
from tillbook.operators.ordering import compute_exact_quantiles
from tillbook.operators.stock import days_of_cover
from tillbook.schemas import REVENUE

# Slopes this close to zero are floating-point noise.
_ZERO_SLOPE_TOLERANCE = 1e-6


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's ``usual_price``, the exact lower median of its positive prices."""
    counts = (
        sales.filter(F.isnotnull("product") & (F.col("each_price") > 0))
        .groupBy("product", F.col("each_price").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return compute_exact_quantiles(
        counts, ["product"], {"usual_price": 0.5}, interpolate=False
    )


def find_price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median price."""
    price = F.col("each_price")
    median_price = F.col("usual_price")
    return (
        sales.join(broadcast_if_small(compute_median_prices(sales)), "product")
        .filter((price > median_price * factor) | (price * factor < median_price))
        .select(*sales.columns, "usual_price")
    )


def compute_overstock_value(
    lines: DataFrame, stock: DataFrame, horizon_days: int = 365
) -> DataFrame:
    """Compute the units and value of stock left after ``horizon_days`` at the trailing period's sales rate.

    ``surplus_value`` uses the product's median price, and is null if the product never had a positive price.
    """
    surplus = F.col("remaining") - F.greatest("recent_units", F.lit(0))
    return (
        days_of_cover(lines, stock, horizon_days)
        .select("product", "last_sold", surplus.alias("surplus_units"))
        .filter(F.col("surplus_units") > 0)
        .join(compute_median_prices(lines), "product", "left")
        .withColumn(
            "surplus_value",
            (F.col("surplus_units") * F.col("usual_price")).cast(REVENUE),
        )
    )


def estimate_price_elasticity(
    lines: DataFrame, min_months: int = 12, min_price_ratio: Decimal = Decimal("1.01")
) -> DataFrame:
    """Estimate each product's elasticity as the least-squares slope of log monthly units on log average price.

    A product needs at least ``min_months`` with sales, and a maximum monthly price at least ``min_price_ratio``
    times its minimum. Returns and free items are excluded.
    """
    monthly_sales = (
        filter_dated_product_lines(lines)
        .filter((F.col("quantity_sold") > 0) & (F.col("sales") > 0))
        .groupBy("product", "year", "month")
        .agg(F.sum("quantity_sold").alias("units"), revenue())
        .withColumn("price", share(F.col("total_sales"), F.col("units")))
    )
    price_point = F.struct("price", "total_sales", "units")
    regressions = monthly_sales.groupBy("product").agg(
        F.count("*").cast("int").alias("n_months"),
        F.regr_slope(F.ln("units"), F.ln("price")).alias("slope"),
        F.max(price_point).alias("dearest"),
        F.min(price_point).alias("cheapest"),
    )
    # Cross-multiply to compare the two average prices exactly.
    price_varies = (
        F.col("dearest.total_sales") * F.col("cheapest.units")
        >= F.col("cheapest.total_sales") * F.col("dearest.units") * min_price_ratio
    )
    elasticity = F.when(F.abs("slope") <= _ZERO_SLOPE_TOLERANCE, 0.0).otherwise(
        F.col("slope")
    )
    return regressions.filter((F.col("n_months") >= min_months) & price_varies).select(
        "product", "n_months", elasticity.alias("elasticity")
    )
