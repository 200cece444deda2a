"""Business measures shared by reports, serving tables and streaming jobs."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import REVENUE

# A product is low on stock once this fraction of its stock has been sold.
LOW_STOCK_SOLD_RATIO = Decimal("0.9")


def revenue(amount: Column | str = "sales") -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(REVENUE).alias("total_sales")


def units_sold(quantity: Column | str = "quantity_sold") -> Column:
    """Return total units sold, net of returns."""
    return F.sum(quantity).alias("total_quantity_sold")


def line_count() -> Column:
    return F.count("*").alias("n_lines")


def rollup_totals() -> list[Column]:
    """Roll up pre-aggregated line counts, units and revenue."""
    return [
        F.sum("n_lines").alias("n_lines"),
        units_sold("total_quantity_sold"),
        revenue("total_sales"),
    ]


def is_low(units: Column, threshold: Decimal = LOW_STOCK_SOLD_RATIO) -> Column:
    """Return whether ``units`` is at least ``threshold * stock_quantity``, using exact decimal arithmetic."""
    return units >= F.col("stock_quantity") * F.lit(Decimal(str(threshold)))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
