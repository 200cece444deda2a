"""Dashboard datasets and the pre-aggregated tables that avoid rescanning the sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.lines import Period, filter_period
from tillbook.operators.reports import build_dashboard_charts, build_sales_cube
from tillbook.operators.sketches import (
    build_daily_order_sketches,
    estimate_distinct_orders,
)
from tillbook.operators.stock_timeline import refill_plan
from tillbook.sources.parquet_tables import overwrite_table
from tillbook.sources.serving import ServingTables, open_existing


def refresh_dashboard(serving: ServingTables, period: Period = Period()) -> DataFrame:
    """Build the data for every dashboard chart from the current serving tables."""
    open_existing(serving)
    return build_dashboard_charts(serving.sales(), serving.stocks(), period)


def plan_refills(serving: ServingTables) -> DataFrame:
    """Return each month's best sellers and whether they need restocking, based on the current serving tables."""
    open_existing(serving)
    sales = serving.sales().withColumn("sale_date", F.col("date").cast("timestamp_ntz"))
    return refill_plan(sales, serving.stocks().select("product", "stock_quantity"))


def refresh_sales_cube(sales: DataFrame, path: str) -> DataFrame:
    """Overwrite the sales cube, partitioned by grain so that yearly charts never scan daily rows."""
    return overwrite_table(build_sales_cube(sales), path, partitions=["grain"])


def refresh_order_sketches(sales: DataFrame, path: str) -> None:
    """Overwrite the stored daily sketches of order IDs."""
    overwrite_table(build_daily_order_sketches(sales), path)


def estimate_order_counts(
    spark: SparkSession, path: str, period: Period = Period()
) -> DataFrame:
    """Estimate the distinct order count for ``period`` using only the stored daily sketches."""
    return estimate_distinct_orders(filter_period(spark.read.parquet(path), period))
