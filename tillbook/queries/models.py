"""Model forecasts, scores and recommendations. Queries with a training cutoff also return the actuals after it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    anomalies,
    product_demand,
    recommendations,
    segments,
    stocking,
    trading_calendar,
)
from tillbook.session import create_scratch_dir
from tillbook.sources.backup import Backup
from tillbook.sources.tables import read_sales_lines, read_table
from tillbook.streaming.ingest import keep_backup
from tillbook.streaming.replay import split_by_arrival_time, replay

LAST_QUARTER_START = dt.date(2023, 10, 1)
LAST_HALF_YEAR_START = dt.date(2023, 7, 1)
NEXT_YEAR_START = dt.date(2024, 1, 1)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly units per product for Q4 2023, training on earlier data."""
    return product_demand.forecast_demand(
        read_sales_lines(spark, data_dir), LAST_QUARTER_START
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for Q4 2023, training on earlier data."""
    return trading_calendar.forecast_daily_revenue(
        read_sales_lines(spark, data_dir), LAST_QUARTER_START, n_days=92
    )


def low_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability, as of mid-2023, that each product will be low on stock by year end."""
    stock = read_table(spark, data_dir, "opening_stock")
    return stocking.estimate_low_stock_risk(
        read_sales_lines(spark, data_dir), stock, LAST_HALF_YEAR_START
    )


def optimal_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target stock level and order quantity per product for each month of 2024."""
    stock = read_table(spark, data_dir, "opening_stock")
    revisions = read_table(spark, data_dir, "stock_revisions")
    return stocking.optimize_stock_levels(
        read_sales_lines(spark, data_dir), stock, revisions, NEXT_YEAR_START
    )


def seasonal_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by sales seasonality."""
    return segments.segment_by_seasonality(read_sales_lines(spark, data_dir))


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommendations per product, trained up to mid-2023 and backtested on later orders."""
    return recommendations.backtest_recommendations(
        read_sales_lines(spark, data_dir), LAST_HALF_YEAR_START
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order in a backup of the checkout messages for till errors or abuse, and give the main reason."""
    message_batches = split_by_arrival_time(
        read_table(spark, data_dir, "sale_messages")
    )
    backup = replay(
        keep_backup,
        message_batches,
        backup=Backup(f"{create_scratch_dir(spark)}/backup"),
    )
    return anomalies.detect_anomalous_orders(backup.read(spark))
