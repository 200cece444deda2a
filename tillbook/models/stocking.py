"""Inventory planning based on the demand forecast and its estimated uncertainty."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import LOW_STOCK_SOLD_RATIO, is_low
from tillbook.functions.periods import date_to_month_index, year_and_month
from tillbook.models.product_demand import (
    expected_units,
    get_first_full_month_index,
    validate_month_start,
    summarize_demand,
)
from tillbook.models.uncertainty import fit_demand_distribution
from tillbook.operators.frames import union_all
from tillbook.operators.reports import aggregate_by_product
from tillbook.operators.stock import is_complete_revision, agg_latest_revision


def estimate_low_stock_risk(
    lines: DataFrame,
    stock: DataFrame,
    cutoff: dt.date,
    n_months: int = 6,
    threshold: Decimal = LOW_STOCK_SOLD_RATIO,
) -> DataFrame:
    """Estimate the ``risk`` of low stock after ``n_months`` for stocked products that are not low at the cutoff.

    The risk is the probability that demand reaches the low-stock threshold, estimated only from lines before the
    cutoff. ``became_low`` is the observed outcome, limited to the period the data covers.
    """
    validate_month_start(cutoff)
    history = summarize_demand(lines)
    first_month = date_to_month_index(cutoff)
    sold = aggregate_by_product(
        history.months.filter(F.col("month_index") < first_month + n_months),
        F.sum(F.when(F.col("month_index") < first_month, F.col("units"))).alias(
            "by_cutoff"
        ),
        F.sum("units").alias("by_horizon"),
    )
    demand = aggregate_by_product(
        expected_units(history, cutoff, n_months),
        F.round(F.sum("expected"), 4).alias("expected"),
    )
    distribution = fit_demand_distribution(history, cutoff, n_months, summed=True)
    units_to_threshold = (
        F.ceil(F.col("stock_quantity") * threshold) - F.col("by_cutoff")
    ).cast("double")
    return (
        stock.filter(F.col("stock_quantity") > 0)
        .join(sold, "product", "left")
        .join(demand, "product", "left")
        .fillna(0)
        .filter(~is_low(F.col("by_cutoff"), threshold))
        .select(
            "product",
            (F.col("stock_quantity") - F.col("by_cutoff")).alias("remaining"),
            is_low(F.col("by_horizon"), threshold).alias("became_low"),
            distribution.chance_of_at_least(
                units_to_threshold, F.col("expected")
            ).alias("risk"),
        )
    )


def _compute_stock_on_hand(
    lines: DataFrame, stock: DataFrame, revisions: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return effective stock minus units sold before ``as_of``, for every product ever stocked, revised or sold."""
    effective_revisions = revisions.filter(
        is_complete_revision() & (F.col("revised_at").cast("date") < as_of)
    )
    prior_quantity = F.when(
        F.isnull("date") | (F.col("date") < as_of), F.col("quantity_sold")
    )
    sold = aggregate_by_product(lines, F.sum(prior_quantity).alias("sold"))
    on_hand = F.greatest(
        agg_latest_revision()["stock_quantity"] - F.zeroifnull(F.sum("sold")), F.lit(0)
    )
    return aggregate_by_product(
        union_all([stock, effective_revisions, revisions.select("product"), sold]),
        on_hand.alias("on_hand"),
    )


def optimize_stock_levels(
    lines: DataFrame,
    stock: DataFrame,
    revisions: DataFrame,
    as_of: dt.date,
    n_months: int = 12,
    shortage_cost: float = 4.0,
) -> DataFrame:
    """Compute monthly stock targets and order quantities per product from ``as_of`` onwards (newsvendor model).

    ``shortage_cost`` is the cost of a lost sale relative to the cost of holding one unit for a month.
    ``recommended_stock`` is the demand quantile ``shortage_cost / (shortage_cost + 1)``, which minimizes expected
    total cost. Starting from stock on hand and assuming sales match the forecast, ``order_units`` is the quantity
    needed to reach that target and ``excess_units`` is the surplus above it.

    The plan covers every product ever stocked, revised or sold. Products with no prior sales need no stock, so
    all of their stock is excess.
    """
    history = summarize_demand(lines.filter(F.col("date") < as_of))
    distribution = fit_demand_distribution(history, as_of, n_months, summed=False)
    expected = F.col("expected")
    recommended = F.col("recommended_stock")
    target_level = F.round(
        distribution.quantile(shortage_cost / (shortage_cost + 1), expected)
    ).cast("bigint")

    window = Window.partitionBy("product").orderBy("month_index")
    prior_demand = F.round(F.sum(expected).over(window) - expected).cast("bigint")
    first_month = get_first_full_month_index(as_of)
    return (
        _compute_stock_on_hand(lines, stock, revisions, as_of)
        .withColumn(
            "month_index",
            F.explode(
                F.sequence(F.lit(first_month), F.lit(first_month + n_months - 1))
            ),
        )
        .join(
            expected_units(history, as_of, n_months), ["product", "month_index"], "left"
        )
        .fillna(0, ["expected"])
        .withColumn("recommended_stock", target_level)
        .withColumn("shortfall", recommended + prior_demand - F.col("on_hand"))
        .withColumn("ordered", F.greatest(F.max("shortfall").over(window), F.lit(0)))
        .select(
            "product",
            *year_and_month(F.col("month_index")),
            expected.alias("expected_units"),
            recommended,
            (F.col("ordered") - F.lag("ordered", default=0).over(window)).alias(
                "order_units"
            ),
            (F.col("ordered") - F.col("shortfall")).alias("excess_units"),
        )
    )
