"""Stock over time: month-end balances, refills and stockouts.

A running total per product would cause skew by putting a best seller's entire history in one task. Instead, totals
are carried forward in a ledger with one row per product and month. Only months in which a threshold may have been
crossed are then evaluated per timestamp, each in its own window partition, after summing lines that share a timestamp.
Lines with a null date are ignored.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.measures import LOW_STOCK_SOLD_RATIO, is_low, revenue
from tillbook.functions.periods import month_index, year_and_month
from tillbook.operators.frames import fits_broadcast, union_all
from tillbook.operators.stock import is_complete_revision, units_by_product
from tillbook.session import materialize


def _build_stock_movements(
    sales: DataFrame, revisions: DataFrame | None = None
) -> DataFrame:
    """Union sales (``units``, ``sales``) and stock revisions (``revised_to``) into events timestamped by ``at``."""
    movements = sales.filter(F.isnotnull("product") & F.isnotnull("sale_date")).select(
        "product",
        F.col("sale_date").alias("at"),
        F.col("quantity_sold").alias("units"),
        "sales",
        F.lit(None).cast("bigint").alias("revised_to"),
    )
    if revisions is not None:
        deduplicated_revisions = (
            revisions.filter(is_complete_revision())
            .groupBy("product", F.col("revised_at").alias("at"))
            .agg(F.max_by("stock_quantity", "revision_id").alias("revised_to"))
        )
        movements = union_all([movements, deduplicated_revisions])
    return movements.withColumn("month_index", month_index("at"))


def _prior_months_window() -> WindowSpec:
    return (
        Window.partitionBy("product")
        .orderBy("month_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_monthly_ledger(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Aggregate movements per listed product and month. ``stock_quantity`` is the value at the start of the month."""
    monthly_totals = movements.groupBy("product", "month_index").agg(
        F.zeroifnull(F.sum("units")).alias("units"),
        F.sum(F.greatest("units", F.lit(0))).alias("units_without_returns"),
        F.max_by("revised_to", F.when(F.isnotnull("revised_to"), F.col("at"))).alias(
            "last_revision"
        ),
        F.min("revised_to").alias("lowest_revision"),
    )
    prior_months = _prior_months_window()
    return (
        monthly_totals.join(stock, "product")
        .withColumns(
            {
                "units_before": F.zeroifnull(F.sum("units").over(prior_months)),
                "stock_quantity": F.coalesce(
                    F.last("last_revision", True).over(prior_months), "stock_quantity"
                ),
            }
        )
        .withColumn("units_to_date", F.col("units_before") + F.col("units"))
        .withColumn(
            "units_at_most", F.col("units_before") + F.col("units_without_returns")
        )
    )


def _compute_running_balances(
    movements: DataFrame, ledger: DataFrame, *measures: Column
) -> DataFrame:
    """Compute ``units_to_date`` and the effective ``stock_quantity`` at each timestamp in the given ledger months."""
    join_keys = ["product", "month_index"]
    opening_balances = materialize(
        ledger.select(*join_keys, "units_before", "stock_quantity")
    )
    if fits_broadcast(opening_balances):
        movements = movements.join(
            F.broadcast(opening_balances), join_keys, "left_semi"
        )
    timestamp_totals = movements.groupBy(*join_keys, "at").agg(
        F.zeroifnull(F.sum("units")).alias("net_units"),
        F.max("revised_to").alias("revised_to"),
        *measures,
    )
    running_window = Window.partitionBy(*join_keys).orderBy("at")
    return timestamp_totals.join(opening_balances, join_keys).withColumns(
        {
            "units_to_date": F.col("units_before")
            + F.sum("net_units").over(running_window),
            "stock_quantity": F.coalesce(
                F.last("revised_to", True).over(running_window), "stock_quantity"
            ),
        }
    )


def refill_plan(
    sales: DataFrame,
    stock: DataFrame,
    n: int = 3,
    threshold: Decimal = LOW_STOCK_SOLD_RATIO,
) -> DataFrame:
    """Return each month's top ``n`` products by units, including ties, and flag those low on stock at month end."""
    rank = F.rank().over(Window.partitionBy("month_index").orderBy(F.desc("units")))
    top_products = (
        _build_monthly_ledger(_build_stock_movements(sales), stock)
        .withColumn("units_rank", rank)
        .filter(F.col("units_rank") <= n)
    )
    return top_products.select(
        *year_and_month(F.col("month_index")),
        "product",
        "units",
        "units_rank",
        (F.col("stock_quantity") - F.col("units_to_date")).alias("remaining"),
        is_low(F.col("units_to_date"), threshold).alias("needs_refill"),
    )


def compute_month_end_stock(
    sales: DataFrame, stock: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute each listed product's month-end stock and units sold for every month in the sales date range."""
    month_range = sales.agg(
        F.sequence(month_index(F.min("sale_date")), month_index(F.max("sale_date")))
    ).scalar()
    month_spine = stock.select("product", month_range.alias("span")).select(
        "product", F.explode("span").alias("month_index")
    )
    ledger = _build_monthly_ledger(
        union_all([_build_stock_movements(sales, revisions), month_spine]), stock
    )
    closing_quantity = F.coalesce("last_revision", "stock_quantity")
    return ledger.filter(F.array_contains(month_range, F.col("month_index"))).select(
        "product",
        *year_and_month(F.col("month_index")),
        closing_quantity.alias("stock_quantity"),
        "units",
        "units_to_date",
        (closing_quantity - F.col("units_to_date")).alias("remaining"),
    )


def find_stockout_times(
    sales: DataFrame, stock: DataFrame, threshold: Decimal = LOW_STOCK_SOLD_RATIO
) -> DataFrame:
    """Find when each product first ran low and first sold out. Later returns do not reset either timestamp."""
    movements = _build_stock_movements(sales)
    max_prior_total = F.max("units_to_date").over(_prior_months_window())

    def may_first_reach_threshold(sold_ratio: Decimal) -> Column:
        return is_low(F.col("units_at_most"), sold_ratio) & ~is_low(
            F.col("highest_close"), sold_ratio
        ).eqNullSafe(True)

    ledger = _build_monthly_ledger(movements, stock).withColumn(
        "highest_close", max_prior_total
    )
    candidate_months = ledger.filter(
        may_first_reach_threshold(threshold) | may_first_reach_threshold(Decimal(1))
    )
    units_to_date = F.col("units_to_date")
    low_stock_at = F.when(is_low(units_to_date, threshold), F.col("at"))
    return (
        _compute_running_balances(movements, candidate_months)
        .groupBy("product", "stock_quantity")
        .agg(
            F.min(low_stock_at).alias("low_at"),
            F.min_by(units_to_date, low_stock_at).alias("units_at_low"),
            F.min(F.when(units_to_date >= F.col("stock_quantity"), F.col("at"))).alias(
                "sold_out_at"
            ),
        )
        .filter(F.isnotnull("low_at"))
    )


def compute_oversold_sales(
    sales: DataFrame, stock: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate, per product and month, sales made while cumulative units sold exceeded the effective stock level."""
    movements = _build_stock_movements(sales, revisions)
    candidate_months = _build_monthly_ledger(movements, stock).filter(
        F.col("units_at_most") > F.least("stock_quantity", "lowest_revision")
    )
    is_sale = F.col("units") > 0
    balances = _compute_running_balances(
        movements,
        candidate_months,
        F.count_if(is_sale).alias("n_lines"),
        F.sum(F.when(is_sale, F.col("units"))).alias("units"),
        F.sum(F.when(is_sale, F.col("sales"))).alias("sales"),
    )
    return (
        balances.filter(
            (F.col("n_lines") > 0) & (F.col("units_to_date") > F.col("stock_quantity"))
        )
        .groupBy("product", *year_and_month(F.col("month_index")))
        .agg(
            F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"), revenue()
        )
    )


def build_refill_schedule(
    sales: DataFrame, stock: DataFrame, threshold: Decimal = LOW_STOCK_SOLD_RATIO
) -> DataFrame:
    """Return the dates on which each product needed a refill, assuming every refill restores its listed stock.

    Each refill depends on the previous one, so a product's sales are reduced in date order. They are pre-aggregated
    by day, which bounds the array size by the number of days in the date range.
    """
    sales_histories = (
        _build_stock_movements(sales)
        .groupBy("product", F.col("at").cast("date").alias("date"))
        .agg(F.sum("units").alias("units"))
        .groupBy("product")
        .agg(F.sort_array(F.collect_list(F.struct("date", "units"))).alias("days"))
        .join(stock.filter(F.col("stock_quantity") > 0), "product")
    )

    def build_state(sold_since_refill: Column, refills: Column) -> Column:
        return F.struct(
            sold_since_refill.cast("bigint").alias("sold"), refills.alias("refills")
        )

    def update_state(state: Column, day: Column) -> Column:
        sold_since_refill = state["sold"] + day["units"]
        refill = F.struct(
            day["date"].alias("refill_date"), sold_since_refill.alias("refill_units")
        )
        refilled_state = build_state(F.lit(0), F.array_append(state["refills"], refill))
        return F.when(is_low(sold_since_refill, threshold), refilled_state).otherwise(
            build_state(sold_since_refill, state["refills"])
        )

    initial_state = build_state(
        F.lit(0),
        F.array().cast("array<struct<refill_date: date, refill_units: bigint>>"),
    )
    refills = F.aggregate("days", initial_state, update_state)["refills"]
    return sales_histories.select(
        "product", F.posexplode(refills).alias("index", "refill")
    ).select("product", (F.col("index") + 1).alias("refill_no"), "refill.*")


def compute_stock_ageing(
    sales: DataFrame, stock: DataFrame, revisions: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Compute the age and unsold units of each delivery in a listed product's stock as of the cutoff.

    Revisions give the cumulative quantity stocked, and a downward revision removes the newest units first (LIFO).
    The units retained from deliveries up to a given time are therefore the minimum stock quantity from then on.
    Sales, including undated ones, consume the oldest units first (FIFO). Opening stock has a null ``received_at``.
    """
    deduplicated_revisions = (
        revisions.filter(
            is_complete_revision() & (F.col("revised_at").cast("date") < cutoff)
        )
        .groupBy("product", F.col("revised_at").alias("received_at"))
        .agg(F.max_by("stock_quantity", "revision_id").alias("stock_quantity"))
        .join(stock, "product", "left_semi")
    )
    product_totals = units_by_product(
        sales.filter(F.isnull("sale_date") | (F.col("sale_date").cast("date") < cutoff))
    )

    latest_first_window = Window.partitionBy("product").orderBy(
        F.desc_nulls_last("received_at")
    )
    last_unit = F.col("last_unit")
    units_before = F.col("units_before")
    return (
        union_all([stock, deduplicated_revisions])
        .withColumn(
            "last_unit",
            F.greatest(F.min("stock_quantity").over(latest_first_window), F.lit(0)),
        )
        .withColumn(
            "units_before", F.lead(last_unit, default=0).over(latest_first_window)
        )
        .filter(last_unit > units_before)
        .join(product_totals, "product", "left")
        .select(
            "product",
            "received_at",
            (last_unit - units_before).alias("units_received"),
            (
                last_unit
                - F.least(F.greatest(units_before, "total_quantity_sold"), last_unit)
            ).alias("units_left"),
            F.datediff(F.lit(cutoff), F.col("received_at").cast("date")).alias(
                "age_days"
            ),
        )
    )
