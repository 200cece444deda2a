"""Revenue reports over sales lines with calendar columns. Apply ``filter_period`` first to restrict the period.

Revenue is always the recorded amount, never quantity times price. Undated lines are included wherever no date is
required, and form a null group in the per-period reports so that those reconcile with the total.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    line_count,
    revenue,
    share,
    rollup_totals,
    units_sold,
)
from tillbook.functions.periods import GRAINS, period_start
from tillbook.operators.frames import broadcast_if_small, join_null_safe, union_all
from tillbook.operators.lines import Period, filter_period
from tillbook.operators.ordering import (
    compute_exact_quantiles,
    with_row_number,
    with_running_totals,
)
from tillbook.schemas import REVENUE
from tillbook.session import materialize

TRAILING_DAYS = 28

# For each grain of the cube, the column that counts lines whose order has already appeared in the same period.
_REPEAT_COLUMNS = {grain: f"{grain}_repeats" for grain in GRAINS}


def total_sales(lines: DataFrame) -> DataFrame:
    return lines.agg(revenue())


def daily_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy("date").agg(revenue())


def monthly_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy("year", "month").agg(revenue())


def yearly_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy("year").agg(revenue())


def aggregate_by_product(lines: DataFrame, *measures: Column) -> DataFrame:
    """Compute the given aggregates per product, excluding lines with a null product."""
    return lines.filter(F.isnotnull("product")).groupBy("product").agg(*measures)


def _rank_by_measure(totals: DataFrame, measure: str, n: int | None) -> DataFrame:
    sort_keys = [F.desc_nulls_last(measure), F.asc("product")]
    return with_row_number(
        totals if n is None else totals.orderBy(*sort_keys).limit(n), sort_keys
    )


def product_revenue_ranking(lines: DataFrame, n: int | None = None) -> DataFrame:
    """Rank all products, or the top ``n``, by descending revenue. Ties are broken by ascending name."""
    return _rank_by_measure(aggregate_by_product(lines, revenue()), "total_sales", n)


def product_units_ranking(lines: DataFrame, n: int | None = None) -> DataFrame:
    """Rank all products, or the top ``n``, by descending units sold. Ties are broken by ascending name."""
    return _rank_by_measure(
        aggregate_by_product(lines, units_sold()), "total_quantity_sold", n
    )


def aggregate_monthly_product_sales(lines: DataFrame) -> DataFrame:
    """Sum revenue per month and product, excluding lines with a null product, date or amount."""
    is_complete = F.isnotnull("product") & F.isnotnull("date") & F.isnotnull("sales")
    return lines.filter(is_complete).groupBy("year", "month", "product").agg(revenue())


def get_monthly_top_products(totals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products per month from :func:`aggregate_monthly_product_sales`, including ties.

    Spark applies the rank limit before the shuffle, so a month's task receives only each partition's top rows.
    """
    rank = F.rank().over(
        Window.partitionBy("year", "month").orderBy(F.desc("total_sales"))
    )
    return totals.withColumn("sales_rank", rank).filter(F.col("sales_rank") <= n)


def top_products_by_month(lines: DataFrame, n: int = 1) -> DataFrame:
    return get_monthly_top_products(aggregate_monthly_product_sales(lines), n)


def product_sales_growth(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth of each product's monthly revenue."""
    product_window = Window.partitionBy("product").orderBy("month_index")

    def get_sales_months_ago(n: int) -> Column:
        return F.first("total_sales").over(product_window.rangeBetween(-n, -n))

    def compute_growth(prior_sales: Column) -> Column:
        return F.when(
            prior_sales > 0, share(F.col("total_sales") - prior_sales, prior_sales)
        )

    return (
        aggregate_monthly_product_sales(lines)
        .select("product", "year", "month", "total_sales")
        .withColumn("month_index", F.col("year") * 12 + F.col("month"))
        .withColumns(
            {
                "previous_month_sales": get_sales_months_ago(1),
                "previous_year_sales": get_sales_months_ago(12),
            }
        )
        .withColumn("month_growth", compute_growth(F.col("previous_month_sales")))
        .withColumn("year_growth", compute_growth(F.col("previous_year_sales")))
        .drop("month_index")
    )


def revenue_concentration(
    lines: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by the cumulative share of higher-ranked products."""
    totals = aggregate_by_product(lines, revenue()).filter(F.col("total_sales") > 0)
    cumulative = with_running_totals(
        totals, ["total_sales"], order=[F.desc("total_sales"), "product"]
    )
    running_total = F.col("running_total_sales").cast(REVENUE)
    grand_total = F.col("overall_total_sales").cast(REVENUE)
    prior_total = running_total - F.col("total_sales")
    abc_class = (
        F.when(prior_total < grand_total * a_share, "A")
        .when(prior_total < grand_total * b_share, "B")
        .otherwise("C")
    )
    return cumulative.select(
        "product",
        "total_sales",
        share(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def order_value_by_month(lines: DataFrame) -> DataFrame:
    """Compute monthly order count, size and value, assigning each order to the month of its earliest dated line."""
    orders = lines.groupBy("sale_id").agg(
        F.min("date").alias("date"),
        line_count(),
        F.zeroifnull(F.sum("sales")).alias("value"),
    )
    value_counts = orders.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "value"
    ).agg(
        F.count("*").alias("n"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("value").alias("sales"),
    )
    return compute_exact_quantiles(
        value_counts,
        by=["year", "month"],
        quantiles={"median_value": 0.5},
        also=[
            F.sum("n").alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            revenue(),
            share(F.sum("sales"), F.sum("n")).alias("mean_value"),
            F.max("value").cast(REVENUE).alias("max_value"),
        ],
    ).select(
        "year",
        "month",
        "n_orders",
        "n_lines",
        "total_sales",
        "mean_value",
        "median_value",
        "max_value",
    )


def daily_sales_trend(
    lines: DataFrame, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute daily and year-to-date revenue, flagging days over twice or under half the trailing mean."""
    daily_totals = materialize(daily_sales(lines.filter(F.isnotnull("date"))))
    date_spine = daily_totals.agg(
        F.sequence(F.min("date"), F.max("date")).alias("dates")
    ).select(F.posexplode("dates").alias("day_number", "date"))
    # Fan out each day's revenue to its own date and to every later date whose trailing window includes it.
    exploded = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days)))
    )
    window_totals = exploded.groupBy(F.date_add("date", "age").alias("date")).agg(
        F.sum(F.when(F.col("age") == 0, F.col("total_sales"))).alias("own"),
        F.sum(F.when(F.col("age") > 0, F.col("total_sales"))).alias("trailing"),
    )
    total = F.zeroifnull("own").cast(REVENUE)
    trailing_sum = F.when(
        F.col("day_number") >= trailing_days, F.zeroifnull("trailing").cast(REVENUE)
    )
    flag = F.when(total * trailing_days > trailing_sum * 2, "high").when(
        total * trailing_days * 2 < trailing_sum, "low"
    )
    year_to_date = F.sum(total).over(Window.partitionBy(F.year("date")).orderBy("date"))
    return date_spine.join(window_totals, "date", "left").select(
        "date",
        total.alias("total_sales"),
        year_to_date.cast(REVENUE).alias("year_to_date"),
        share(trailing_sum, F.lit(trailing_days)).alias("trailing_mean"),
        F.when(trailing_sum > 0, flag).alias("flag"),
    )


def return_rates(lines: DataFrame) -> DataFrame:
    """Break each product's net units into units bought and returned, with its refunds and return rate."""
    quantity = F.col("quantity_sold")
    units_bought = F.sum(F.greatest(quantity, F.lit(0)))
    units_returned = F.sum(F.greatest(-quantity, F.lit(0)))
    return aggregate_by_product(
        lines,
        units_bought.alias("units_bought"),
        units_returned.alias("units_returned"),
        F.zeroifnull(revenue(F.when(quantity < 0, -F.col("sales")))).alias("refunds"),
        share(units_returned, units_bought).alias("return_rate"),
    )


def aggregate_by_weekday_and_hour(sales: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by ``weekday`` (1 is Monday) and ``hour`` to show peak trading hours.

    Requires the time of day, so the input must be prepared sales or the backup rather than the serving table.
    """
    group_keys = [
        (F.weekday("sale_date") + 1).alias("weekday"),
        F.hour("sale_date").alias("hour"),
    ]
    return (
        sales.filter(F.isnotnull("sale_date"))
        .groupBy(*group_keys)
        .agg(line_count(), units_sold(), revenue())
    )


def _expand_product_rollup(lines: DataFrame) -> DataFrame:
    """Emit each line under its product, if non-null, and again under null for the all-products rollup."""
    return lines.filter(F.isnotnull("product")).unionByName(
        lines.withColumn("product", F.lit(None))
    )


def _count_repeats_within_days(lines: DataFrame) -> DataFrame:
    """Count each order's lines beyond the first on each day. These are repeats at every grain."""
    order_days = (
        _expand_product_rollup(lines)
        .groupBy("sale_id", "product", "date")
        .agg(line_count())
    )
    n_repeats = F.col("n_lines") - 1
    return order_days.filter(n_repeats > 0).select(
        "product", "date", *map(n_repeats.alias, _REPEAT_COLUMNS.values())
    )


def _count_repeats_across_days(lines: DataFrame) -> DataFrame:
    """Count an order's first line of a day as a repeat at each grain where its previous date is in the same period."""
    # Map null dates to an out-of-range sentinel so that undated lines count as a separate day.
    epoch_day = F.coalesce(F.unix_date("date"), F.lit(2**31))
    orders = lines.groupBy("sale_id").agg(
        (F.min(epoch_day) < F.max(epoch_day)).alias("spans_days")
    )
    multi_day_orders = broadcast_if_small(orders.filter("spans_days").select("sale_id"))
    multi_day_lines = join_null_safe(
        lines.select("sale_id", "product", "date"),
        multi_day_orders,
        ["sale_id"],
        "left_semi",
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("sale_id", "product").orderBy(F.asc_nulls_last("date"))
    )
    repeats = [
        period_start(F.col("earlier"), grain)
        .eqNullSafe(period_start(F.col("date"), grain))
        .cast("bigint")
        .alias(name)
        for grain, name in _REPEAT_COLUMNS.items()
    ]
    order_days = (
        _expand_product_rollup(multi_day_lines)
        .distinct()
        .withColumn("earlier", previous_date)
    )
    return order_days.filter(F.isnotnull("earlier")).select("product", "date", *repeats)


def build_sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units and revenue by day, month, year and overall, per product and for all (null).

    A period's distinct order count is its line count minus the lines that repeat an order, and both are additive
    across days. This lets amounts be pre-aggregated before the shuffle and order ids be shuffled without them.
    ``lines`` is scanned several times and must not change between scans.
    """
    amounts = lines.select(
        "product", "date", F.lit(1).alias("n_lines"), "quantity_sold", "sales"
    )
    counts = [
        F.sum(name).alias(name) for name in ("n_lines", *_REPEAT_COLUMNS.values())
    ]
    daily_totals = (
        union_all(
            [
                _expand_product_rollup(amounts),
                _count_repeats_within_days(lines),
                _count_repeats_across_days(lines),
            ]
        )
        .groupBy("product", "date")
        .agg(units_sold(), revenue(), *counts)
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("date"), grain).alias("period_start"),
            (F.col("n_lines") - F.zeroifnull(name)).alias("n_orders"),
        )
        for grain, name in _REPEAT_COLUMNS.items()
    ]
    # One row per product and day limits skew, and after partitioning by product no grain needs another shuffle.
    grain_rows = (
        daily_totals.repartition("product")
        .select(
            "product",
            "n_lines",
            "total_quantity_sold",
            "total_sales",
            F.inline(F.array(*periods)),
        )
        .filter(F.isnotnull("period_start") | (F.col("grain") == "all"))
    )
    is_day = F.col("grain") == "day"
    return (
        grain_rows.filter(~is_day)
        .groupBy("grain", "period_start", "product")
        .agg(*rollup_totals(), F.sum("n_orders").alias("n_orders"))
        .unionByName(grain_rows.filter(is_day))
        .select(
            "grain",
            "period_start",
            "product",
            "n_lines",
            "n_orders",
            "total_quantity_sold",
            "total_sales",
        )
    )


def build_dashboard_charts(
    lines: DataFrame, stocks: DataFrame, period: Period = Period()
) -> DataFrame:
    """Build the data for the four dashboard charts. The period filter does not apply to the stock chart."""
    totals = materialize(
        filter_period(lines, period).groupBy("product").agg(revenue(), units_sold())
    )
    product_totals = totals.filter(F.isnotnull("product"))
    charts = {
        "total_sales": totals.agg(revenue("total_sales")),
        "sales_by_product": product_totals.select("product", "total_sales"),
        "units_by_product": product_totals.select("product", "total_quantity_sold"),
        "stock": stocks,
    }
    chart_data = union_all(
        [df.withColumn("chart", F.lit(name)) for name, df in charts.items()]
    )
    return chart_data.select(
        "chart", "product", "total_sales", "total_quantity_sold", "stock_quantity"
    )
