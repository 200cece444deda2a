"""Revenue, product and price reports over the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import demand, lines, pricing, reports
from tillbook.plans import summaries
from tillbook.session import create_scratch_dir
from tillbook.sources.tables import read_sales_lines, read_table


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines with date, day, month and year columns."""
    return read_sales_lines(spark, data_dir)


# Calendar columns derived from ``sale_date``.
CALENDAR_COLUMNS_SQL = """
sale_date::DATE AS date, day(sale_date)::INT AS day, month(sale_date)::INT AS month, year(sale_date)::INT AS year
"""

CALENDAR_LINES_SQL = f"SELECT *, {CALENDAR_COLUMNS_SQL} FROM sale_history"


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform sales lines to the ``sales`` serving table schema, which drops the time of day."""
    return lines.to_sales_lines(read_table(spark, data_dir, "sale_history"))


SALES_LINES_SQL = f"SELECT * EXCLUDE (sale_date) FROM ({CALENDAR_LINES_SQL})"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales lines to days 1, 15 and 31 of April and December in 2022 and 2023."""
    period = lines.Period(years=[2022, 2023], months=[4, 12], days=[1, 15, 31])
    return lines.filter_period(conform_to_schema(spark, data_dir), period)


PERIOD_LINES_SQL = f"""
SELECT * FROM ({SALES_LINES_SQL}) WHERE year IN (2022, 2023) AND month IN (4, 12) AND day IN (1, 15, 31)
"""


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue."""
    return reports.total_sales(read_sales_lines(spark, data_dir))


TOTAL_SALES_SQL = "SELECT sum(sales)::DECIMAL(28, 2) AS total_sales FROM sale_history"


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day."""
    return reports.daily_sales(read_sales_lines(spark, data_dir))


DAILY_SALES_SQL = f"""
SELECT date, sum(sales)::DECIMAL(28, 2) AS total_sales FROM ({CALENDAR_LINES_SQL}) GROUP BY ALL
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month."""
    return reports.monthly_sales(read_sales_lines(spark, data_dir))


MONTHLY_SALES_SQL = f"""
SELECT year, month, sum(sales)::DECIMAL(28, 2) AS total_sales FROM ({CALENDAR_LINES_SQL}) GROUP BY ALL
"""


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year."""
    return reports.yearly_sales(read_sales_lines(spark, data_dir))


YEARLY_SALES_SQL = f"""
SELECT year, sum(sales)::DECIMAL(28, 2) AS total_sales FROM ({CALENDAR_LINES_SQL}) GROUP BY ALL
"""


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue."""
    return reports.product_revenue_ranking(read_sales_lines(spark, data_dir))


PRODUCT_TOTALS_SQL = """
SELECT product, count(*) AS n_lines, sum(quantity_sold)::BIGINT AS total_quantity_sold,
       sum(sales)::DECIMAL(28, 2) AS total_sales
FROM sale_history
WHERE product IS NOT NULL
GROUP BY product
"""

REVENUE_RANKING_SQL = f"""
SELECT product, total_sales, row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product) AS position
FROM ({PRODUCT_TOTALS_SQL})
"""


def product_units_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold."""
    return reports.product_units_ranking(read_sales_lines(spark, data_dir))


UNITS_RANKING_SQL = f"""
SELECT product, total_quantity_sold, row_number() OVER (ORDER BY total_quantity_sold DESC, product) AS position
FROM ({PRODUCT_TOTALS_SQL})
"""


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue products for each month."""
    return reports.top_products_by_month(read_sales_lines(spark, data_dir))


MONTHLY_PRODUCT_SALES_SQL = f"""
SELECT year, month, product, sum(sales)::DECIMAL(28, 2) AS total_sales
FROM ({CALENDAR_LINES_SQL})
WHERE product IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
GROUP BY ALL
"""

MONTHLY_TOP_PRODUCTS_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY year, month ORDER BY total_sales DESC))::INT AS sales_rank
FROM ({MONTHLY_PRODUCT_SALES_SQL})
QUALIFY sales_rank = 1
"""


def product_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each product's monthly revenue."""
    return reports.product_sales_growth(read_sales_lines(spark, data_dir))


SALES_GROWTH_SQL = f"""
WITH months AS (SELECT *, year * 12 + month AS n FROM ({MONTHLY_PRODUCT_SALES_SQL}))
SELECT now.product, now.year, now.month, now.total_sales,
       m.total_sales AS previous_month_sales, y.total_sales AS previous_year_sales,
       CASE WHEN m.total_sales > 0 THEN (now.total_sales - m.total_sales) / m.total_sales END AS month_growth,
       CASE WHEN y.total_sales > 0 THEN (now.total_sales - y.total_sales) / y.total_sales END AS year_growth
FROM months now
LEFT JOIN months m ON m.product = now.product AND m.n = now.n - 1
LEFT JOIN months y ON y.product = now.product AND y.n = now.n - 12
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of line counts, order counts, units and revenue by period and product."""
    return summaries.refresh_sales_cube(
        read_sales_lines(spark, data_dir), f"{create_scratch_dir(spark)}/cube"
    )


SALES_CUBE_SQL = f"""
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([date, make_date(year, month, 1), make_date(year, 1, 1), NULL]) AS period_start
    FROM ({CALENDAR_LINES_SQL})
)
SELECT grain, period_start, product, count(*) AS n_lines, count(DISTINCT sale_id) AS n_orders,
       sum(quantity_sold)::BIGINT AS total_quantity_sold, sum(sales)::DECIMAL(28, 2) AS total_sales
FROM periods
WHERE date IS NOT NULL OR grain = 'all'
GROUP BY grain, period_start, ROLLUP (product)
HAVING product IS NOT NULL OR grouping(product) = 1
"""


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts per day, month, year and overall from persisted daily sketches."""
    sketch_dir = f"{create_scratch_dir(spark)}/order_sketches"
    summaries.refresh_order_sketches(read_sales_lines(spark, data_dir), sketch_dir)
    return summaries.estimate_order_counts(spark, sketch_dir)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue share."""
    return reports.revenue_concentration(read_sales_lines(spark, data_dir))


ABC_CLASSES_SQL = f"""
SELECT product, total_sales, running / overall AS cumulative_share,
       CASE WHEN running - total_sales < 0.80 * overall THEN 'A'
            WHEN running - total_sales < 0.95 * overall THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (
    SELECT *, sum(total_sales) OVER (ORDER BY total_sales DESC, product) AS running,
           sum(total_sales) OVER () AS overall
    FROM ({PRODUCT_TOTALS_SQL})
    WHERE total_sales > 0
)
"""


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, size and value statistics by month."""
    return reports.order_value_by_month(read_sales_lines(spark, data_dir))


ORDER_VALUES_SQL = """
WITH whole_orders AS (
    SELECT min(sale_date) AS began, count(*) AS size, coalesce(sum(sales), 0) AS value
    FROM sale_history
    GROUP BY sale_id
)
SELECT year(began)::INT AS year, month(began)::INT AS month, count(*) AS n_orders, sum(size)::BIGINT AS n_lines,
       sum(value)::DECIMAL(28, 2) AS total_sales, avg(value) AS mean_value,
       median(value::DOUBLE) AS median_value, max(value)::DECIMAL(28, 2) AS max_value
FROM whole_orders
GROUP BY ALL
"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with its trailing average and flag high and low outliers."""
    return reports.daily_sales_trend(read_sales_lines(spark, data_dir))


DAILY_TREND_SQL = f"""
WITH days AS ({DAILY_SALES_SQL}), filled AS (
    SELECT date, coalesce(total_sales, 0)::DECIMAL(28, 2) AS total_sales
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days)
    LEFT JOIN days USING (date)
), summed AS (
    SELECT *, CASE WHEN count(*) OVER recent = 28 THEN sum(total_sales) OVER recent END AS recent_sales
    FROM filled
    WINDOW recent AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT date, total_sales,
       (sum(total_sales) OVER (PARTITION BY year(date) ORDER BY date))::DECIMAL(28, 2) AS year_to_date,
       recent_sales / 28 AS trailing_mean,
       CASE WHEN recent_sales > 0 AND total_sales * 14 > recent_sales THEN 'high'
            WHEN recent_sales > 0 AND total_sales * 56 < recent_sales THEN 'low'
       END AS flag
FROM summed
"""


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units bought, units returned, refunds and return rate per product."""
    return reports.return_rates(read_table(spark, data_dir, "sale_history"))


RETURN_RATES_SQL = """
SELECT product, coalesce(sum(quantity_sold) FILTER (quantity_sold > 0), 0)::BIGINT AS units_bought,
       coalesce(-sum(quantity_sold) FILTER (quantity_sold < 0), 0)::BIGINT AS units_returned,
       coalesce(-sum(sales) FILTER (quantity_sold < 0), 0)::DECIMAL(28, 2) AS refunds,
       units_returned / nullif(units_bought, 0) AS return_rate
FROM sale_history
WHERE product IS NOT NULL
GROUP BY product
"""


def trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, units and revenue by weekday and hour."""
    return reports.aggregate_by_weekday_and_hour(
        read_table(spark, data_dir, "sale_history")
    )


TRADING_HOURS_SQL = """
SELECT isodow(sale_date)::INT AS weekday, hour(sale_date)::INT AS hour, count(*) AS n_lines,
       sum(quantity_sold)::BIGINT AS total_quantity_sold, sum(sales)::DECIMAL(28, 2) AS total_sales
FROM sale_history
WHERE sale_date IS NOT NULL
GROUP BY ALL
"""


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's units sold by month of the year and identify its peak month."""
    return demand.compute_product_seasonality(read_sales_lines(spark, data_dir))


SEASONALITY_SQL = f"""
WITH months AS (
    SELECT product, month, sum(quantity_sold)::BIGINT AS units
    FROM ({CALENDAR_LINES_SQL})
    WHERE product IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT product, [coalesce(by_month[month], 0) FOR month IN range(1, 13)] AS units
    FROM (SELECT product, map(list(month), list(units)) AS by_month FROM months GROUP BY product)
)
SELECT product, {", ".join(f"units[{month}] AS units_{month:02}" for month in range(1, 13))},
       list_position(units, list_max(units)) AS peak_month
FROM years
"""


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's current daily demand by exponential smoothing over its full history."""
    return demand.compute_smoothed_demand(read_sales_lines(spark, data_dir))


SMOOTHED_DEMAND_SQL = f"""
WITH days AS (
    SELECT product, date, sum(quantity_sold) AS units FROM ({CALENDAR_LINES_SQL}) GROUP BY ALL
), spans AS (
    SELECT product, unnest(generate_series(min(date), (SELECT max(date) FROM days), INTERVAL 1 DAY))::DATE AS date
    FROM days
    WHERE product IS NOT NULL
    GROUP BY product
), series AS (
    SELECT product, list(greatest(units, 0)::DOUBLE ORDER BY date) AS units
    FROM spans LEFT JOIN days USING (product, date)
    GROUP BY product
)
SELECT product, len(units)::INT AS n_days,
       list_reduce(units, lambda level, sold: 0.02 * sold + 0.98 * level, list_avg(units)) AS daily_demand
FROM series
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose price is an outlier relative to the product's median price."""
    return pricing.find_price_outliers(read_table(spark, data_dir, "sale_history"))


MEDIAN_PRICES_SQL = """
SELECT product, list(each_price ORDER BY each_price)[(count(*) + 1) // 2] AS usual_price
FROM sale_history
WHERE each_price > 0
GROUP BY product
"""

PRICE_OUTLIERS_SQL = f"""
SELECT * FROM sale_history JOIN ({MEDIAN_PRICES_SQL}) USING (product)
WHERE each_price > 3 * usual_price OR 3 * each_price < usual_price
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from monthly sales."""
    return pricing.estimate_price_elasticity(read_sales_lines(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH points AS (
    SELECT product, year, month, sum(quantity_sold) AS units, (sum(sales) * 100)::HUGEINT AS cents
    FROM ({CALENDAR_LINES_SQL})
    WHERE date IS NOT NULL AND quantity_sold > 0 AND sales > 0
    GROUP BY ALL
), fits AS (
    SELECT product, count(*)::INT AS n_months, regr_slope(ln(units), ln(cents / units)) AS slope
    FROM points
    GROUP BY product
)
SELECT product, n_months, CASE WHEN abs(slope) <= 0.000001 THEN 0 ELSE slope END AS elasticity
FROM fits
WHERE n_months >= 12 AND product IN (
    SELECT product FROM points a JOIN points b USING (product)
    WHERE 100 * a.cents * b.units >= 101 * b.cents * a.units
)
"""
