"""Stock level queries over the sales history, the stock list and its revisions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import matching, pricing, stock, stock_timeline
from tillbook.plans import maintenance, preparation
from tillbook.queries.reports import (
    CALENDAR_LINES_SQL,
    PRODUCT_TOTALS_SQL,
    MEDIAN_PRICES_SQL,
)
from tillbook.schemas import STOCK_HEADERS
from tillbook.session import create_scratch_dir
from tillbook.sources import csv_files
from tillbook.sources.tables import export_csv, read_sales_lines, read_table


def _read_sales_and_stock(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_sales_lines(spark, data_dir), read_table(
        spark, data_dir, "opening_stock"
    )


def _read_stock_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_revisions")


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold and opening stock for each product."""
    return stock.compute_stock_position(*_read_sales_and_stock(spark, data_dir))


STOCK_POSITION_SQL = """
SELECT product, stock_quantity, sum(quantity_sold)::BIGINT AS total_quantity_sold
FROM sale_history JOIN opening_stock USING (product)
GROUP BY ALL
"""


def join_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales line quantities with opening stock on product."""
    sales_df, stock_df = _read_sales_and_stock(spark, data_dir)
    return stock.join_stock(
        sales_df.select("product", "quantity_sold"), stock.validate_stock_list(stock_df)
    )


STOCKED_LINES_SQL = """
SELECT product, stock_quantity, quantity_sold FROM sale_history JOIN opening_stock USING (product)
"""


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold by product."""
    return stock.units_by_product(read_table(spark, data_dir, "sale_history"))


UNITS_BY_PRODUCT_SQL = (
    f"SELECT product, total_quantity_sold FROM ({PRODUCT_TOTALS_SQL})"
)


def opening_stock_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single opening stock level: the best seller's units sold, rounded up to a multiple of 1,000."""
    return stock.compute_opening_stock_level(
        read_table(spark, data_dir, "sale_history")
    )


OPENING_STOCK_LEVEL_SQL = f"""
SELECT max(total_quantity_sold) AS max_sold, (ceil(max_sold * 0.001) * 1000)::BIGINT AS stock_quantity
FROM ({PRODUCT_TOTALS_SQL})
"""


def with_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock list of all products sold, with a uniform quantity that covers the best seller."""
    return stock.build_opening_stock(
        read_table(spark, data_dir, "sale_history"), quantity=None
    )


UNIFORM_OPENING_STOCK_SQL = f"""
SELECT product, (ceil(max(total_quantity_sold) OVER () * 0.001) * 1000)::BIGINT AS stock_quantity
FROM ({PRODUCT_TOTALS_SQL})
WHERE product <> ''
"""


def seed_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the opening stock file with the default quantity for every product sold, then read it back."""
    path = f"{create_scratch_dir(spark)}/stock"
    preparation.seed_stock(read_table(spark, data_dir, "sale_history"), path)
    return csv_files.read_stock(spark, path)


SEEDED_STOCK_SQL = "SELECT DISTINCT product, 31000::BIGINT AS stock_quantity FROM sale_history WHERE product <> ''"


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stock list through CSV, using schema inference for the quantity column."""
    path = export_csv(spark, data_dir, "opening_stock")
    return csv_files.read_with_inferred_schema(
        spark, path, as_text=[STOCK_HEADERS["product"]]
    ).toDF(*STOCK_HEADERS)


STOCK_FILE_SQL = "SELECT nullif(product, '') AS product, stock_quantity::INT AS stock_quantity FROM opening_stock"


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have sold at least 90% of their opening stock."""
    return stock.low_stock(stock_position(spark, data_dir))


LOW_STOCK_SQL = f"""
SELECT *, stock_quantity - total_quantity_sold AS remaining
FROM ({STOCK_POSITION_SQL})
WHERE total_quantity_sold >= 0.9 * stock_quantity
"""


def refill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three products by units sold, flagging those that need a refill by month end."""
    return stock_timeline.refill_plan(*_read_sales_and_stock(spark, data_dir))


DATED_STOCKED_LINES_SQL = f"""
SELECT *, (sum(quantity_sold) OVER (PARTITION BY product ORDER BY sale_date))::BIGINT AS running_units
FROM ({CALENDAR_LINES_SQL}) JOIN opening_stock USING (product)
WHERE sale_date IS NOT NULL
"""

REFILL_PLAN_SQL = f"""
SELECT year, month, product, units, (rank() OVER (PARTITION BY year, month ORDER BY units DESC))::INT AS units_rank,
       stock_quantity - to_date AS remaining, to_date >= 0.9 * stock_quantity AS needs_refill
FROM (
    SELECT year, month, product, stock_quantity, sum(quantity_sold)::BIGINT AS units,
           arg_max(running_units, sale_date) AS to_date
    FROM ({DATED_STOCKED_LINES_SQL})
    GROUP BY ALL
)
QUALIFY units_rank <= 3
"""


def stock_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock list products with no sales, and sold products missing from the stock list."""
    return stock.find_stock_list_gaps(*_read_sales_and_stock(spark, data_dir))


STOCK_LIST_GAPS_SQL = f"""
SELECT product, 'unlisted' AS status, NULL::BIGINT AS stock_quantity, n_lines, total_quantity_sold, total_sales
FROM ({PRODUCT_TOTALS_SQL}) ANTI JOIN opening_stock USING (product)
UNION ALL
SELECT product, 'unsold', stock_quantity, 0, 0, NULL FROM opening_stock ANTI JOIN sale_history USING (product)
"""


def stockout_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first low-stock and stockout timestamps for each product."""
    return stock_timeline.find_stockout_times(*_read_sales_and_stock(spark, data_dir))


STOCKOUT_TIMES_SQL = f"""
SELECT product, stock_quantity,
       min(sale_date) FILTER (running_units >= 0.9 * stock_quantity) AS low_at,
       arg_min(running_units, sale_date) FILTER (running_units >= 0.9 * stock_quantity) AS units_at_low,
       min(sale_date) FILTER (running_units >= stock_quantity) AS sold_out_at
FROM ({DATED_STOCKED_LINES_SQL})
GROUP BY product, stock_quantity
HAVING low_at IS NOT NULL
"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover for each product at its trailing 28-day sales rate."""
    return stock.days_of_cover(*_read_sales_and_stock(spark, data_dir))


DAYS_OF_COVER_SQL = f"""
SELECT product, (stock_quantity - coalesce(sum(quantity_sold), 0))::BIGINT AS remaining,
       coalesce(sum(quantity_sold) FILTER (date > latest - 28), 0)::BIGINT AS recent_units,
       max(date) FILTER (quantity_sold > 0) AS last_sold,
       CASE WHEN remaining <= 0 THEN 0 WHEN recent_units > 0 THEN remaining / recent_units * 28 END AS days_of_cover
FROM opening_stock LEFT JOIN (SELECT *, max(date) OVER () AS latest FROM ({CALENDAR_LINES_SQL})) USING (product)
GROUP BY product, stock_quantity
"""


def overstock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity and value of stock in excess of one year's sales."""
    return pricing.compute_overstock_value(*_read_sales_and_stock(spark, data_dir))


OVERSTOCK_VALUE_SQL = f"""
WITH surplus AS (
    SELECT product, max(date) FILTER (quantity_sold > 0) AS last_sold,
           (stock_quantity - coalesce(sum(quantity_sold), 0)
                           - greatest(sum(quantity_sold) FILTER (date > latest - 365), 0))::BIGINT AS surplus_units
    FROM opening_stock LEFT JOIN (SELECT *, max(date) OVER () AS latest FROM ({CALENDAR_LINES_SQL})) USING (product)
    GROUP BY product, stock_quantity
)
SELECT *, (surplus_units * usual_price)::DECIMAL(28, 2) AS surplus_value
FROM surplus LEFT JOIN ({MEDIAN_PRICES_SQL}) USING (product)
WHERE surplus_units > 0
"""


def stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all revisions (refills and recounts) into the persisted stock list and return the result."""
    scratch_dir = create_scratch_dir(spark)
    stock_list = maintenance.open_stock_list(
        read_table(spark, data_dir, "opening_stock"), f"{scratch_dir}/stock"
    )
    maintenance.apply_stock_revisions(
        _read_stock_revisions(spark, data_dir), stock_list, f"{scratch_dir}/quarantine"
    )
    return stock_list.read()


STOCK_VERSIONS_SQL = """
SELECT product, stock_quantity, revision_id, revised_at FROM stock_revisions WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT product, stock_quantity, NULL, NULL FROM opening_stock
"""

CURRENT_STOCK_SQL = f"""
SELECT * FROM ({STOCK_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY product ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
"""


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end stock, including refills, for every product in the stock list."""
    return stock_timeline.compute_month_end_stock(
        *_read_sales_and_stock(spark, data_dir), _read_stock_revisions(spark, data_dir)
    )


MONTH_END_STOCK_SQL = f"""
WITH grid AS (
    SELECT product, unnest((
        SELECT generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH)
        FROM sale_history
    )) AS start
    FROM opening_stock
), months AS (
    SELECT product, start, coalesce(sum(quantity_sold), 0)::BIGINT AS units
    FROM grid LEFT JOIN (SELECT *, date_trunc('month', sale_date) AS start FROM sale_history) USING (product, start)
    GROUP BY ALL
), stocked AS (
    SELECT product, start, units, stock_quantity
    FROM months JOIN ({STOCK_VERSIONS_SQL}) USING (product)
    WHERE revised_at IS NULL OR revised_at < start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY product, start ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT product, year(start)::INT AS year, month(start)::INT AS month, stock_quantity, units,
       (sum(units) OVER (PARTITION BY product ORDER BY start))::BIGINT AS units_to_date,
       stock_quantity - units_to_date AS remaining
FROM stocked
"""


def oversold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales that exceeded the stock level as of the sale time, by product and month."""
    return stock_timeline.compute_oversold_sales(
        *_read_sales_and_stock(spark, data_dir), _read_stock_revisions(spark, data_dir)
    )


OVERSOLD_SALES_SQL = f"""
WITH revised AS (
    SELECT product, revised_at, arg_max(stock_quantity, revision_id) AS revised_to
    FROM stock_revisions
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT sold.product, year, month, count(*) AS n_lines, sum(quantity_sold)::BIGINT AS units,
       sum(sales)::DECIMAL(28, 2) AS total_sales
FROM ({DATED_STOCKED_LINES_SQL}) sold
ASOF LEFT JOIN revised ON sold.product = revised.product AND sold.sale_date >= revised.revised_at
WHERE quantity_sold > 0 AND running_units > coalesce(revised_to, stock_quantity)
GROUP BY ALL
"""


def refill_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's refill dates, assuming every refill restores its opening stock level."""
    return stock_timeline.build_refill_schedule(*_read_sales_and_stock(spark, data_dir))


REFILL_SCHEDULE_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT product, stock_quantity, date, arg_max(running_units, sale_date) AS to_date
    FROM ({DATED_STOCKED_LINES_SQL})
    WHERE stock_quantity > 0
    GROUP BY ALL
), refills (product, refill_no, refill_date, refill_units, refilled) AS (
    SELECT product, 0, '-infinity'::DATE, 0::BIGINT, 0::BIGINT FROM opening_stock
    UNION ALL
    SELECT product, refill_no + 1, min(date), arg_min(to_date - refilled, date), arg_min(to_date, date)
    FROM refills JOIN days USING (product)
    WHERE date > refill_date AND to_date - refilled >= 0.9 * stock_quantity
    GROUP BY ALL
)
SELECT * EXCLUDE (refilled) FROM refills WHERE refill_no > 0
"""


def match_unstocked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each unlisted product name to the most likely product in the stock list."""
    return matching.match_unstocked_names(*_read_sales_and_stock(spark, data_dir))


def corrected_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and remaining per product, including sales recorded under misspelled names."""
    return matching.compute_corrected_stock_position(
        *_read_sales_and_stock(spark, data_dir)
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of unsold stock by product and delivery, as of 2024-01-01."""
    sales_df, stock_df = _read_sales_and_stock(spark, data_dir)
    return stock_timeline.compute_stock_ageing(
        sales_df, stock_df, _read_stock_revisions(spark, data_dir), dt.date(2024, 1, 1)
    )


STOCK_AGEING_SQL = """
WITH figures AS (
    SELECT product, NULL::TIMESTAMP AS received_at, stock_quantity FROM opening_stock
    UNION ALL
    SELECT product, revised_at, arg_max(stock_quantity, revision_id)
    FROM stock_revisions SEMI JOIN opening_stock USING (product)
    WHERE revised_at < '2024-01-01' AND stock_quantity IS NOT NULL
    GROUP BY ALL
), lasting AS (
    SELECT *, greatest(min(stock_quantity) OVER (later ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS top,
           greatest(coalesce(lag(stock_quantity) OVER later, 0), 0) AS bottom
    FROM figures
    WINDOW later AS (PARTITION BY product ORDER BY received_at NULLS FIRST)
), sold AS (
    SELECT product, sum(quantity_sold) AS units FROM sale_history
    WHERE sale_date IS NULL OR sale_date < '2024-01-01' GROUP BY product
)
SELECT product, received_at, top - bottom AS units_received,
       greatest(top - greatest(bottom, coalesce(units, 0)), 0)::BIGINT AS units_left,
       (DATE '2024-01-01' - received_at::DATE)::INT AS age_days
FROM lasting LEFT JOIN sold USING (product)
WHERE top > bottom
"""
