"""Queries that parse raw order lines into typed sales records and store them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import cells
from tillbook.operators import cleaning, ordering
from tillbook.plans import maintenance, preparation
from tillbook.queries.extracts import (
    ALIGNED_LINES_SQL,
    ORDER_LINES_SQL,
    drop_header_rows,
)
from tillbook.schemas import SALE_HEADERS
from tillbook.session import create_scratch_dir
from tillbook.sources import csv_files
from tillbook.sources.tables import export_csv, read_table
from tillbook.streaming.extracts import prepare_landing_files
from tillbook.streaming.replay import split_by_key, replay

# Parses rows from a CTE named ``lines``, which the enclosing statement must define.
TYPED_LINES_SQL = r"""
SELECT *,
       CASE WHEN trim(order_id, ' ') SIMILAR TO '[+-]?\d+' THEN try_cast(order_id AS BIGINT) END AS sale_id,
       CASE WHEN trim(quantity_ordered, ' ') SIMILAR TO '[+-]?\d+' THEN try_cast(quantity_ordered AS BIGINT) END
           AS quantity_sold,
       CASE WHEN trim(price_each, ' ') SIMILAR TO '[+-]?\d+(\.\d+)?'
                AND abs(try_cast(price_each AS DECIMAL(38, 2))) < 10000000000
           THEN try_cast(price_each AS DECIMAL(12, 2))
       END AS each_price,
       CASE
           WHEN order_date SIMILAR TO ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *'
               THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
           WHEN order_date SIMILAR TO ' *\d\d/\d\d/\d{4} \d\d:\d\d *' THEN try_strptime(order_date, '%m/%d/%Y %H:%M')
           WHEN order_date SIMILAR TO ' *\d\d/\d\d/\d\d \d\d:\d\d *'
               THEN try_strptime(regexp_replace(order_date, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
       END AS sale_date,
       try_cast(quantity_sold * each_price::DECIMAL(19, 2) AS DECIMAL(18, 2)) AS sales,
       CASE
           WHEN sale_id IS NULL THEN 'bad_id'
           WHEN quantity_sold IS NULL THEN 'bad_quantity'
           WHEN price_each IS NOT NULL AND each_price IS NULL THEN 'bad_price'
           WHEN order_date IS NOT NULL AND sale_date IS NULL THEN 'bad_date'
           WHEN each_price IS NOT NULL AND sales IS NULL THEN 'bad_amount'
       END AS reason
FROM lines
"""

TYPED_ORDER_LINES_SQL = f"WITH lines AS ({ORDER_LINES_SQL}) {TYPED_LINES_SQL}"


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's ID, quantity and price as both raw strings and parsed numbers."""
    parsed = cleaning.parse_order_lines(drop_header_rows(spark, data_dir))
    return parsed.select(
        "order_id",
        "sale_id",
        "quantity_ordered",
        "quantity_sold",
        "price_each",
        "each_price",
    )


TYPED_NUMBERS_SQL = f"""
SELECT order_id, sale_id, quantity_ordered, quantity_sold, price_each, each_price FROM ({TYPED_ORDER_LINES_SQL})
"""


def parse_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's raw date string, in any supported format, and its parsed timestamp."""
    return cleaning.parse_order_lines(drop_header_rows(spark, data_dir)).select(
        "order_id", "order_date", "sale_date"
    )


TYPED_TIMES_SQL = f"""
SELECT order_id, order_date, sale_date FROM ({TYPED_ORDER_LINES_SQL})
"""


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``line_amount`` (quantity times price) to each sales line, alongside its recorded amount."""
    amount = cells.line_amount(F.col("quantity_sold"), F.col("each_price"))
    return read_table(spark, data_dir, "sale_history").withColumn("line_amount", amount)


LINE_AMOUNTS_SQL = """
SELECT *, try_cast(quantity_sold * each_price::DECIMAL(19, 2) AS DECIMAL(18, 2)) AS line_amount FROM sale_history
"""


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on CSV extracts of the raw order lines and return the prepared sales."""
    work_dir = create_scratch_dir(spark)
    csv_dir = export_csv(spark, data_dir, "raw_orders")
    preparation.prepare_sales(
        spark, csv_dir, f"{work_dir}/sales", f"{work_dir}/quarantine", multi_line=True
    )
    return csv_files.read_sales(spark, f"{work_dir}/sales")


PREPARED_SALES_SQL = f"""
SELECT sale_id, product, quantity_sold, each_price, sale_date, sales
FROM ({TYPED_ORDER_LINES_SQL})
WHERE reason IS NULL
"""


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw order lines with their rejection reasons."""
    raw = read_table(spark, data_dir, "raw_orders")
    return preparation.quarantine_rejected_lines(
        cleaning.get_rejected_lines(raw), f"{create_scratch_dir(spark)}/quarantine"
    )


REJECTED_LINES_SQL = f"""
WITH lines AS (
    SELECT nullif(COLUMNS(* EXCLUDE (source_file)), ''), min(source_file) AS source_file
    FROM raw_orders
    WHERE order_id IS DISTINCT FROM 'Order ID' AND concat(*COLUMNS(* EXCLUDE (source_file))) <> ''
    GROUP BY ALL
)
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, source_file, reason
FROM ({TYPED_LINES_SQL})
WHERE reason IS NOT NULL
"""


def merge_new_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw order lines into the sales history and return the updated table."""
    work_dir = create_scratch_dir(spark)
    history = maintenance.open_history(
        read_table(spark, data_dir, "sale_history"), f"{work_dir}/history"
    )
    maintenance.merge_new_extracts(
        read_table(spark, data_dir, "raw_orders"), history, f"{work_dir}/quarantine"
    )
    return history.read()


MERGED_HISTORY_SQL = f"""
WITH new AS ({PREPARED_SALES_SQL})
SELECT *, 'extract' AS origin FROM new
UNION ALL
SELECT old.*, 'history'
FROM sale_history old
ANTI JOIN new ON old.sale_id = new.sale_id AND old.product IS NOT DISTINCT FROM new.product
"""


def stream_prepare_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the branch extracts as a stream and return the deduplicated sales."""
    work_dir = create_scratch_dir(spark)
    batches = split_by_key(read_table(spark, data_dir, "extract_files"), "file_name")
    return replay(
        prepare_landing_files,
        batches,
        folder=f"{work_dir}/sales",
        quarantine=f"{work_dir}/quarantine",
    ).read()


PREPARED_BRANCH_SALES_SQL = f"""
WITH lines AS (SELECT DISTINCT * EXCLUDE (file_name, till) FROM ({ALIGNED_LINES_SQL}))
SELECT sale_id, product, quantity_sold, each_price, sale_date, sales FROM ({TYPED_LINES_SQL}) WHERE reason IS NULL
"""


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the sales history through a prepared sales CSV file."""
    return csv_files.read_sales(spark, export_csv(spark, data_dir, "sale_history"))


SALES_FILE_SQL = """
SELECT * REPLACE (nullif(product, '') AS product) FROM sale_history
"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the sales history columns to the field names used in files and messages."""
    return read_table(spark, data_dir, "sale_history").withColumnsRenamed(SALE_HEADERS)


RENAMED_SALES_SQL = """
SELECT sale_id AS Sale_ID, product AS Product, quantity_sold AS Quantity_Sold, each_price AS Each_Price,
       sale_date AS Sale_Date, sales AS Sales
FROM sale_history
"""


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with its row number in chronological order."""
    return ordering.sort_by_time(read_table(spark, data_dir, "sale_history"))


TIME_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY sale_date, sale_id, product, quantity_sold, each_price, sales) AS position, *
FROM sale_history
"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales lines in chronological order."""
    return ordering.get_first_rows(read_table(spark, data_dir, "sale_history"))


FIRST_ROWS_SQL = f"""
SELECT * EXCLUDE (position) FROM ({TIME_ORDER_SQL}) ORDER BY position LIMIT 5
"""


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five sales lines in chronological order."""
    return ordering.get_last_rows(read_table(spark, data_dir, "sale_history"))


LAST_ROWS_SQL = f"""
SELECT * EXCLUDE (position) FROM ({TIME_ORDER_SQL}) ORDER BY position DESC LIMIT 5
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five sales lines in chronological order."""
    return ordering.preview_rows(read_table(spark, data_dir, "sale_history"))


PREVIEW_SQL = f"""
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY position))::INT AS position, * EXCLUDE (side, position)
FROM (
    (SELECT 'first' AS side, * FROM ({TIME_ORDER_SQL}) ORDER BY position LIMIT 5)
    UNION ALL
    (SELECT 'last', * FROM ({TIME_ORDER_SQL}) ORDER BY position DESC LIMIT 5)
)
"""
