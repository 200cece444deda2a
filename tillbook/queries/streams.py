"""Sink output of each streaming job after replaying all checkout messages, with a restart halfway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.events import decode_events
from tillbook.operators.lines import to_sales_lines
from tillbook.operators.stock import validate_stock_list, join_stock
from tillbook.queries.messages import DECODED_MESSAGES_SQL, EVENTS_SQL
from tillbook.queries.reports import CALENDAR_COLUMNS_SQL
from tillbook.queries.stock import CURRENT_STOCK_SQL
from tillbook.session import create_scratch_dir
from tillbook.sources.tables import read_table
from tillbook.streaming import ingest, monitors, receipts, stock, summaries
from tillbook.streaming.replay import split_by_key, split_by_arrival_time, replay
from tillbook.streaming.runner import Streams


def _replay_and_read_sink(
    job: Callable,
    spark: SparkSession,
    data_dir: str,
    *other_feeds: DataFrame,
    **job_kwargs,
) -> DataFrame:
    messages = split_by_arrival_time(read_table(spark, data_dir, "sale_messages"))
    return replay(
        job,
        messages,
        *other_feeds,
        folder=f"{create_scratch_dir(spark)}/table",
        **job_kwargs,
    ).read()


def _stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opening_stock")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode checkout messages into sales lines enriched with calendar columns."""

    def enrich_events(streams: Streams, messages: DataFrame, folder: str):
        return ingest.append_stream(
            streams, "lines", to_sales_lines(decode_events(messages)), folder
        )

    return _replay_and_read_sink(enrich_events, spark, data_dir)


EVENT_LINES_SQL = (
    f"SELECT * EXCLUDE (sale_date), {CALENDAR_COLUMNS_SQL} FROM ({EVENTS_SQL})"
)


def stream_sink_debug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamed sales lines shown by the debug sink, each with its batch ID."""
    return _replay_and_read_sink(ingest.show_sales, spark, data_dir, rows_shown=None)


def stream_join_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join checkout event quantities with the static opening stock table on product."""
    stock_df = validate_stock_list(_stock(spark, data_dir))

    def join_events_with_stock(streams: Streams, messages: DataFrame, folder: str):
        events = decode_events(messages, ["product", "quantity_sold"])
        return ingest.append_stream(
            streams, "stocked_events", join_stock(events, stock_df), folder
        )

    return _replay_and_read_sink(join_events_with_stock, spark, data_dir)


STREAM_JOIN_STOCK_SQL = f"""
SELECT product, stock_quantity, quantity_sold FROM ({EVENTS_SQL}) JOIN opening_stock USING (product)
"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead-lettered checkout messages with their rejection reason and raw payload."""
    return _replay_and_read_sink(ingest.keep_dead_letters, spark, data_dir)


DEAD_LETTERS_SQL = f"""
WITH checked AS (
    SELECT *, list_where(
        ['Sale_ID', 'Product', 'Quantity_Sold', 'Each_Price', 'Sale_Date', 'Sales'],
        [sale_id IS NULL, product IS NULL, quantity_sold IS NULL, each_price IS NULL, sale_date IS NULL,
         sales IS NULL]
    ) AS missing
    FROM ({DECODED_MESSAGES_SQL})
)
SELECT topic_partition, topic_offset,
       CASE len(missing) WHEN 6 THEN 'unreadable' WHEN 0 THEN 'amount_mismatch' ELSE 'incomplete' END AS reason,
       coalesce(array_to_string(missing, ','), '') AS null_fields, payload
FROM checked
WHERE len(missing) > 0 OR sales <> quantity_sold * each_price::DECIMAL(19, 2)
"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stock totals from history, then update them from the stream, counting replayed orders once."""
    inputs = {
        "history": read_table(spark, data_dir, "sale_history"),
        "stock": _stock(spark, data_dir),
    }
    return _replay_and_read_sink(
        stock.continue_from_history, spark, data_dir, **inputs
    ).fillna(0)


BACKFILL_THEN_STREAM_SQL = f"""
SELECT product, stock_quantity, coalesce(sum(past), 0)::BIGINT AS history_units,
       coalesce(sum(live), 0)::BIGINT AS live_units, history_units + live_units AS total_quantity_sold
FROM (
    SELECT product, quantity_sold AS past FROM sale_history
    UNION ALL BY NAME
    SELECT product, quantity_sold AS live FROM ({EVENTS_SQL}) ANTI JOIN sale_history USING (sale_id)
) JOIN opening_stock USING (product)
WHERE length(product) <= 40
GROUP BY product, stock_quantity
"""


def stream_stock_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remaining stock per product from the sales and stock revision streams."""
    revisions = split_by_key(
        read_table(spark, data_dir, "stock_revisions"), "revision_id"
    )
    return _replay_and_read_sink(
        stock.keep_revised_stock,
        spark,
        data_dir,
        revisions,
        stock=_stock(spark, data_dir),
    )


STOCK_WITH_REVISIONS_SQL = f"""
SELECT product, stock_quantity, coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity_sold,
       stock_quantity - total_quantity_sold AS remaining
FROM ({CURRENT_STOCK_SQL}) LEFT JOIN ({EVENTS_SQL}) USING (product)
GROUP BY product, stock_quantity
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, units and revenue by sale date, including late events."""
    return _replay_and_read_sink(summaries.keep_daily_sales, spark, data_dir)


STREAM_DAILY_SALES_SQL = f"""
SELECT date, count(*) AS n_lines, sum(quantity_sold)::BIGINT AS total_quantity_sold,
       sum(sales)::DECIMAL(28, 2) AS total_sales
FROM ({EVENT_LINES_SQL})
GROUP BY date
"""


def stream_top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three products by revenue."""
    return _replay_and_read_sink(summaries.keep_top_products, spark, data_dir)


STREAM_TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT year, month, product, sum(sales)::DECIMAL(28, 2) AS total_sales,
       (rank() OVER (PARTITION BY year, month ORDER BY sum(sales) DESC))::INT AS sales_rank
FROM ({EVENT_LINES_SQL})
WHERE product IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
GROUP BY year, month, product
QUALIFY sales_rank <= 3
"""


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and units per product over seven-day sliding windows."""
    return _replay_and_read_sink(summaries.keep_sliding_demand, spark, data_dir)


SLIDING_DEMAND_SQL = f"""
SELECT product, date - age::INT AS period_start, count(*) AS n_lines, sum(quantity_sold)::BIGINT AS units
FROM (SELECT *, unnest(range(7)) AS age FROM ({EVENT_LINES_SQL}))
WHERE product IS NOT NULL AND date IS NOT NULL AND quantity_sold IS NOT NULL
GROUP BY ALL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, missing event times and lateness by topic partition and arrival date."""
    return _replay_and_read_sink(summaries.keep_feed_health, spark, data_dir)


FEED_HEALTH_SQL = f"""
SELECT topic_partition, broker_time::DATE AS arrival_date, count(*) AS n_messages,
       count(*) - count(sale_date) AS n_undated, count(*) FILTER (delay > 3600) AS n_late,
       max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', sale_date, broker_time) AS delay FROM ({DECODED_MESSAGES_SQL}))
GROUP BY ALL
"""


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products with roughly 1% or more of sales lines) using a fixed-size sketch."""
    return _replay_and_read_sink(summaries.keep_best_sellers, spark, data_dir)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per product, on the first message that brings cumulative units sold to 90% of its stock."""
    return _replay_and_read_sink(
        monitors.raise_low_stock_alerts, spark, data_dir, stock=_stock(spark, data_dir)
    )


LOW_STOCK_ALERTS_SQL = f"""
WITH running AS (
    SELECT product, stock_quantity, (sum(quantity_sold) OVER arrival)::BIGINT AS total_quantity_sold,
           topic_partition, topic_offset, broker_time
    FROM ({DECODED_MESSAGES_SQL}) JOIN opening_stock USING (product)
    WHERE quantity_sold IS NOT NULL
    WINDOW arrival AS (PARTITION BY product ORDER BY broker_time, topic_partition, topic_offset)
)
SELECT * FROM running
WHERE total_quantity_sold >= 0.9 * stock_quantity
QUALIFY row_number() OVER (PARTITION BY product ORDER BY broker_time, topic_partition, topic_offset) = 1
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate checkout messages that a till resent within one hour."""
    return _replay_and_read_sink(monitors.drop_resends, spark, data_dir)


DEDUPLICATED_MESSAGES_SQL = """
SELECT topic_partition, topic_offset, broker_time, payload
FROM sale_messages
WINDOW copies AS (PARTITION BY payload ORDER BY broker_time, topic_partition, topic_offset)
QUALIFY payload IS NULL OR coalesce(lag(broker_time) OVER copies < broker_time - INTERVAL 1 HOUR, true)
"""


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than one hour between messages in the checkout stream."""
    return _replay_and_read_sink(monitors.record_outages, spark, data_dir)


FEED_OUTAGES_SQL = """
SELECT lag(broker_time) OVER (ORDER BY broker_time) AS silent_from, broker_time AS silent_until,
       date_sub('second', silent_from, silent_until) AS silent_seconds
FROM sale_messages
QUALIFY silent_until > silent_from + INTERVAL 1 HOUR
"""


def stream_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each order's checkout lines into receipts, splitting on gaps of more than 30 minutes."""
    return _replay_and_read_sink(receipts.keep_receipts, spark, data_dir).drop("slot")


RECEIPTS_SQL = f"""
WITH marked AS (
    SELECT *, broker_time > lag(broker_time) OVER arrival + INTERVAL 30 MINUTE AS opens
    FROM ({DECODED_MESSAGES_SQL}) WHERE sale_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY sale_id ORDER BY broker_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sale_id ORDER BY broker_time) AS receipt FROM marked
)
SELECT sale_id, min(broker_time) AS first_arrival, max(broker_time) AS last_arrival, count(*) AS n_lines,
       count(DISTINCT product) AS n_products, sum(quantity_sold)::BIGINT AS total_quantity_sold,
       sum(sales)::DECIMAL(28, 2) AS total_sales
FROM numbered
GROUP BY sale_id, receipt
"""
