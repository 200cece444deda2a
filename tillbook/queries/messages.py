"""Batch queries over checkout messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import payloads
from tillbook.operators import events
from tillbook.plans import preparation
from tillbook.queries.preparation import SALES_FILE_SQL
from tillbook.session import create_scratch_dir
from tillbook.sources.tables import export_csv, read_table
from tillbook.sources.topics import FolderTopic


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales history from a prepared sales file and return each message with its decoded fields."""
    topic = FolderTopic(f"{create_scratch_dir(spark)}/topic")
    preparation.publish_events(
        spark, export_csv(spark, data_dir, "sale_history"), topic
    )
    messages = topic.read(spark).withColumn(
        "message", payloads.payload_text(F.col("payload"))
    )
    return events.decode_events(messages, keep=["message"])


PUBLISHED_MESSAGES_SQL = f"""
SELECT concat(
           '{{"Sale_ID":', sale_id,
           ',"Product":', coalesce(to_json(product)::VARCHAR, 'null'),
           ',"Quantity_Sold":', quantity_sold,
           ',"Each_Price":', coalesce(each_price::VARCHAR, 'null'),
           ',"Sale_Date":', coalesce(strftime(sale_date, '"%Y-%m-%d %H:%M:%S"'), 'null'),
           ',"Sales":', coalesce(sales::VARCHAR, 'null'), '}}'
       ) AS message,
       * REPLACE (date_trunc('second', sale_date) AS sale_date)
FROM ({SALES_FILE_SQL})
"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each sales line as a JSON message."""
    return events.encode_events(read_table(spark, data_dir, "sale_history"))


ENCODED_SALES_SQL = f"SELECT message FROM ({PUBLISHED_MESSAGES_SQL})"


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each checkout message's binary payload to a string."""
    text = payloads.payload_text(F.col("payload"))
    return read_table(spark, data_dir, "sale_messages").select(text.alias("message"))


PAYLOAD_TEXTS_SQL = "SELECT try(decode(payload)) AS message FROM sale_messages"


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each checkout message into a typed event."""
    return events.decode_events(read_table(spark, data_dir, "sale_messages"))


DECODED_MESSAGES_SQL = r"""
SELECT * EXCLUDE (text, event),
       CASE WHEN json_type(event, 'Sale_ID') LIKE '%BIGINT' THEN try_cast(event->>'Sale_ID' AS BIGINT) END
           AS sale_id,
       event->>'Product' AS product,
       CASE WHEN json_type(event, 'Quantity_Sold') LIKE '%BIGINT'
           THEN try_cast(event->>'Quantity_Sold' AS BIGINT)
       END AS quantity_sold,
       CASE WHEN json_type(event, 'Each_Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN try_cast(event->>'Each_Price' AS DECIMAL(12, 2))
       END AS each_price,
       CASE WHEN (event->>'Sale_Date') SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
           THEN try_strptime(event->>'Sale_Date', '%Y-%m-%d %H:%M:%S')
       END AS sale_date,
       CASE WHEN json_type(event, 'Sales') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN try_cast(event->>'Sales' AS DECIMAL(18, 2))
       END AS sales
FROM (
    SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS event FROM sale_messages
)
"""

EVENTS_SQL = f"""
SELECT sale_id, product, quantity_sold, each_price, sale_date, sales FROM ({DECODED_MESSAGES_SQL})
"""


def reconcile_history_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that were lost, changed, duplicated or added when replaying the history to the topic."""
    history = read_table(spark, data_dir, "sale_history")
    messages = read_table(spark, data_dir, "sale_messages")
    return events.reconcile_replay(history, messages)


REPLAY_DIFFERENCES_SQL = f"""
SELECT sale_id, product,
       count(*) FILTER (side = 'history') AS history_lines,
       count(*) FILTER (side = 'topic') AS message_lines,
       coalesce(sum(quantity_sold) FILTER (side = 'history'), 0)::BIGINT AS history_units,
       coalesce(sum(quantity_sold) FILTER (side = 'topic'), 0)::BIGINT AS message_units,
       CASE WHEN message_lines = 0 THEN 'missing' WHEN history_lines = 0 THEN 'unexpected' ELSE 'different' END
           AS status
FROM (SELECT *, 'history' AS side FROM sale_history UNION ALL SELECT *, 'topic' FROM ({EVENTS_SQL}))
WHERE sale_id IS NOT NULL AND product IS NOT NULL
  AND sale_date::DATE >= (SELECT min(broker_time)::DATE FROM sale_messages)
  AND sale_date::DATE <= (SELECT max(sale_date)::DATE FROM sale_history)
GROUP BY sale_id, product
HAVING history_lines <> message_lines OR history_units <> message_units
"""
