"""Streaming jobs that process messages in arrival order.

A per-key stateful function would route all messages for a hot product, or for the whole topic, through one task.
These jobs run regular distributed operators on each batch instead, and persist only what the batch changed.

``delay_seconds`` is the maximum allowed lag between topic partitions. Results are delayed by that amount, and a
message that exceeds it fails the job rather than producing incorrect results.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from tillbook.functions.measures import LOW_STOCK_SOLD_RATIO, is_low
from tillbook.operators.arrivals import (
    SECONDS_PER_HOUR,
    find_first_low_stock_events,
    get_latest_arrivals,
    find_arrival_gaps,
    deduplicate_messages,
)
from tillbook.operators.events import decode_events
from tillbook.operators.frames import broadcast_if_small, union_all
from tillbook.operators.stock import validate_stock_list
from tillbook.schemas import ARRIVAL_ORDER, MESSAGES, STOCKS_TABLE
from tillbook.session import materialize
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.parquet_tables import AppendTable
from tillbook.streaming.recent import foreach_batch_in_order, create_expiring_row_store
from tillbook.streaming.runner import Batch, Streams

_ALERT_SCHEMA = StructType(
    [*STOCKS_TABLE, *[field for field in MESSAGES if field.name in ARRIVAL_ORDER]]
)
_ALERT_STATE_SCHEMA = (
    StructType()
    .add("product", StringType())
    .add("sold", LongType())
    .add("alerted", BooleanType())
)


def raise_low_stock_alerts(
    streams: Streams,
    messages: DataFrame,
    stock: DataFrame,
    folder: str,
    threshold: Decimal = LOW_STOCK_SOLD_RATIO,
    delay_seconds: float = 0,
) -> AppendTable:
    """Append one alert per product, for the first message at which its sold-to-stock ratio reaches ``threshold``."""
    stock = validate_stock_list(stock)
    alerts = AppendTable(streams.spark, folder, _ALERT_SCHEMA)
    state = ChangeLog(
        streams.spark,
        f"{streams.checkpoints}/low_stock_alerts/progress",
        _ALERT_STATE_SCHEMA,
        ["product"],
    )

    def check_stock_levels(batch: Batch, _: dt.datetime) -> None:
        if state.has_merged(batch.load_id):
            return
        events = batch.rows
        totals = materialize(
            union_all([events, state.look_up(events.select("product"))])
            .groupBy("product")
            .agg(
                F.zeroifnull(F.sum("sold")).alias("sold_before"),
                F.sum("quantity_sold").alias("sold_now"),
                F.sum(F.greatest("quantity_sold", F.lit(0))).alias("sold_at_most"),
                (F.count_if("alerted") > 0).alias("alerted_before"),
            )
        )
        # Only sort events for products that would reach the threshold if the batch's returns were ignored.
        may_be_low = ~F.col("alerted_before") & is_low(
            F.col("sold_before") + F.col("sold_at_most"), threshold
        )
        candidates = (
            totals.join(stock, "product")
            .filter(may_be_low)
            .select("product", "stock_quantity", "sold_before")
        )
        alerts.append_if_any(
            find_first_low_stock_events(events, candidates, threshold), batch.load_id
        )

        updated_state = totals.join(
            alerts.read(batch.load_id), "product", "left"
        ).select(
            "product",
            (F.col("sold_before") + F.col("sold_now")).alias("sold"),
            (F.col("alerted_before") | F.isnotnull("broker_time")).alias("alerted"),
        )
        state.merge(updated_state, batch.load_id)

    valid_events = decode_events(
        messages, ["product", "quantity_sold"], keep=ARRIVAL_ORDER
    ).dropna()
    foreach_batch_in_order(
        streams, "low_stock_alerts", valid_events, check_stock_levels, delay_seconds
    )
    return alerts


def drop_resends(
    streams: Streams,
    messages: DataFrame,
    folder: str,
    within_seconds: int = SECONDS_PER_HOUR,
    delay_seconds: float = 0,
) -> AppendTable:
    """Deduplicate the stream into a table, dropping payloads resent within ``within_seconds`` of the last attempt."""
    table = AppendTable(streams.spark, folder, MESSAGES)
    digest_store = create_expiring_row_store(
        streams, "drop_resends", "digests", get_latest_arrivals(messages).schema
    )
    ttl = dt.timedelta(seconds=within_seconds)

    def deduplicate_batch(batch: Batch, watermark: dt.datetime) -> None:
        latest_arrivals = broadcast_if_small(get_latest_arrivals(batch.rows))
        previous_arrivals = digest_store.before(batch).join(
            latest_arrivals, "digest", "left_semi"
        )
        table.append(
            deduplicate_messages(batch.rows, within_seconds, previous_arrivals),
            batch.load_id,
        )
        digest_store.advance(
            batch,
            max(watermark, dt.datetime.min + ttl) - ttl,
            latest_arrivals,
            watermark,
        )

    foreach_batch_in_order(
        streams, "drop_resends", messages, deduplicate_batch, delay_seconds
    )
    return table


def record_outages(
    streams: Streams,
    messages: DataFrame,
    folder: str,
    threshold_seconds: int = SECONDS_PER_HOUR,
    delay_seconds: float = 0,
) -> AppendTable:
    """Append each topic-wide gap between messages longer than ``threshold_seconds``, once the gap has ended."""
    arrival_times = messages.select("broker_time")
    last_arrival_state = streams.carried_rows("feed_outages", arrival_times.schema)
    outages = AppendTable(
        streams.spark, folder, find_arrival_gaps(arrival_times).schema
    )

    def append_outages(batch: Batch, _: dt.datetime) -> None:
        arrivals = batch.rows.unionByName(last_arrival_state.before(batch))
        outages.append_if_any(
            find_arrival_gaps(arrivals, threshold_seconds), batch.load_id
        )
        last_arrival_state.save(
            batch, arrivals.agg(F.max("broker_time").alias("broker_time"))
        )

    foreach_batch_in_order(
        streams, "feed_outages", arrival_times, append_outages, delay_seconds
    )
    return outages
