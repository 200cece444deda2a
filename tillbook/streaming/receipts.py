"""Sessionize order lines from the checkout stream into receipts.

A session window would need a watermark, which drops lines from a lagging partition and withholds receipts that are
still open. Instead, each batch updates partial aggregates per order, time bucket and product, and the affected
orders are sessionized again. Late lines are always counted, even if they merge two receipts into one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import rollup_totals
from tillbook.functions.periods import time_bucket, seconds_between
from tillbook.operators.events import decode_events
from tillbook.session import materialize
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.parquet_tables import create_empty_df
from tillbook.streaming.runner import Batch, Streams, cached

SESSION_GAP_SECONDS = 30 * 60

_PARTIAL_RECEIPT_KEYS = ["sale_id", "slot", "product"]


def _build_arrival_range_aggs() -> list[Column]:
    return [
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]


def _to_partial_receipts(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Map each event with an order id to a one-line partial receipt. Gaps in a bucket never exceed ``gap_seconds``."""
    events = decode_events(
        messages, ["sale_id", "product", "quantity_sold", "sales"], keep=["broker_time"]
    )
    return events.filter(F.isnotnull("sale_id")).select(
        "sale_id",
        time_bucket(F.col("broker_time"), gap_seconds).alias("slot"),
        "product",
        F.col("broker_time").alias("first_arrival"),
        F.col("broker_time").alias("last_arrival"),
        F.lit(1).cast("bigint").alias("n_lines"),
        F.col("quantity_sold").alias("total_quantity_sold"),
        F.col("sales").cast("decimal(28,2)").alias("total_sales"),
    )


def _sessionize_receipts(partials: DataFrame, gap_seconds: int) -> DataFrame:
    """Return a row per order and time bucket: the receipt that starts there, or nulls if an earlier one continues."""
    order_window = Window.partitionBy("sale_id").orderBy("slot")
    arrival_gap = seconds_between(
        F.lag("last_arrival").over(order_window), F.col("first_arrival")
    )
    buckets = (
        partials.groupBy("sale_id", "slot")
        .agg(*_build_arrival_range_aggs())
        .withColumn(
            "opens", F.when(arrival_gap <= gap_seconds, None).otherwise(F.col("slot"))
        )
        .select("sale_id", "slot", F.max("opens").over(order_window).alias("opened_in"))
    )
    line_count_agg, *sum_aggs = rollup_totals()
    receipts = (
        partials.join(buckets, ["sale_id", "slot"])
        .groupBy("sale_id", F.col("opened_in").alias("slot"))
        .agg(
            *_build_arrival_range_aggs(),
            line_count_agg,
            F.count_distinct("product").alias("n_products"),
            *sum_aggs,
        )
    )
    continuation_buckets = buckets.filter(F.col("slot") != F.col("opened_in")).drop(
        "opened_in"
    )
    return receipts.unionByName(continuation_buckets, allowMissingColumns=True)


def keep_receipts(
    streams: Streams,
    messages: DataFrame,
    folder: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> ChangeLog:
    """Maintain one row per session of an order's lines arriving at most ``gap_seconds`` apart, even if still open."""
    lines = _to_partial_receipts(messages, gap_seconds)
    partials = ChangeLog(
        streams.spark, f"{folder}/pieces", lines.schema, _PARTIAL_RECEIPT_KEYS
    )
    schema = _sessionize_receipts(
        create_empty_df(streams.spark, lines.schema), gap_seconds
    ).schema
    receipts = ChangeLog(
        streams.spark,
        folder,
        schema,
        ["sale_id", "slot"],
        is_present="n_lines IS NOT NULL",
    )

    def upsert_receipts(batch: Batch) -> None:
        if partials.has_merged(batch.load_id):
            return
        with cached(batch.rows) as incoming:
            existing = partials.look_up(incoming.select("sale_id")).withColumn(
                "changed", F.lit(False)
            )
            grouped = (
                incoming.withColumn("changed", F.lit(True))
                .unionByName(existing)
                .groupBy(*_PARTIAL_RECEIPT_KEYS)
            )
            totals = materialize(
                grouped.agg(
                    *_build_arrival_range_aggs(),
                    *rollup_totals(),
                    F.bool_or("changed").alias("changed"),
                )
            )
        receipts.merge(_sessionize_receipts(totals, gap_seconds), batch.load_id)
        partials.merge(totals.filter("changed"), batch.load_id)

    streams.each_batch("receipts", lines, upsert_receipts)
    return receipts
