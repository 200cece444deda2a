"""Transformations that depend on the order in which messages arrived at the broker."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import LOW_STOCK_SOLD_RATIO, is_low
from tillbook.functions.periods import time_bucket, seconds_between
from tillbook.operators.frames import broadcast_if_small, union_all
from tillbook.operators.ordering import with_running_totals
from tillbook.schemas import ARRIVAL_ORDER, MESSAGES

SECONDS_PER_HOUR = 3600


def _hash_payload() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def get_latest_arrivals(messages: DataFrame) -> DataFrame:
    """Return each payload's ``digest`` and latest arrival (``last_time``) as deduplication state for later batches."""
    return (
        messages.filter(F.isnotnull("payload"))
        .groupBy(_hash_payload())
        .agg(F.max("broker_time").alias("last_time"))
    )


def deduplicate_messages(
    messages: DataFrame,
    within_seconds: int = SECONDS_PER_HOUR,
    prior_arrivals: DataFrame | None = None,
) -> DataFrame:
    """Drop messages whose payload was last seen at most ``within_seconds`` earlier. Null payloads are kept.

    ``prior_arrivals`` is the output of :func:`get_latest_arrivals` for earlier messages.

    In a time bucket of that length, only a payload's first arrival can be new, and it is kept unless the previous
    bucket has a recent duplicate. This lets duplicates be aggregated before any shuffle, regardless of their number.
    """
    buckets = (
        messages.filter(F.isnotnull("payload"))
        .groupBy(
            _hash_payload(),
            time_bucket(F.col("broker_time"), within_seconds).alias("slot"),
        )
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "payload")).alias("first"),
            F.max("broker_time").alias("last_time"),
        )
    )
    if prior_arrivals is not None:
        buckets = union_all([buckets, prior_arrivals])
    previous_time = F.lag("last_time").over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_first("slot"), "last_time")
    )
    deduplicated = buckets.withColumn(
        "pause", seconds_between(previous_time, F.col("first.broker_time"))
    ).filter(
        F.isnotnull("first") & (F.isnull("pause") | (F.col("pause") > within_seconds))
    )
    return (
        deduplicated.select("first.*")
        .unionByName(messages.filter(F.isnull("payload")))
        .select(*MESSAGES.names)
    )


def find_arrival_gaps(
    messages: DataFrame, threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive arrivals, across all partitions.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival matter.
    The global window processes one row per bucket: under 9,000 per year if hourly, regardless of message volume.
    """
    buckets = messages.groupBy(
        time_bucket(F.col("broker_time"), threshold_seconds).alias("slot")
    ).agg(
        F.min("broker_time").alias("silent_until"),
        F.max("broker_time").alias("last_time"),
    )
    gaps = buckets.select(
        F.lag("last_time").over(Window.orderBy("slot")).alias("silent_from"),
        "silent_until",
    )
    duration = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return gaps.filter(duration > threshold_seconds).withColumn(
        "silent_seconds", F.floor(duration).cast("bigint")
    )


def find_first_low_stock_events(
    events: DataFrame,
    monitored_products: DataFrame,
    threshold: Decimal = LOW_STOCK_SOLD_RATIO,
) -> DataFrame:
    """Return the first event that leaves each monitored product low on stock, with its cumulative units sold.

    ``monitored_products`` provides each product's ``stock_quantity`` and its units ``sold_before`` these events.
    """
    monitored_events = events.join(broadcast_if_small(monitored_products), "product")
    running_totals = with_running_totals(
        monitored_events, ["quantity_sold"], order=ARRIVAL_ORDER, by=["product"]
    )
    total_sold = (F.col("sold_before") + F.col("running_quantity_sold")).alias(
        "total_quantity_sold"
    )
    return (
        running_totals.filter(is_low(total_sold, threshold))
        .groupBy("product", "stock_quantity")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, total_sold)).alias("first"))
        .select("product", "stock_quantity", "first.*")
    )
