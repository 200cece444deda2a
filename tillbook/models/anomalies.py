"""Anomaly detection for orders that may be point-of-sale errors or fraud.

Each order is described by a few features for which higher values are more anomalous. The model is the empirical
tail probability of each feature bucket, and an order's score is the sum of the surprisal of its buckets (based on
Li et al., "ECOD", IEEE TKDE 2022). It is unsupervised, and every score can be attributed to individual features.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import revenue, share
from tillbook.functions.periods import seconds_between
from tillbook.operators.frames import broadcast_if_small
from tillbook.operators.pricing import compute_median_prices
from tillbook.schemas import SALE_COLUMNS
from tillbook.session import materialize

# Features are bucketed on a log scale, so even 64-bit values need only a few hundred buckets.
_BUCKETS_PER_DOUBLING = 4


def _build_feature_aggregates(has_broker_time: bool) -> dict[str, Column]:
    """Build the feature aggregates over an order's distinct lines, where ``copies`` is each line's occurrence count."""
    copies = F.col("copies")
    quantity = F.col("quantity_sold")
    price = F.col("each_price")
    price_ratio = share(F.abs(price) + 0.01, F.col("usual_price"))
    features = {
        "many_lines": F.count("*"),
        "bulk_quantity": F.max(quantity),
        "large_refund": F.sum(F.when(F.col("sales") < 0, -F.col("sales"))),
        "high_value": F.sum("sales"),
        "unusual_price": F.max(F.greatest(price_ratio, 1 / price_ratio)) - 1,
        "wrong_amount": F.max(F.abs(F.col("sales") - quantity * price)),
        "repeated_lines": F.sum(copies - 1),
        "missing_fields": F.max(
            sum(F.isnull(column).cast("int") for column in SALE_COLUMNS)
        ),
        "spread_over_time": seconds_between(F.min("sale_date"), F.max("sale_date"))
        / 60,
    }
    if has_broker_time:
        features["clock_mismatch"] = (
            F.max(F.abs(seconds_between(F.col("sale_date"), F.col("first_arrival"))))
            / 60
        )
    return features


def _bucketize_log_scale(trait: Column) -> Column:
    return F.floor(
        F.log2(1 + F.greatest(trait.cast("double"), F.lit(0.0))) * _BUCKETS_PER_DOUBLING
    ).cast("int")


def extract_order_features(events: DataFrame) -> DataFrame:
    """Return one row per order in the decoded events, with a ``levels`` map from feature name to bucket.

    Only the six backup columns are required. If ``broker_time`` is present, a clock skew feature is added.
    """
    has_broker_time = "broker_time" in events.columns
    arrival_aggs = (
        [F.min("broker_time").alias("first_arrival")] if has_broker_time else []
    )
    lines = materialize(
        events.filter(F.isnotnull("sale_id"))
        .groupBy(*SALE_COLUMNS)
        .agg(F.count("*").alias("copies"), *arrival_aggs)
    )
    features = _build_feature_aggregates(has_broker_time)
    buckets = F.map_from_arrays(
        F.lit(list(features)), F.array(*map(_bucketize_log_scale, features.values()))
    )
    return (
        lines.join(broadcast_if_small(compute_median_prices(lines)), "product", "left")
        .groupBy("sale_id")
        .agg(
            F.sum("copies").alias("n_lines"),
            revenue(F.col("sales") * F.col("copies")),
            buckets.alias("levels"),
        )
    )


def compute_surprisal_scores(orders: DataFrame) -> DataFrame:
    """Compute the surprisal of each ``trait`` and ``level``: -log10 of the fraction of orders at or above it."""
    counts = (
        orders.select(F.explode("levels").alias("trait", "level"))
        .groupBy("trait", "level")
        .count()
    )
    window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(window.orderBy(F.desc("level")))
    return counts.select(
        "trait",
        "level",
        F.log10(F.sum("count").over(window) / tail_count).alias("surprise"),
    )


def detect_anomalous_orders(
    events: DataFrame, tail_threshold: float = 0.005
) -> DataFrame:
    """Return each order's anomaly ``score``, with its highest-surprisal feature as ``main_reason``.

    ``is_unusual`` flags orders with at least one feature whose tail probability is below ``tail_threshold``.
    """
    orders = materialize(extract_order_features(events))
    # Safe to broadcast: the model has at most a few hundred rows per feature.
    model = F.broadcast(compute_surprisal_scores(orders))
    top_feature = F.max(F.struct("surprise", "trait"))
    return (
        orders.select(
            "sale_id",
            "n_lines",
            "total_sales",
            F.explode("levels").alias("trait", "level"),
        )
        .join(model, ["trait", "level"])
        .groupBy("sale_id", "n_lines", "total_sales")
        .agg(
            F.round(F.sum("surprise"), 6).alias("score"),
            F.when(top_feature["surprise"] > 0, top_feature["trait"]).alias(
                "main_reason"
            ),
            (top_feature["surprise"] > -math.log10(tail_threshold)).alias("is_unusual"),
        )
    )
