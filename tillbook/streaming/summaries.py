"""Streaming aggregations of checkout messages, each maintained in a Parquet table.

Totals are held in Spark's state store without a watermark, so a late sale updates the period it belongs to. Each
batch emits only the totals that it changed, and only those are written.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillbook.functions.measures import line_count, revenue, units_sold
from tillbook.functions.periods import seconds_between
from tillbook.operators.events import decode_events
from tillbook.operators.frames import union_all
from tillbook.operators.lines import with_calendar_columns
from tillbook.operators.reports import (
    get_monthly_top_products,
    aggregate_monthly_product_sales,
)
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.parquet_tables import MergeTable, SnapshotTable
from tillbook.streaming.runner import Batch, Streams

LATE_THRESHOLD_SECONDS = 3600

# A frequent-items sketch that tracks this many products has a count error below 0.1% of all lines.
MAX_TRACKED_PRODUCTS = 4000


def _write_totals_stream(
    streams: Streams, name: str, totals: DataFrame, folder: str, keys: Sequence[str]
) -> ChangeLog:
    table = ChangeLog(streams.spark, folder, totals.schema, keys)
    streams.each_batch(
        name,
        totals,
        lambda batch: table.merge(batch.rows, batch.load_id),
        mode="update",
    )
    return table


def keep_daily_sales(streams: Streams, messages: DataFrame, folder: str) -> ChangeLog:
    """Maintain line count, units and revenue per sale date. Events with a null date are grouped into one row."""
    lines = with_calendar_columns(
        decode_events(messages, ["quantity_sold", "sale_date", "sales"])
    )
    totals = lines.groupBy("date").agg(line_count(), units_sold(), revenue())
    return _write_totals_stream(streams, "daily_sales", totals, folder, ["date"])


def keep_sliding_demand(
    streams: Streams, messages: DataFrame, folder: str, days: int = 7
) -> ChangeLog:
    """Maintain line count and units per product over sliding windows of ``days`` days.

    The state holds daily totals. Windows that contain a date updated by the batch are recomputed from those totals.
    """
    events = with_calendar_columns(
        decode_events(messages, ["product", "quantity_sold", "sale_date"]).dropna()
    )
    daily_totals = events.groupBy("date", "product").agg(
        line_count(), F.sum("quantity_sold").alias("units")
    )

    def group_by_window(totals: DataFrame) -> GroupedData:
        exploded = totals.withColumn("age", F.explode(F.lit(list(range(days)))))
        return exploded.groupBy(
            "product", F.date_sub("date", "age").alias("period_start")
        )

    sum_aggs = [F.sum(column).alias(column) for column in ("n_lines", "units")]
    daily_table = ChangeLog(
        streams.spark, f"{folder}/days", daily_totals.schema, ["date", "product"]
    )
    schema = group_by_window(daily_table.read()).agg(*sum_aggs).schema
    window_table = ChangeLog(streams.spark, folder, schema, ["period_start", "product"])

    def upsert_windows(batch: Batch) -> None:
        updates = daily_table.merge(batch.rows, batch.load_id)
        min_date, max_date = updates.agg(F.min("date"), F.max("date")).first()
        in_range = F.col("date").between(
            F.date_sub(F.lit(min_date), days - 1), F.date_add(F.lit(max_date), days - 1)
        )
        change_flags = updates.select("date", "product", F.lit(True).alias("changed"))
        window_inputs = union_all(
            [
                daily_table.look_up(updates.select("product"), where=in_range),
                change_flags,
            ]
        )
        window_totals = group_by_window(window_inputs).agg(
            *sum_aggs, F.bool_or("changed").alias("changed")
        )
        window_table.merge(window_totals.filter("changed"), batch.load_id)

    streams.each_batch("sliding_demand", daily_totals, upsert_windows, mode="update")
    return window_table


def keep_feed_health(
    streams: Streams,
    messages: DataFrame,
    folder: str,
    late_seconds: int = LATE_THRESHOLD_SECONDS,
) -> ChangeLog:
    """Track message volume, undated events and till-to-broker latency per topic partition and arrival date."""
    events = decode_events(
        messages, ["sale_date"], keep=["topic_partition", "broker_time"]
    )
    delay = F.floor(seconds_between(F.col("sale_date"), F.col("broker_time"))).cast(
        "bigint"
    )
    totals = (
        events.withColumn("delay", delay)
        .groupBy(
            "topic_partition", F.col("broker_time").cast("date").alias("arrival_date")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.isnull("delay")).alias("n_undated"),
            F.count_if(F.col("delay") > late_seconds).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return _write_totals_stream(
        streams, "feed_health", totals, folder, ["arrival_date", "topic_partition"]
    )


def keep_top_products(
    streams: Streams, messages: DataFrame, folder: str, n: int = 3
) -> MergeTable:
    """Maintain the top ``n`` products by revenue for each month, including ties.

    A return can move a top product below any other, so all totals are stored alongside the ranking and used to
    re-rank the months affected by each batch.
    """
    totals = aggregate_monthly_product_sales(
        with_calendar_columns(
            decode_events(messages, ["product", "sale_date", "sales"])
        )
    )
    keys = ["year", "month", "product"]
    year_month = F.col("year") * 100 + F.col("month")
    totals_table = ChangeLog(streams.spark, f"{folder}/totals", totals.schema, keys)
    ranking_schema = StructType(
        [*totals.schema, StructField("sales_rank", IntegerType())]
    )
    ranking = MergeTable(streams.spark, folder, ranking_schema, keys, year_month)

    def refresh_ranking(batch: Batch) -> None:
        months = (
            totals_table.merge(batch.rows, batch.load_id)
            .select("year", "month")
            .distinct()
            .collect()
        )
        month_filters = [
            (F.col("year") == row.year) & (F.col("month") == row.month)
            for row in months
        ]
        ranking.overwrite_partitions(
            get_monthly_top_products(
                totals_table.read(reduce(or_, month_filters, F.lit(False))), n
            )
        )

    streams.each_batch("top_products", totals, refresh_ranking, mode="update")
    return ranking


def keep_best_sellers(
    streams: Streams,
    messages: DataFrame,
    folder: str,
    min_share: Decimal = Decimal("0.0075"),
) -> SnapshotTable:
    """Track the products whose estimated line count is at least ``min_share`` of all lines.

    The stream's state is a single frequent-items sketch, regardless of catalog size. The default share allows for
    the sketch's error: it includes every product at or above 1% and none below 0.5%.
    """
    sketch = F.call_function(
        "approx_top_k",
        "product",
        F.lit(int(1 / min_share) + 1),
        F.lit(MAX_TRACKED_PRODUCTS),
    )
    summary = (
        decode_events(messages, ["product"])
        .dropna()
        .agg(sketch.alias("top"), F.count("*").alias("total_lines"))
    )
    best_sellers = summary.select(
        F.inline("top").alias("product", "approx_lines"), "total_lines"
    ).filter(F.col("approx_lines") >= F.col("total_lines") * min_share)
    table = SnapshotTable(streams.spark, folder, best_sellers.schema)
    streams.each_batch(
        "best_sellers",
        best_sellers,
        lambda batch: table.replace(batch.rows),
        mode="complete",
    )
    return table
