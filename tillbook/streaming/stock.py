"""Streaming stock tables that are initialized from historical sales or updated by stock revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import units_sold
from tillbook.operators.events import decode_events
from tillbook.operators.frames import broadcast_if_small, union_all
from tillbook.operators.lines import fits_serving_tables
from tillbook.operators.reports import aggregate_by_product
from tillbook.operators.stock import (
    validate_stock_list,
    is_complete_revision,
    join_stock,
    agg_latest_revision,
    compute_stock_position,
    units_by_product,
    with_remaining_stock,
)
from tillbook.sources import files
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.serving import ServingTables
from tillbook.streaming.runner import Batch, Streams, cached


def _store_order_ids(history: DataFrame, folder: str) -> DataFrame:
    """Write the distinct historical order ids once and read them back. Sorting lets range filters skip most files."""
    spark = history.sparkSession
    order_ids = history.select("sale_id")
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        order_ids.distinct().orderBy("sale_id").write.parquet(folder, mode="overwrite")
    return spark.read.schema(order_ids.schema).parquet(folder)


class IncrementalStockTotals:
    """Historical and live units sold per stocked product, maintained incrementally in ``folder``.

    ``stock`` must come from :func:`validate_stock_list`. Pass the historical stock ``position`` if already computed.
    """

    def __init__(
        self,
        history: DataFrame,
        stock: DataFrame,
        folder: str,
        position: DataFrame | None = None,
    ) -> None:
        self._stock = stock.filter(fits_serving_tables())
        self._counted_orders = _store_order_ids(history, f"{folder}/counted_orders")
        if position is None:
            position = compute_stock_position(history, self._stock)
        backfilled = position.select(
            "product",
            "stock_quantity",
            F.col("total_quantity_sold").alias("history_units"),
            F.lit(None).cast("bigint").alias("live_units"),
            "total_quantity_sold",
        )
        self.table = ChangeLog(
            history.sparkSession, folder, backfilled.schema, ["product"]
        )
        self.table.create(backfilled)

    def not_replayed(self, events: DataFrame) -> DataFrame:
        """Return the events whose order id is not in the history.

        The batch's order ids are broadcast when small, so a typical batch does not shuffle the history.
        """
        order_ids = broadcast_if_small(events.select("sale_id").distinct())
        min_id, max_id = order_ids.agg(F.min("sale_id"), F.max("sale_id")).first()
        candidates = self._counted_orders.filter(
            F.col("sale_id").between(F.lit(min_id), F.lit(max_id))
        )
        return events.join(
            candidates.join(order_ids, "sale_id", "left_semi"), "sale_id", "left_anti"
        )

    def add(self, events: DataFrame, load_id: str) -> None:
        """Add a batch's units to the product totals, unless already merged. A sum with no input values is null."""
        if self.table.has_merged(load_id):
            return
        batch_totals = units_by_product(events).withColumn(
            "live_units", F.col("total_quantity_sold")
        )
        combined = union_all(
            [batch_totals, self.table.look_up(events.select("product"))]
        )
        sum_aggs = [
            F.sum(column).alias(column)
            for column in ("history_units", "live_units", "total_quantity_sold")
        ]
        self.table.merge(
            join_stock(aggregate_by_product(combined, *sum_aggs), self._stock), load_id
        )


def continue_from_history(
    streams: Streams,
    messages: DataFrame,
    history: DataFrame,
    stock: DataFrame,
    folder: str,
    serving: ServingTables | None = None,
) -> ChangeLog:
    """Backfill a stocks table from the history on the first run, then add live sales to it.

    Events whose order is already in the history are skipped as replays. If ``serving`` is given, its ``stocks``
    table is kept in sync.
    """
    stock_totals = IncrementalStockTotals(history, validate_stock_list(stock), folder)

    def publish() -> None:
        if serving is not None:
            serving.create()
            serving.replace_stocks(stock_totals.table.read())

    def update_totals(batch: Batch) -> None:
        with cached(batch.rows) as events, cached(
            stock_totals.not_replayed(events)
        ) as new_events:
            stock_totals.add(new_events, batch.load_id)
        publish()

    publish()
    streams.each_batch(
        "continued_stocks",
        decode_events(messages, ["sale_id", "product", "quantity_sold"]),
        update_totals,
    )
    return stock_totals.table


def keep_revised_stock(
    streams: Streams,
    messages: DataFrame,
    revisions: DataFrame,
    stock: DataFrame,
    folder: str,
) -> ChangeLog:
    """Maintain each product's remaining stock from a stream of sales and a stream of stock revisions.

    Both streams are unioned into one aggregation, a sum and a maximum per product, so the result does not depend
    on how they interleave and includes sales made before a product was first listed.
    """
    stock = validate_stock_list(stock)
    initial_stock = with_remaining_stock(
        stock.withColumn("total_quantity_sold", F.lit(0).cast("bigint"))
    )
    table = ChangeLog(streams.spark, folder, initial_stock.schema, ["product"])
    table.create(initial_stock)

    sales = decode_events(messages, ["product", "quantity_sold"])
    changes = union_all([sales, revisions.filter(is_complete_revision())])
    totals = aggregate_by_product(
        changes,
        units_sold(),
        agg_latest_revision()["stock_quantity"].alias("revised_to"),
    )

    def upsert_stock(batch: Batch) -> None:
        updates = batch.rows.join(stock, "product", "left").select(
            "product",
            F.coalesce("revised_to", "stock_quantity").alias("stock_quantity"),
            F.zeroifnull("total_quantity_sold").alias("total_quantity_sold"),
        )
        table.merge(
            with_remaining_stock(updates.filter(F.isnotnull("stock_quantity"))),
            batch.load_id,
        )

    streams.each_batch("revised_stock", totals, upsert_stock, mode="update")
    return table
