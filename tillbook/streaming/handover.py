"""Backfill the serving tables from historical data, then stream live events into the same tables."""

from pyspark.sql import DataFrame

from tillbook.operators.events import decode_events
from tillbook.operators.lines import fits_serving_tables
from tillbook.operators.stock import validate_stock_list, compute_stock_position
from tillbook.plans.backfill import load_sales, load_serving_tables
from tillbook.session import materialize
from tillbook.sources import csv_files, files
from tillbook.sources.backup import Backup
from tillbook.sources.serving import ServingTables
from tillbook.streaming.ingest import keep_backup
from tillbook.streaming.runner import Batch, Streams, cached
from tillbook.streaming.stock import IncrementalStockTotals


def backfill_and_stream_to_serving(
    streams: Streams,
    messages: DataFrame,
    sales_file: str,
    stock_file: str,
    backup: Backup,
    serving: ServingTables,
    quarantine: str,
    multi_line: bool = True,
) -> None:
    """Backfill the serving tables from the CSV files on the first run, then stream to them and to the backup.

    Every event is written to the backup. Events whose order is already in the history are treated as replays and
    excluded from the serving tables. One query writes both tables, so ``stocks`` is consistent with ``sales`` after
    every batch.
    """
    spark = streams.spark
    marker_path = f"{streams.checkpoints}/history_loaded"
    history = csv_files.read_sales(spark, sales_file, multi_line)
    stock = csv_files.read_stock(spark, stock_file)
    stock, position = validate_stock_list(stock), None
    if not files.exists(spark, marker_path):
        history = materialize(history)
        position = materialize(
            compute_stock_position(history, stock.filter(fits_serving_tables()))
        )
        load_serving_tables(history, stock, serving, quarantine, position=position)
        files.write_note(spark, marker_path, "")
    serving.create()
    stock_totals = IncrementalStockTotals(
        history, stock, f"{streams.checkpoints}/totals", position
    )

    def write_to_serving(batch: Batch) -> None:
        with cached(stock_totals.not_replayed(batch.rows)) as new_events:
            load_sales(new_events, serving, quarantine, batch.load_id)
            stock_totals.add(new_events, batch.load_id)
        serving.replace_stocks(stock_totals.table.read())

    with streams.shared("serving", decode_events(messages)) as fan_out:
        keep_backup(streams, messages, backup, fan_out)
        fan_out.outputs.append(write_to_serving)
