"""Streaming ingestion of checkout messages into the backup and the serving tables.

There is no watermark: late sales are always counted, and the only state is one total per product. Each sink runs
as a separate query unless it is given a shared ``fan_out`` of decoded events. Decoding is the most expensive step,
so :func:`ingest` does it once for all three sinks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.functions.measures import units_sold
from tillbook.operators.events import dead_letters, decode_events
from tillbook.operators.lines import fits_serving_tables, to_sales_lines
from tillbook.operators.reports import aggregate_by_product
from tillbook.operators.stock import validate_stock_list, join_stock, units_by_product
from tillbook.plans.backfill import load_sales
from tillbook.session import materialized_briefly
from tillbook.sources import csv_files, files
from tillbook.sources.backup import Backup
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.parquet_tables import AppendTable
from tillbook.sources.serving import ServingTables
from tillbook.sources.topics import Topic
from tillbook.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    BatchStateTable,
    MicroBatchFanOut,
    Streams,
)


def append_stream(
    streams: Streams, name: str, stream: DataFrame, folder: str
) -> AppendTable:
    """Append a stream to a Parquet table with exactly-once semantics."""
    table = AppendTable(streams.spark, folder, stream.schema)
    streams.each_batch(
        name, stream, lambda batch: table.append(batch.rows, batch.load_id)
    )
    return table


def keep_backup(
    streams: Streams,
    messages: DataFrame,
    backup: Backup,
    fan_out: MicroBatchFanOut | None = None,
) -> Backup:
    """Archive every message as a decoded event, preserving its time of day.

    A backup that supports only streaming writes runs as a separate query, even if ``fan_out`` is given.
    """
    if fan_out and backup.takes_batches(streams.spark):
        files.create_dir(streams.spark, backup.folder)
        fan_out.outputs.append(lambda batch: backup.append(batch.rows, batch.load_id))
    else:
        streams.start("backup", backup.writer(decode_events(messages)))
    return backup


def write_sales_stream(
    streams: Streams,
    messages: DataFrame,
    serving: ServingTables,
    quarantine: str,
    fan_out: MicroBatchFanOut | None = None,
) -> ServingTables:
    """Append every event to ``sales`` exactly once, or quarantine it if its product name is too long."""
    serving.create()

    def append_sales(batch: Batch) -> None:
        load_sales(batch.rows, serving, quarantine, batch.load_id)

    if fan_out:
        fan_out.outputs.append(append_sales)
    else:
        with streams.shared("sales", decode_events(messages)) as sales_fan_out:
            sales_fan_out.outputs.append(append_sales)
    return serving


def write_stocks_stream(
    streams: Streams,
    messages: DataFrame,
    stock: DataFrame,
    serving: ServingTables,
    fan_out: MicroBatchFanOut | None = None,
) -> ServingTables:
    """Overwrite ``stocks`` with the running totals after each batch.

    Totals are initialized from the contents of ``sales`` before the first run, so they include backfilled sales. They
    are tracked for every product and joined to the stock list only on write, so the list may change between runs.
    A ``fan_out`` must be passed to :func:`write_sales_stream` first.
    """
    stock = validate_stock_list(stock).filter(fits_serving_tables())
    serving.create()
    backfilled = units_by_product(serving.sales())
    initial_totals = ChangeLog(
        streams.spark,
        f"{streams.checkpoints}/stocks/opening",
        backfilled.schema,
        ["product"],
    )
    initial_totals.create(backfilled)

    def update_from_events(batch: Batch) -> None:
        state = streams.carried_rows(fan_out.name, initial_totals.schema)
        with materialized_briefly(
            _compute_running_totals(batch, state, initial_totals, serving)
        ) as totals:
            state.save(batch, totals)
            serving.replace_stocks(join_stock(totals, stock))

    def update_from_totals(batch: Batch) -> None:
        # State is committed only when the batch is fully consumed, which a join with an empty stock list would skip.
        with materialized_briefly(batch.rows) as live_totals:
            totals = aggregate_by_product(
                live_totals.unionByName(initial_totals.read()),
                units_sold("total_quantity_sold"),
            )
            serving.replace_stocks(join_stock(totals, stock))

    if fan_out:
        fan_out.outputs.append(update_from_events)
    else:
        totals_stream = units_by_product(
            decode_events(messages, ["product", "quantity_sold"])
        )
        streams.each_batch("stocks", totals_stream, update_from_totals, mode="complete")
    return serving


def _compute_running_totals(
    batch: Batch,
    state: BatchStateTable,
    initial_totals: ChangeLog,
    serving: ServingTables,
) -> DataFrame:
    """Return the cumulative units sold per product, including this batch."""
    if batch.number == 0:
        previous_totals = initial_totals.read()
    elif state.saved_before(batch):
        previous_totals = state.before(batch)
    else:
        # Until now this query wrote only ``sales``, which already includes this batch, so recompute from it.
        return units_by_product(serving.sales())
    previous_totals = previous_totals.withColumnRenamed(
        "total_quantity_sold", "quantity_sold"
    )
    return units_by_product(
        batch.rows.select(*previous_totals.columns).unionByName(previous_totals)
    )


def keep_dead_letters(
    streams: Streams, messages: DataFrame, folder: str
) -> AppendTable:
    """Write invalid messages to a dead-letter table with their raw bytes, which the backup does not store."""
    return append_stream(streams, "dead_letters", dead_letters(messages), folder)


def show_sales(
    streams: Streams,
    messages: DataFrame,
    rows_shown: int | None = None,
    folder: str | None = None,
) -> AppendTable | None:
    """Print each batch's id and untruncated sales lines, limited to the first ``rows_shown`` if given.

    Rows are fetched one partition at a time. If ``folder`` is given, they are appended to a table there instead.
    """
    lines = to_sales_lines(decode_events(messages))
    debug_schema = StructType([StructField("batch_id", LongType()), *lines.schema])
    debug_table = AppendTable(streams.spark, folder, debug_schema) if folder else None

    def show_batch(batch: Batch) -> None:
        preview = batch.rows if rows_shown is None else batch.rows.limit(rows_shown)
        if debug_table:
            debug_table.append(
                preview.withColumn("batch_id", F.lit(batch.number).cast("bigint")),
                batch.load_id,
            )
            return
        print(f"Batch {batch.number}\n{' | '.join(preview.columns)}")
        for row in preview.toLocalIterator():
            print(*["NULL" if value is None else value for value in row], sep=" | ")

    streams.each_batch("debug", lines, show_batch)
    return debug_table


def ingest(
    streams: Streams,
    messages: DataFrame,
    stock: DataFrame,
    backup: Backup,
    serving: ServingTables,
    quarantine: str,
) -> None:
    """Stream messages to the backup and both serving tables from a single read of the source."""
    with streams.shared("sales", decode_events(messages)) as fan_out:
        keep_backup(streams, messages, backup, fan_out)
        write_sales_stream(streams, messages, serving, quarantine, fan_out)
        write_stocks_stream(streams, messages, stock, serving, fan_out)


def run_live_ingest(
    spark: SparkSession,
    topic: Topic,
    stock_file: str,
    backup: Backup,
    serving: ServingTables,
    quarantine: str,
    checkpoints: str,
    start: str = "latest",
    interval: str | None = DEFAULT_INTERVAL,
    debug: bool = False,
    debug_rows: int | None = None,
) -> None:
    """Run :func:`ingest` on a topic until a sink fails or, with ``interval=None``, the topic is drained."""
    with Streams(spark, checkpoints, interval) as streams:
        messages = streams.subscribe(topic, start)
        ingest(
            streams,
            messages,
            csv_files.read_stock(spark, stock_file),
            backup,
            serving,
            quarantine,
        )
        if debug:
            show_sales(streams, messages, debug_rows)
