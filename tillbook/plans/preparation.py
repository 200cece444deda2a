"""Jobs that prepare the sales file from order extracts, seed the stock file and publish sale events."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import split_valid_and_rejected
from tillbook.operators.events import encode_events
from tillbook.operators.ordering import TIME_ORDER, ascending, sort_with_salt
from tillbook.operators.stock import DEFAULT_OPENING_STOCK, build_opening_stock
from tillbook.sources import csv_files, files
from tillbook.sources.parquet_tables import overwrite_table
from tillbook.sources.topics import Topic


class RejectedLinesError(ValueError):
    """Raised in strict mode when an order line cannot be parsed."""


def quarantine_rejected_lines(
    rejected: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return the raw lines that failed parsing. If ``strict``, raise when there are any."""
    rejected = overwrite_table(rejected, quarantine)
    example = rejected.first() if strict else None
    if example is not None:
        raise RejectedLinesError(
            f"{rejected.count()} lines were rejected, such as order {example.order_id!r} in "
            f"{example.source_file} ({example.reason}). They are in {quarantine}."
        )
    return rejected


def prepare_sales(
    spark: SparkSession,
    extracts: str,
    sales_file: str,
    quarantine: str,
    strict: bool = False,
    mixed_layouts: bool = False,
    multi_line: bool = False,
) -> None:
    """Clean and parse a directory of order extracts, and write the sales sorted by timestamp, nulls last."""
    files.require_disjoint_paths(spark, extracts, sales_file, quarantine)
    sales, rejected = split_valid_and_rejected(
        csv_files.read_extracts(spark, extracts, mixed_layouts, multi_line)
    )
    quarantine_rejected_lines(rejected, quarantine, strict)
    csv_files.write_sales(sort_with_salt(sales, ascending(TIME_ORDER)), sales_file)


def seed_stock(
    sales: DataFrame, stock_file: str, quantity: int | None = DEFAULT_OPENING_STOCK
) -> None:
    """Write a stock file with ``quantity`` units of each product sold; ``None`` means enough for the best seller."""
    csv_files.write_stock(build_opening_stock(sales, quantity), stock_file)


def publish_events(
    spark: SparkSession, sales_file: str, topic: Topic, multi_line: bool = True
) -> None:
    """Publish each prepared sales line as a JSON message with no key, blocking until all are delivered."""
    topic.publish(encode_events(csv_files.read_sales(spark, sales_file, multi_line)))
