"""Streaming ingestion and cleaning of branch CSV extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import (
    drop_empty_rows,
    drop_header_rows,
    parse_order_lines,
    select_valid_sales,
)
from tillbook.operators.extracts import union_extracts
from tillbook.schemas import ORDER_COLUMNS, REJECTED_LINES, SALES
from tillbook.sources.parquet_tables import AppendTable
from tillbook.streaming.runner import Batch, Streams, cached


def prepare_landing_files(
    streams: Streams, files: DataFrame, folder: str, quarantine: str
) -> AppendTable:
    """Deduplicate order lines across files, append valid ones to the prepared sales table and quarantine the rest.

    Duplicates can arrive months later, so the deduplication state never expires. It stores a 32-byte digest per
    line instead of the full text.
    """
    sales_table = AppendTable(streams.spark, folder, SALES)
    quarantine_table = AppendTable(streams.spark, quarantine, REJECTED_LINES)
    order_lines = union_extracts(files, distinct_within_file=True).withColumnRenamed(
        "file_name", "source_file"
    )
    deduplicated_df = (
        drop_header_rows(drop_empty_rows(order_lines))
        .withColumn("digest", F.unhex(F.sha2(F.to_json(F.array(*ORDER_COLUMNS)), 256)))
        .dropDuplicates(["digest"])
    )

    def write_batch(batch: Batch) -> None:
        with cached(parse_order_lines(batch.rows)) as parsed_df:
            sales_table.append(select_valid_sales(parsed_df), batch.load_id)
            quarantine_table.append_if_any(
                parsed_df.filter(F.isnotnull("reason")), batch.load_id
            )

    streams.each_batch(
        "prepare_extracts",
        deduplicated_df.select(*ORDER_COLUMNS, "source_file"),
        write_batch,
    )
    return sales_table
