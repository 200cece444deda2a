"""The shop's input tables, each stored as ``<data_dir>/<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators.frames import spread
from tillbook.operators.lines import with_calendar_columns
from tillbook.session import create_scratch_dir
from tillbook.sources import csv_files, files
from tillbook.sources.parquet_tables import overwrite_table

TABLES = {
    "raw_orders": schemas.RAW_ORDERS,
    "extract_files": schemas.EXTRACT_FILES,
    "sale_history": schemas.SALES,
    "sale_messages": schemas.MESSAGES,
    "opening_stock": schemas.STOCK_LIST,
    "stock_revisions": schemas.STOCK_REVISIONS,
}

# The (reader, writer) pair for each table that has a CSV format.
CSV_FORMATS = {
    "raw_orders": (
        partial(csv_files.read_extracts, mixed_layouts=True),
        csv_files.write_extracts,
    ),
    "sale_history": (csv_files.read_sales, csv_files.write_sales),
    "opening_stock": (csv_files.read_stock, csv_files.write_stock),
}

# Repartition threshold. A smaller table may be a single row group, read by one task. A larger one isn't worth a shuffle.
SMALL_TABLE_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history and add calendar columns."""
    return with_calendar_columns(read_table(spark, data_dir, "sale_history"))


def import_csv(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    """Overwrite a table with the contents of the CSV file or directory at ``path``."""
    read_csv, _ = CSV_FORMATS[name]
    overwrite_table(read_csv(spark, path), f"{data_dir}/{name}.parquet")


def export_csv(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table's rows unchanged as compressed CSV to a scratch directory and return its path."""
    _, write_csv = CSV_FORMATS[name]
    output_dir = f"{create_scratch_dir(spark)}/{name}"
    df = read_table(spark, data_dir, name)
    is_small = (
        files.get_dir_size(spark, f"{data_dir}/{name}.parquet") <= SMALL_TABLE_BYTES
    )
    write_csv(spread(df) if is_small else df, output_dir, compressed=True)
    return output_dir
