"""Table maintenance jobs: upsert corrections and compact the backup and the sales table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import line_count, revenue, units_sold
from tillbook.operators.checks import fingerprint
from tillbook.operators.cleaning import split_valid_and_rejected
from tillbook.operators.frames import union_all
from tillbook.operators.stock import (
    validate_stock_list,
    get_current_stock,
    is_complete_revision,
)
from tillbook.schemas import SALE_COLUMNS, STOCK_REVISIONS
from tillbook.session import materialize
from tillbook.sources.backup import Backup
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.parquet_tables import AppendTable, MergeTable, by_month
from tillbook.sources.serving import CatalogTables


def _add_to_quarantine(df: DataFrame, quarantine: str) -> None:
    """Append rows to the quarantine table, using their fingerprint as the load ID so reruns are idempotent."""
    df = materialize(df)
    AppendTable(df.sparkSession, quarantine, df.schema).append(df, fingerprint(df))


def open_history(history: DataFrame, path: str) -> MergeTable:
    """Open the month-partitioned sales history table, seeding it from ``history`` on first use only."""
    seed_df = history.select(*SALE_COLUMNS, F.lit("history").alias("origin"))
    table = MergeTable(
        seed_df.sparkSession,
        path,
        seed_df.schema,
        ["sale_id", "product"],
        by_month("sale_date"),
    )
    table.create(seed_df)
    return table


def merge_new_extracts(
    raw_orders: DataFrame, history: MergeTable, quarantine: str
) -> None:
    """Clean raw order lines and upsert them into the sales history, keyed by order and product.

    A correction may change a line's date, so keys are matched across all monthly partitions. Only partitions that
    gain or lose a row are rewritten.
    """
    sales, rejected = split_valid_and_rejected(raw_orders)
    _add_to_quarantine(rejected, quarantine)
    history.merge(sales.withColumn("origin", F.lit("extract")))


def open_stock_list(opening_stock: DataFrame, path: str) -> ChangeLog:
    """Open the stock table with its revision metadata, seeding it from ``opening_stock`` on first use only."""
    table = ChangeLog(opening_stock.sparkSession, path, STOCK_REVISIONS, ["product"])
    null_cols = {
        name: F.lit(None).cast(STOCK_REVISIONS[name].dataType)
        for name in ("revision_id", "revised_at")
    }
    table.create(validate_stock_list(opening_stock).withColumns(null_cols))
    return table


def apply_stock_revisions(
    revisions: DataFrame, stock_table: ChangeLog, quarantine: str
) -> None:
    """Upsert revisions into the stock table. An older revision never overwrites a newer one, even across runs."""
    _add_to_quarantine(revisions.filter(~is_complete_revision()), quarantine)
    valid_revisions = revisions.filter(is_complete_revision())
    existing_stock = stock_table.look_up(valid_revisions.select("product"))
    stock_table.merge(
        get_current_stock(union_all([existing_stock, valid_revisions])), "revisions"
    )


def _count_files() -> Column:
    return F.count_distinct("file").alias("n_files")


def compact_backup(spark: SparkSession, backup: Backup, target_path: str) -> DataFrame:
    """Compact the backup into a few large files per month, verify them, and return monthly statistics.

    Subsequent backup reads use ``target_path`` instead of the original files, along with any newer files.
    """
    first_sale = F.min("sale_date").alias("first_sale")
    last_sale = F.max("sale_date").alias("last_sale")
    monthly_groups = backup.compact(spark, target_path).groupBy("year", "month")
    return monthly_groups.agg(
        F.count("*").alias("n_events"), first_sale, last_sale, revenue(), _count_files()
    )


def compact_sales_table(serving: CatalogTables) -> DataFrame:
    """Compact the small loads of ``sales`` into its monthly partitions and return monthly statistics."""
    serving.fold_sales()
    return (
        serving.sales_with_files()
        .groupBy("year", "month")
        .agg(line_count(), units_sold(), revenue(), _count_files())
    )
