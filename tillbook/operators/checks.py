"""Reconciliation checks between data stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import line_count, revenue, rollup_totals, units_sold
from tillbook.operators.frames import join_null_safe


def reconcile_product_totals(
    backup: DataFrame, lines: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Compare totals across the backup, ``sales`` and ``stocks`` for each product in the backup, including null."""
    backup_counts = backup.groupBy("product").agg(F.count("*").alias("backup_rows"))
    sales_totals = lines.groupBy("product").agg(
        F.count("*").alias("sales_rows"), revenue()
    )
    joined = join_null_safe(backup_counts, sales_totals, ["product"], "left").fillna(
        0, ["sales_rows"]
    )
    return joined.join(stocks, "product", "left")


def reconcile_monthly_sales(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return line count, units and revenue per month, plus the units sold of products present in ``stocks``."""
    stocked_units = F.sum(F.when(F.col("stocked"), F.col("total_quantity_sold")))
    return (
        lines.groupBy("year", "month", "product")
        .agg(line_count(), units_sold(), revenue())
        .join(stocks.select("product", F.lit(True).alias("stocked")), "product", "left")
        .groupBy("year", "month")
        .agg(*rollup_totals(), stocked_units.alias("stocked_quantity_sold"))
    )


def join_monthly_sales_with_stocks(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by product and month, including null keys, and left join ``stocks``."""
    totals = line_count(), F.sum("quantity_sold").alias("units"), revenue()
    return (
        lines.groupBy("product", "year", "month")
        .agg(*totals)
        .join(stocks, "product", "left")
    )


def fingerprint(df: DataFrame) -> str:
    """Return a string combining the row count and an order-independent checksum."""
    row_hash = F.xxhash64(*df.columns, *[F.isnull(column) for column in df.columns])
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{count}_rows_{int(checksum or 0) % 2**64:016x}"


def validate_rows_match(original: DataFrame, copy: DataFrame, folder: str) -> None:
    """Raise ``RuntimeError`` if the copy stored in ``folder`` has missing, extra or modified rows."""
    expected = fingerprint(original)
    actual = fingerprint(copy)
    if actual != expected:
        raise RuntimeError(
            f"The copy in {folder} differs from the original: {actual} instead of {expected}."
        )
