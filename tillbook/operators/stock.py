"""Stock lists and stock positions (units sold against units stocked).

The product name is the only join key to the stock list and must match exactly. Sales are aggregated per product
before the join, so best sellers do not cause join skew.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    LOW_STOCK_SOLD_RATIO,
    is_low,
    line_count,
    revenue,
    share,
    units_sold,
)
from tillbook.operators.cleaning import empty_to_null
from tillbook.operators.frames import broadcast_if_small
from tillbook.operators.reports import aggregate_by_product
from tillbook.session import materialize

DEFAULT_OPENING_STOCK = 31_000
STOCK_LEVEL_STEP = 1_000
RECENT_DAYS = 28


def validate_stock_list(stock: DataFrame) -> DataFrame:
    """Read and size a stock list once. Raise ``ValueError`` on duplicate products, which would double-count sales."""
    stock = broadcast_if_small(stock.select("product", "stock_quantity"))
    duplicate = (
        aggregate_by_product(stock, line_count()).filter(F.col("n_lines") > 1).first()
    )
    if duplicate is not None:
        raise ValueError(
            f"The stock list has {duplicate.n_lines} rows for {duplicate.product!r}."
        )
    return stock


def units_by_product(sales: DataFrame) -> DataFrame:
    return aggregate_by_product(sales, units_sold())


def compute_opening_stock_level(
    sales: DataFrame, step: int = STOCK_LEVEL_STEP
) -> DataFrame:
    """Return the maximum units sold of any product, and that value rounded up to a multiple of ``step``."""
    max_sold = F.max("total_quantity_sold")
    return units_by_product(sales).agg(
        max_sold.alias("max_sold"),
        (max_sold + F.pmod(-max_sold, step)).alias("stock_quantity"),
    )


def build_opening_stock(
    sales: DataFrame, quantity: int | None = DEFAULT_OPENING_STOCK
) -> DataFrame:
    """Build a stock list with ``quantity`` of each product sold; ``None`` uses :func:`compute_opening_stock_level`."""
    sales = empty_to_null(sales, ["product"])
    if quantity is None:
        # Derive both the product list and the stock level from per-product totals to scan the sales only once.
        product_totals = materialize(units_by_product(sales)).withColumnRenamed(
            "total_quantity_sold", "quantity_sold"
        )
        products = product_totals.select("product")
        stock_level = (
            compute_opening_stock_level(product_totals)
            .select("stock_quantity")
            .scalar()
        )
    else:
        products = sales.select("product").dropna().distinct()
        stock_level = F.lit(quantity)
    return products.withColumn("stock_quantity", stock_level.cast("bigint"))


def join_stock(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Join ``stock_quantity`` onto a batch or streaming DataFrame, dropping products not in the stock list."""
    non_key_columns = [column for column in df.columns if column != "product"]
    return df.join(stock, "product").select(
        "product", "stock_quantity", *non_key_columns
    )


def compute_stock_position(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return units sold and units stocked for each listed product with at least one sale."""
    return join_stock(units_by_product(sales), stock)


def with_remaining_stock(position: DataFrame) -> DataFrame:
    return position.withColumn(
        "remaining", F.col("stock_quantity") - F.col("total_quantity_sold")
    )


def low_stock(
    position: DataFrame, threshold: Decimal = LOW_STOCK_SOLD_RATIO
) -> DataFrame:
    """Filter :func:`compute_stock_position` output to products that sold at least ``threshold`` of their stock."""
    return with_remaining_stock(
        position.filter(is_low(F.col("total_quantity_sold"), threshold))
    )


def compute_product_status(lines: DataFrame, position: DataFrame) -> DataFrame:
    """Join each product's line count and revenue onto :func:`compute_stock_position` output."""
    return position.join(
        aggregate_by_product(lines, line_count(), revenue()), "product"
    )


def find_stock_list_gaps(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Find products omitted from the stock position: listed but never sold, or sold but not listed."""
    product_totals = aggregate_by_product(sales, line_count(), units_sold(), revenue())
    status = F.when(F.isnull("n_lines"), "unsold").when(F.isnull("listed"), "unlisted")
    return (
        stock.withColumn("listed", F.lit(True))
        .join(product_totals, "product", "full")
        .select(
            "product",
            status.alias("status"),
            "stock_quantity",
            *product_totals.columns[1:],
        )
        .filter(F.isnotnull("status"))
        .fillna(0, ["n_lines", "total_quantity_sold"])
    )


def days_of_cover(
    lines: DataFrame, stock: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate each listed product's days of remaining stock at the sales rate of the last ``recent_days``."""
    quantity = F.col("quantity_sold")
    remaining = F.col("remaining")
    recent_units = F.col("recent_units")
    lines_with_age = lines.withColumn(
        "age", F.datediff(lines.agg(F.max("date")).scalar(), "date")
    )
    product_totals = aggregate_by_product(
        lines_with_age,
        units_sold(),
        F.sum(F.when(F.col("age") < recent_days, quantity)).alias("recent_units"),
        F.max(F.when(quantity > 0, F.col("date"))).alias("last_sold"),
    )
    position = with_remaining_stock(
        stock.join(product_totals, "product", "left").fillna(0)
    )
    cover_days = F.when(remaining <= 0, 0.0).when(
        recent_units > 0, share(remaining * float(recent_days), recent_units)
    )
    return position.select(
        "product",
        "remaining",
        "recent_units",
        "last_sold",
        cover_days.alias("days_of_cover"),
    )


def is_complete_revision() -> Column:
    return (
        F.isnotnull("product")
        & F.isnotnull("stock_quantity")
        & F.isnotnull("revised_at")
    )


def agg_latest_revision() -> Column:
    """Return an aggregate that selects the latest stock revision, breaking ties by highest revision id.

    Opening stock has a null timestamp, so any revision supersedes it.
    """
    return F.max(F.struct("revised_at", "revision_id", "stock_quantity"))


def get_current_stock(stock_records: DataFrame) -> DataFrame:
    """Return each product's current stock level, given opening stock and complete revisions in any order."""
    latest = aggregate_by_product(stock_records, agg_latest_revision().alias("latest"))
    return latest.select(
        "product", "latest.stock_quantity", "latest.revision_id", "latest.revised_at"
    )
