"""Fuzzy matching of misspelt product names against the stock list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import units_sold
from tillbook.functions.names import normalize_name, wildcard_key, wildcard_slots
from tillbook.operators.frames import spread, union_all
from tillbook.operators.ordering import sort_with_salt
from tillbook.operators.reports import aggregate_by_product
from tillbook.operators.stock import join_stock, units_by_product, with_remaining_stock
from tillbook.session import materialize

_JOIN_KEYS = ["key_high", "key_low"]


def _generate_blocking_keys(names: DataFrame, id_col: str) -> DataFrame:
    slots = names.withColumn("slot", F.explode(wildcard_slots(F.col("normal"))))
    return slots.select(id_col, *wildcard_key(F.col("normal"), F.col("slot")))


def match_unstocked_names(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Match each sold product missing from the stock list to the nearest stocked name within edit distance 1.

    Names are normalized before comparison, and ties go to the stocked name that sorts first. Fuzzy matches come
    from an equi-join on wildcard blocking keys. Only the first stocked name is kept for each key, so a sold name
    joins to at most one candidate per key however many names are similar, and no match is missed.
    """
    normalized_name = normalize_name(F.col("product")).alias("normal")
    # Replace names with order-preserving IDs to keep the many blocking key rows small.
    stocked = sort_with_salt(
        stock.select(F.col("product").alias("name"), normalized_name), [F.col("name")]
    )
    stocked = materialize(stocked.withColumn("number", F.monotonically_increasing_id()))
    unstocked = materialize(
        units_by_product(sales)
        .join(stock, "product", "left_anti")
        .select("*", normalized_name)
        .join(
            stocked.groupBy("normal").agg(F.min("name").alias("same")), "normal", "left"
        )
    )
    min_id = F.min("number").alias("number")
    fuzzy_matches = (
        _generate_blocking_keys(spread(unstocked.filter(F.isnull("same"))), "product")
        .join(
            _generate_blocking_keys(stocked, "number")
            .groupBy(*_JOIN_KEYS)
            .agg(min_id)
            .hint("merge"),
            _JOIN_KEYS,
        )
        .groupBy("product")
        .agg(min_id)
        .join(stocked.select("number", F.col("name").alias("near")), "number")
    )
    return unstocked.join(fuzzy_matches, "product", "left").select(
        "product",
        "total_quantity_sold",
        F.coalesce("same", "near").alias("matched_product"),
        F.when(F.isnotnull("same"), 0).when(F.isnotnull("near"), 1).alias("distance"),
    )


def compute_corrected_stock_position(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute the stock position, attributing ``misspelt_units`` to the stocked product their name matches."""
    totals = materialize(units_by_product(sales).toDF("product", "quantity_sold"))
    matches = match_unstocked_names(totals, stock).select(
        F.col("matched_product").alias("product"),
        F.col("total_quantity_sold").alias("quantity_sold"),
        F.col("total_quantity_sold").alias("misspelt_units"),
    )
    misspelt_units = F.zeroifnull(F.sum("misspelt_units")).alias("misspelt_units")
    return with_remaining_stock(
        join_stock(
            aggregate_by_product(
                union_all([totals, matches]), units_sold(), misspelt_units
            ),
            stock,
        )
    )
