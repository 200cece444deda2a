"""Market basket analysis to find products that should be stocked and replenished together."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import (
    count_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    index_baskets,
)


def find_product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_orders`` baskets. ``lift`` is observed over expected co-occurrence."""
    baskets = index_baskets(sales, min_orders)
    pairs = find_frequent_pairs(baskets.contents, min_orders)
    pairs = baskets.named(pairs, "item_a", rarer="product", n_rarer="n_orders")
    pairs = baskets.named(pairs, "item_b", commoner="product", n_commoner="n_orders")
    rarer_sorts_first = F.col("rarer") < F.col("commoner")
    n_rarer = F.col("n_rarer")
    n_commoner = F.col("n_commoner")
    lift_numerator = F.col("n_orders").cast("double") * count_baskets(sales).scalar()
    return pairs.select(
        F.least("rarer", "commoner").alias("product_a"),
        F.greatest("rarer", "commoner").alias("product_b"),
        F.col("n_orders").alias("n_both"),
        F.when(rarer_sorts_first, n_rarer).otherwise(n_commoner).alias("n_a"),
        F.when(rarer_sorts_first, n_commoner).otherwise(n_rarer).alias("n_b"),
        (lift_numerator / (n_rarer.cast("double") * n_commoner)).alias("lift"),
    )


def find_frequent_product_sets(
    sales: DataFrame, min_orders: int = 10, min_support: Decimal = Decimal("0.0002")
) -> DataFrame:
    """Find all itemsets that occur in at least ``min_orders`` baskets and a ``min_support`` fraction of all baskets."""
    n_baskets = count_baskets(sales).first()[0]
    baskets = index_baskets(sales, max(min_orders, math.ceil(min_support * n_baskets)))
    exploded_itemsets = find_frequent_itemsets(baskets).withColumn(
        "item", F.explode("items")
    )
    return (
        baskets.named(exploded_itemsets, "item", product="product")
        .groupBy("items", "n_orders")
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
        .select("products", F.size("items").alias("set_size"), "n_orders")
    )


def group_product_families(
    sales: DataFrame, min_orders: int = 3, min_jaccard: Decimal = Decimal("0.05")
) -> DataFrame:
    """Group products into families by connected component, each labelled with the product name that sorts first.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets and the Jaccard similarity of
    their basket sets is at least ``min_jaccard``.
    """
    baskets = index_baskets(sales, min_orders=1)
    pairs = find_frequent_pairs(baskets.contents, min_orders)
    pairs = baskets.named(
        baskets.named(pairs, "item_a", n_a="n_orders"), "item_b", n_b="n_orders"
    )
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_orders")
    edges = pairs.filter(F.col("n_orders") >= n_union * min_jaccard).select(
        "item_a", "item_b"
    )
    members = baskets.catalog.join(
        connected_components(edges).toDF("item", "root"), "item", "left"
    ).select("product", F.coalesce("root", "item").alias("root"))
    families = members.groupBy("root").agg(
        F.min("product").alias("family"), F.count("*").alias("family_size")
    )
    return members.join(families, "root").drop("root")
