"""Item-to-item product recommendations for the checkout."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.cooccurrence import (
    find_frequent_pairs,
    index_baskets,
    select_purchases,
)
from tillbook.operators.frames import broadcast_if_small

# Minimum support for a pair; fewer co-occurrences are not enough evidence of an association.
_MIN_SHARED_BASKETS = 3


def recommend_products(sales: DataFrame, n: int = 5, min_orders: int = 10) -> DataFrame:
    """Return the top ``n`` recommendations per product, considering only products in at least ``min_orders`` baskets.

    ``position`` ranks them by co-occurrence count, falling back to best sellers for any remaining positions.
    """
    baskets = index_baskets(sales, min_orders)
    both_directions = F.explode(
        F.create_map("item_a", "item_b", "item_b", "item_a")
    ).alias("item", "partner")
    cooccurrences = find_frequent_pairs(baskets.contents, _MIN_SHARED_BASKETS).select(
        both_directions, "n_orders"
    )
    # Item IDs increase with popularity. Take n + 1 because a best seller cannot be recommended for itself.
    best_sellers = (
        baskets.catalog.orderBy(F.desc("item"))
        .limit(n + 1)
        .agg(F.collect_list("item"))
        .scalar()
    )
    fallbacks = baskets.catalog.select("item", best_sellers.alias("partners")).select(
        "item", F.explode("partners").alias("partner"), F.lit(0).alias("n_orders")
    )
    position = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("n_orders"), F.desc("partner"))
    )
    candidates = (
        cooccurrences.unionByName(fallbacks.filter(F.col("item") != F.col("partner")))
        .groupBy("item", "partner")
        .agg(F.max("n_orders").alias("n_orders"))
    )
    ranked = baskets.named(candidates, "partner", recommended="product").withColumn(
        "position", position
    )
    top_n = baskets.named(
        ranked.filter(F.col("position") <= n), "item", product="product"
    )
    return top_n.select("product", "position", "recommended")


def count_recommendation_hits(
    recommendations: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add ``test_orders``: the number of baskets in ``sales`` containing both the product and its recommendation."""
    recommendations = broadcast_if_small(recommendations)
    purchases = select_purchases(sales).distinct()
    hits = (
        purchases.join(recommendations, "product")
        .join(
            purchases.toDF("sale_id", "recommended"),
            ["sale_id", "recommended"],
            "left_semi",
        )
        .groupBy("product", "position")
        .agg(F.count("*").alias("test_orders"))
    )
    return hits.join(recommendations, ["product", "position"], "right").select(
        *recommendations.columns, F.zeroifnull("test_orders").alias("test_orders")
    )


def backtest_recommendations(
    lines: DataFrame, cutoff: dt.date, n: int = 5
) -> DataFrame:
    """Train recommendations on lines before the cutoff and count their hits on or after it."""
    return count_recommendation_hits(
        recommend_products(lines.filter(F.col("date") < cutoff), n),
        lines.filter(F.col("date") >= cutoff),
    )
