"""Co-occurrence counts for products, product pairs and larger itemsets across orders.

An order's basket is the set of products it contains with a positive quantity. All counts are exact and
include baskets of every size, but the work per key is bounded: only baskets of up to ``TILE_SIZE``
products are processed without tiling.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import broadcast_if_small, union_all
from tillbook.session import materialize, materialize_as_table

# Baskets with more products than this are bulk baskets, and are split into tiles of about this size.
TILE_SIZE = 64

# Bounds the lookups per pair in find_frequent_pairs. Does not affect the resulting counts.
_MAX_DEFERRED_BASKETS = 16


@dataclass(frozen=True)
class IndexedBaskets:
    """Baskets with product names encoded as item IDs, assigned in ascending order of sales line count.

    ``contents`` has ``sale_id`` and ``item``. ``catalog`` has ``item``, ``product`` and ``n_orders`` for the
    products that appear in at least ``min_orders`` baskets.
    """

    catalog: DataFrame
    contents: DataFrame
    min_orders: int

    def named(self, df: DataFrame, item_col: str, **columns: str) -> DataFrame:
        """Join the catalog on ``item_col``, adding the columns given as ``alias=catalog_column``."""
        catalog_cols = [F.col(source).alias(name) for name, source in columns.items()]
        return df.join(
            self.catalog.select(F.col("item").alias(item_col), *catalog_cols), item_col
        )


def select_purchases(sales: DataFrame) -> DataFrame:
    """Select ``sale_id`` and ``product`` from lines with a non-null product and a positive quantity."""
    return sales.filter(F.isnotnull("product") & (F.col("quantity_sold") > 0)).select(
        "sale_id", "product"
    )


def count_baskets(sales: DataFrame) -> DataFrame:
    return select_purchases(sales).agg(F.count_distinct("sale_id"))


def index_baskets(sales: DataFrame, min_orders: int) -> IndexedBaskets:
    """Assign item IDs to products, first pruning those with too few lines to be in ``min_orders`` baskets."""
    purchases = select_purchases(sales)
    item_ids = broadcast_if_small(
        purchases.groupBy("product")
        .count()
        .filter(F.col("count") >= min_orders)
        .orderBy("count", F.desc("product"))
        .select("product", F.monotonically_increasing_id().alias("item"))
    )
    contents = materialize(
        purchases.join(item_ids, "product").select("sale_id", "item").distinct()
    )
    counts = contents.groupBy("item").agg(F.count("*").alias("n_orders"))
    catalog = materialize(
        counts.filter(F.col("n_orders") >= min_orders).join(item_ids, "item")
    )
    return IndexedBaskets(catalog, contents, min_orders)


def _generate_small_basket_pairs(contents: DataFrame) -> DataFrame:
    baskets = contents.groupBy("sale_id").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return baskets.select(
        "items", F.posexplode("items").alias("index", "item_a")
    ).select("item_a", F.explode(later_items).alias("item_b"))


def _generate_bulk_basket_pairs(contents: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs with a self-join in which each join key covers only two tiles of one basket."""
    n_tiles = F.ceil(F.col("size") / tile_size)
    tiled = contents.select(
        "sale_id",
        "item",
        F.pmod(F.xxhash64("item"), n_tiles).alias("own_tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other_tile"),
    )
    left = tiled.toDF("sale_id", "item_a", "tile_a", "tile_b")
    right = tiled.toDF("sale_id", "item_b", "tile_b", "tile_a")
    pairs = left.join(right.hint("merge"), ["sale_id", "tile_a", "tile_b"])
    return pairs.filter(F.col("item_a") < F.col("item_b")).select("item_a", "item_b")


def _add_deferred_basket_counts(
    pairs: DataFrame, deferred: DataFrame, bulk: DataFrame, min_orders: int
) -> DataFrame:
    """Add co-occurrences in deferred baskets to the counts of pairs that can still reach ``min_orders``."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("sale_id"))
    deferred_sale_ids = F.array_union("aside_a", "aside_b")
    membership = bulk.select("sale_id", "item", F.lit(True))
    contains_both = F.col("holds_a") & F.col("holds_b")
    return (
        pairs.join(deferred_by_item.toDF("item_a", "aside_a"), "item_a", "left")
        .join(deferred_by_item.toDF("item_b", "aside_b"), "item_b", "left")
        .filter(
            F.col("n_orders") + F.zeroifnull(F.array_size(deferred_sale_ids))
            >= min_orders
        )
        .select(
            "item_a",
            "item_b",
            "n_orders",
            F.explode_outer(deferred_sale_ids).alias("sale_id"),
        )
        .join(
            membership.toDF("sale_id", "item_a", "holds_a"),
            ["sale_id", "item_a"],
            "left",
        )
        .join(
            membership.toDF("sale_id", "item_b", "holds_b"),
            ["sale_id", "item_b"],
            "left",
        )
        .filter(contains_both | (F.col("n_orders") >= min_orders))
        .groupBy("item_a", "item_b")
        .agg((F.max("n_orders") + F.count_if(contains_both)).alias("n_orders"))
    )


def find_frequent_pairs(
    contents: DataFrame, min_orders: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs (``item_a`` < ``item_b``) found in at least ``min_orders`` baskets, with their ``n_orders``.

    Pair generation is quadratic in basket size, so bulk baskets use prefix filtering (Chaudhuri et al.,
    ICDE 2006). For each product, up to ``min_orders - 1`` of its largest bulk baskets are deferred. The smallest
    basket containing a frequent pair cannot be deferred for either product, so the remaining baskets generate
    every such pair, and deferred baskets only need to be checked for existing candidates.
    """
    sizes = contents.groupBy("sale_id").agg(F.count("*").alias("size"))
    bulk_sizes = broadcast_if_small(sizes.filter(F.col("size") > tile_size))
    small_basket_pairs = _generate_small_basket_pairs(
        contents.join(bulk_sizes, "sale_id", "left_anti")
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("item_a", "item_b").agg(F.count("*").alias("n_orders"))

    if bulk_sizes.isEmpty():
        return count_pairs(small_basket_pairs).filter(F.col("n_orders") >= min_orders)

    bulk = materialize(contents.join(bulk_sizes, "sale_id"))
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "sale_id")
    )
    deferred = materialize(
        bulk.withColumn("place", size_rank).filter(
            F.col("place") <= min(min_orders - 1, _MAX_DEFERRED_BASKETS)
        )
    )
    remaining = bulk.join(deferred, ["sale_id", "item"], "left_anti")
    pairs = count_pairs(
        small_basket_pairs.unionByName(
            _generate_bulk_basket_pairs(remaining, tile_size)
        )
    )
    return _add_deferred_basket_counts(pairs, deferred, bulk, min_orders).filter(
        F.col("n_orders") >= min_orders
    )


def find_frequent_itemsets(baskets: IndexedBaskets) -> DataFrame:
    """Return frequent itemsets of every size as ``items``, sorted ascending, and ``n_orders``.

    Itemsets are extended one item at a time, and only to candidates whose two overlapping subsets are frequent.
    Items are added in ascending frequency order, so a best seller's many baskets have few candidates to check.
    """
    pairs = broadcast_if_small(
        find_frequent_pairs(baskets.contents, baskets.min_orders)
    )
    levels = [
        baskets.catalog.select(F.array("item").alias("items"), "n_orders"),
        pairs.select(F.array("item_a", "item_b").alias("items"), "n_orders"),
    ]

    def extend_itemsets(
        occurrences: DataFrame, candidates: DataFrame, contents: DataFrame
    ) -> DataFrame:
        """Extend each itemset occurrence with each candidate item that is in the same basket."""
        matches = occurrences.join(candidates, "items").join(
            contents, ["sale_id", "item"]
        )
        return materialize_as_table(
            matches.select(
                "sale_id", F.array_append("items", F.col("item")).alias("items")
            )
        )

    occurrences = extend_itemsets(
        baskets.contents.select("sale_id", F.array("item").alias("items")),
        pairs.select(F.array("item_a").alias("items"), F.col("item_b").alias("item")),
        baskets.contents.join(
            pairs.select(F.col("item_b").alias("item")), "item", "left_semi"
        ),
    )
    while not levels[-1].isEmpty():
        overlap_size = len(levels) - 1
        last_item = F.array_max("items").alias("item")
        left = levels[-1].select(
            "items", F.slice("items", 2, overlap_size).alias("overlap")
        )
        right = levels[-1].select(
            F.slice("items", 1, overlap_size).alias("overlap"), last_item
        )
        # Only the last item of a frequent itemset in the basket can be appended, so prune other baskets and items.
        occurrences = occurrences.join(levels[-1], "items", "left_semi")
        contents = occurrences.select("sale_id", last_item).distinct()
        occurrences = extend_itemsets(
            occurrences, left.join(right, "overlap").drop("overlap"), contents
        )
        counts = occurrences.groupBy("items").agg(F.count("*").alias("n_orders"))
        levels.append(
            materialize_as_table(counts.filter(F.col("n_orders") >= baskets.min_orders))
        )
    return union_all(levels)
