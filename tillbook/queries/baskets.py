"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets
from tillbook.sources.tables import read_table

BASKET_ITEMS_SQL = "SELECT DISTINCT sale_id, product FROM sale_history WHERE product IS NOT NULL AND quantity_sold > 0"


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_product_pairs(read_table(spark, data_dir, "sale_history"))


PRODUCT_PAIRS_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM ({BASKET_ITEMS_SQL}))
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM counted) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.sale_id = b.sale_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n
HAVING n_both >= 3
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products bought in the same order."""
    return baskets.find_frequent_product_sets(
        read_table(spark, data_dir, "sale_history")
    )


FREQUENT_SETS_SQL = f"""
WITH RECURSIVE contents AS MATERIALIZED (
    SELECT *, greatest(10, 0.0002 * count(DISTINCT sale_id) OVER ()) AS enough FROM ({BASKET_ITEMS_SQL})
), holders AS (
    SELECT sale_id, [product] AS products FROM contents QUALIFY count(*) OVER (PARTITION BY product) >= enough
    UNION ALL
    SELECT sale_id, products || [product]
    FROM holders JOIN contents USING (sale_id)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= enough
)
SELECT products, len(products)::INT AS set_size, count(*) AS n_orders FROM holders GROUP BY products
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return baskets.group_product_families(read_table(spark, data_dir, "sale_history"))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS relative, unnest([product_b, product_a]) AS next
    FROM ({PRODUCT_PAIRS_SQL})
    WHERE 20 * n_both >= n_a + n_b - n_both
), relatives AS (
    SELECT product, product AS relative FROM ({BASKET_ITEMS_SQL})
    UNION
    SELECT product, next FROM relatives JOIN links USING (relative)
)
SELECT product, min(relative) AS family, count(*) OVER (PARTITION BY min(relative)) AS family_size
FROM relatives
GROUP BY product
"""
