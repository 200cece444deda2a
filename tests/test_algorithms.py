"""Tests that the distributed algorithms match brute-force reference implementations."""

import itertools
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, sale, table
from tillbook.operators.baskets import find_frequent_product_sets
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.correlations import pearson_correlations, spearman_correlations
from tillbook.operators.matching import match_unstocked_names
from tillbook.operators.ordering import with_running_totals
from tillbook.operators.profiling import describe_numeric
from tillbook.operators.reports import product_revenue_ranking
from tillbook.queries import stock as stock_queries
from tillbook.schemas import SALES, STOCK_LIST
from tillbook.sources.tables import read_table


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 12 + ["a", "z", None]), step, rng.randint(-5, 9))
        for step in range(600)
    ]
    running_totals = Counter()
    group_totals = Counter()
    for key, _, units in rows:
        group_totals[key] += units
    expected = []
    for key, step, units in rows:
        running_totals[key] += units
        expected.append((key, step, units, running_totals[key], group_totals[key]))
    df = spark.createDataFrame(rows, "key string, step int, units bigint")
    assert_rows(
        with_running_totals(df, ["units"], order=["step"], by=["key"]), expected
    )


def test_top_n_ranking_breaks_ties_by_name(spark):
    sales_df = table(
        spark,
        SALES,
        [sale(1, "b", 5), sale(2, "a", 5), sale(3, "c", 9), sale(4, "d", 1, None)],
    )
    assert_rows(
        product_revenue_ranking(sales_df, n=2).select("product", "position"),
        [("c", 1), ("a", 2)],
    )


def test_describe_numeric_computes_exact_quartiles(spark):
    df = spark.range(30_002).select(
        (F.xxhash64("id") % 10**9).alias("scattered"),
        (F.col("id") >= 15_001).cast("int").alias("two_values"),
        F.when(F.col("id") % 3 > 0, F.exp(F.col("id") / 1000)).alias("steep"),
        F.lit(7).alias("constant"),
    )
    expected = [
        (name, *map(float, np.nanquantile(values, [0.25, 0.5, 0.75])))
        for name, values in df.toPandas().items()
    ]
    assert_rows(
        describe_numeric(df).select("column_name", "p25", "p50", "p75"), expected
    )


@pytest.mark.parametrize("correlate", [pearson_correlations, spearman_correlations])
def test_correlations_preserve_large_integer_precision_and_are_null_for_constants(
    spark, correlate
):
    df = spark.range(50).select(
        (F.col("id") + 2**62).alias("a"),
        (-F.col("id")).alias("b"),
        F.lit(0.1).alias("c"),
    )
    assert_rows(
        correlate(df),
        [("a", "b", 50, -1.0), ("a", "c", 50, None), ("b", "c", 50, None)],
    )


@pytest.mark.parametrize("min_orders, tile_size", [(1, 4), (3, 4), (20, 3), (3, 100)])
def test_pair_counts_are_exact_across_support_thresholds_and_tile_sizes(
    spark, min_orders, tile_size
):
    rng = random.Random(min_orders)
    baskets = [
        {int(40 * rng.random() ** 3) for _ in range(rng.choice([1, 2, 3, 8, 12, 150]))}
        for _ in range(90)
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "sale_id bigint, item bigint"),
        min_orders,
        tile_size,
    )
    expected = [(*pair, n) for pair, n in counts.items() if n >= min_orders]
    assert expected
    assert_rows(pairs_df, expected)


def test_finds_all_subsets_of_large_frequent_itemset(spark):
    names = list("abcdefghijk")
    sales = [sale(order_id, name) for order_id in range(10) for name in names] + [
        sale(0, "a"),
        sale(10, "a", -1),
    ]
    subsets = [
        subset
        for size in range(1, 12)
        for subset in itertools.combinations(names, size)
    ]
    assert_rows(
        find_frequent_product_sets(table(spark, SALES, sales)),
        [(list(s), len(s), 10) for s in subsets],
    )


def test_connected_components_handles_long_paths(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 160), 60)
    components = [
        list(range(1000, 6000)),
        shuffled_nodes,
        [200, 201, 202, 200],
        [300, 300],
    ]
    edges = [edge for component in components for edge in itertools.pairwise(component)]
    expected = [
        (node, min(component))
        for component in components
        for node in set(component) - {min(component)}
    ]
    assert_rows(
        connected_components(
            spark.createDataFrame(edges + edges[:5], "a bigint, b bigint")
        ),
        expected,
    )


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def _nearest_names(sold_names: set[str], stock_names: set[str]) -> list[tuple]:
    def normalize(name: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", name).lower().split())

    matches = []
    for name in sold_names - stock_names:
        distance, nearest = min(
            (_edit_distance(normalize(name), normalize(other)), other)
            for other in stock_names
        )
        matches.append(
            (name, nearest, distance) if distance <= 1 else (name, None, None)
        )
    return matches


def test_fuzzy_matching_has_no_false_negatives_among_similar_names(spark):
    rng = random.Random(3)
    alphabet = "abB \t\N{NO-BREAK SPACE}\N{LATIN SMALL LIGATURE FI}f\N{COMBINING ACUTE ACCENT}\N{SOCKS}"
    sold_names, stock_names = [
        {"".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(n)}
        for n in (400, 120)
    ]
    result_df = match_unstocked_names(
        table(spark, SALES, [sale(1, name) for name in sold_names]),
        table(spark, STOCK_LIST, [(name, 1) for name in stock_names]),
    )
    expected = _nearest_names(sold_names, stock_names)
    assert {distance for _, _, distance in expected} == {0, 1, None}
    assert_rows(result_df.drop("total_quantity_sold"), expected)


def test_match_unstocked_names_preserves_units_sold(spark, awkward_dir):
    units = dict(collect_rows(stock_queries.units_by_product(spark, awkward_dir)))
    stock_names = {
        name
        for name, _ in collect_rows(read_table(spark, awkward_dir, "opening_stock"))
    }
    expected = [
        (name, units[name], *match)
        for name, *match in _nearest_names(set(units), stock_names)
    ]
    assert_rows(stock_queries.match_unstocked_names(spark, awkward_dir), expected)


def test_misspelt_sales_are_attributed_to_matched_stock_product(spark, awkward_dir):
    units = dict(collect_rows(stock_queries.units_by_product(spark, awkward_dir)))
    stock = dict(collect_rows(read_table(spark, awkward_dir, "opening_stock")))
    misspelt_units = Counter()
    for name, matched_name, _ in _nearest_names(set(units), set(stock)):
        misspelt_units[matched_name] += units[name]
    total_units = {
        name: units.get(name, 0) + misspelt_units[name]
        for name in stock
        if name in units or name in misspelt_units
    }
    expected = [
        (name, stock[name], n, misspelt_units[name], stock[name] - n)
        for name, n in total_units.items()
    ]
    assert misspelt_units["Socks"] > 0
    assert_rows(stock_queries.corrected_stock_position(spark, awkward_dir), expected)
