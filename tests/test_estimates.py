"""Tests for sketch accuracy against exact results and for profile alerts on injected data quality issues."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_tables
from tests.support import assert_rows, at, payload, collect_rows, run_sql, sale, table
from tillbook.operators.lines import Period, with_calendar_columns
from tillbook.operators.quality import profile_alerts
from tillbook.plans.summaries import estimate_order_counts, refresh_order_sketches
from tillbook.queries import extracts, messages, profiling, reports, streams
from tillbook.schemas import SALES


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_rows(profiling.approx_distinct_profile(spark, data_dir))
    assert len(estimates) == 12
    for table_name, column, non_null_count, estimate in estimates:
        source = (
            f"({extracts.ORDER_CELLS_SQL})"
            if table_name == "raw_orders"
            else table_name
        )
        [(n, exact)] = collect_rows(
            run_sql(
                f"SELECT count({column}), count(DISTINCT {column}) FROM {source}",
                data_dir,
            )
        )
        assert non_null_count == n and _is_within_tolerance(estimate, exact)


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark, data_dir):
    estimates = collect_rows(profiling.approx_quartiles(spark, data_dir))
    assert len(estimates) == 4
    for column, n, *quartiles in estimates:
        sorted_table = run_sql(
            f"SELECT {column} FROM sale_history WHERE {column} IS NOT NULL ORDER BY 1",
            data_dir,
        )
        values = sorted_table[column].to_pylist()
        assert n == len(values)
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles):
            if not values:
                assert estimate is None
                continue
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def test_approx_order_counts_are_within_five_percent(spark, data_dir):
    cube_sql = reports.SALES_CUBE_SQL.replace(
        "FROM sale_history", "FROM sale_history WHERE sale_date IS NOT NULL"
    )
    cube = run_sql(
        f"SELECT grain, period_start, n_lines, n_orders FROM ({cube_sql}) WHERE product IS NULL",
        data_dir,
    )
    exact = {row[:3]: row[3] for row in collect_rows(cube)}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(reports.approx_order_counts(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        _is_within_tolerance(estimates[period], exact[period]) for period in exact
    )


def test_order_spanning_multiple_selected_days_is_counted_once(spark, tmp_path):
    sales = [
        sale(order_id, "Hat", time=f"2023-01-0{day}")
        for order_id, day in [(1, 1), (1, 2), (2, 2), (3, 3)]
    ]
    refresh_order_sketches(
        with_calendar_columns(table(spark, SALES, sales)), str(tmp_path)
    )
    counts_df = estimate_order_counts(spark, str(tmp_path), Period(days=[1, 2]))
    assert_rows(counts_df.filter("grain = 'all'"), [("all", None, 3, 2)])


def test_approx_best_sellers_are_within_error_bound(spark, data_dir):
    counts_sql = f"SELECT product, count(*) FROM ({messages.EVENTS_SQL}) WHERE product IS NOT NULL GROUP BY 1"
    exact = dict(collect_rows(run_sql(counts_sql, data_dir)))
    total = sum(exact.values())
    estimates = collect_rows(streams.approx_best_sellers(spark, data_dir))
    assert {product for product, n in exact.items() if n >= 0.01 * total} <= {
        row[0] for row in estimates
    }
    for product, estimate, total_lines in estimates:
        assert total_lines == total and exact[product] >= 0.005 * total
        assert abs(estimate - exact[product]) <= 0.0025 * total


def test_best_sellers_are_retained_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    exact = {"Early": 700, "Steady": 2_000, "Late": 700}
    halves = [
        [name] * 700 + ["Steady"] * 1_000 + [f"{name} {n}" for n in range(30_000)]
        for name in ("Early", "Late")
    ]
    products = [
        product
        for half in halves
        for product in random.Random(0).sample(half, len(half))
    ]
    rows = [
        (0, n, at("2024-01-01") + dt.timedelta(seconds=n), payload(n, product))
        for n, product in enumerate(products)
    ]
    estimates = collect_rows(
        streams.approx_best_sellers(spark, write_tables(tmp_path, sale_messages=rows))
    )
    assert {product: estimate for product, estimate, _ in estimates} == pytest.approx(
        exact, abs=0.0025 * len(products)
    )


def test_each_injected_quality_issue_triggers_only_its_expected_alert(spark):
    n = F.col("id")
    df = spark.range(1000).select(
        F.lit("same").alias("fixed"),
        F.when(n % 4 > 0, (n % 7).cast("string")).alias("gappy"),
        n.cast("string").alias("serial"),
        F.when(n < 900, "usual").otherwise("rare").alias("lopsided"),
        F.when(n == 500, 10**6).otherwise(n % 11 + 1).alias("spiky"),
        (n + 1).alias("rising"),
        (2 * n - 501).alias("doubled"),
        (n % 3).alias("often_zero"),
    )
    assert_rows(
        profile_alerts(df.union(df.filter("rising <= 5"))).select(
            "column_name", "alert", "related_to"
        ),
        [
            ("*", "duplicate_rows", None),
            ("fixed", "constant", None),
            ("gappy", "often_missing", None),
            ("serial", "highly_distinct", None),
            ("lopsided", "dominant_value", None),
            ("spiky", "skewed", None),
            ("rising", "strongly_related", "doubled"),
            ("doubled", "negative_values", None),
            ("often_zero", "many_zeros", None),
        ],
    )


def test_profile_alerts_cover_raw_orders_and_sale_history(spark, awkward_dir):
    alerts = {
        row[:3] for row in collect_rows(profiling.profile_alerts(spark, awkward_dir))
    }
    assert {
        ("raw_orders", "*", "duplicate_rows"),
        ("sale_history", "sales", "skewed"),
    } <= alerts
