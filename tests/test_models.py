"""Tests for the ML models: holdout accuracy, no data leakage past the cutoff, and reproducibility."""

import datetime as dt
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, payload, collect_rows, run_sql, sale, table
from tillbook.models.anomalies import detect_anomalous_orders
from tillbook.models.segments import segment_by_seasonality
from tillbook.models.stocking import optimize_stock_levels
from tillbook.models.trading_calendar import forecast_daily_revenue
from tillbook.operators.events import decode_events
from tillbook.operators.lines import with_calendar_columns
from tillbook.queries import models
from tillbook.queries.baskets import BASKET_ITEMS_SQL
from tillbook.schemas import MESSAGES, SALES, STOCK_LIST, STOCK_REVISIONS
from tillbook.sources.tables import read_sales_lines, read_table

MONTHLY_UNITS_SQL = """
    SELECT product, year(sale_date) AS year, month(sale_date) AS month, sum(quantity_sold)::BIGINT AS units
    FROM sale_history WHERE product IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
"""


def _write_truncated_history(
    spark, data_dir: str, cutoff: dt.date, output_dir: Path
) -> str:
    history = read_table(spark, data_dir, "sale_history")
    history.filter(F.col("sale_date").cast("date") < cutoff).write.parquet(
        str(output_dir / "sale_history.parquet")
    )
    read_table(spark, data_dir, "opening_stock").write.parquet(
        str(output_dir / "opening_stock.parquet")
    )
    return str(output_dir)


def _total_absolute_error(
    result: pd.DataFrame, prediction_col: str, actual_col: str
) -> float:
    return (result[prediction_col] - result[actual_col].astype(float)).abs().sum()


def test_demand_forecast_beats_last_month_baseline(spark, sample_dir, tmp_path):
    forecast = models.demand_forecast(spark, sample_dir).toArrow()
    result = forecast.to_pandas()
    units = {
        row[:3]: row[3] for row in collect_rows(run_sql(MONTHLY_UNITS_SQL, sample_dir))
    }
    training_products = {
        product for product, *year_month in units if year_month < [2023, 10]
    }
    expected = [
        (
            product,
            2023,
            month,
            units.get((product, 2023, month), 0),
            units.get((product, 2023, 9), 0),
        )
        for product in training_products
        for month in (10, 11, 12)
    ]
    assert_rows(forecast.drop_columns("forecast_units"), expected)
    assert _total_absolute_error(
        result, "forecast_units", "actual_units"
    ) <= 0.9 * _total_absolute_error(result, "baseline_units", "actual_units")

    truncated_df = models.demand_forecast(
        spark,
        _write_truncated_history(
            spark, sample_dir, models.LAST_QUARTER_START, tmp_path
        ),
    )
    assert_rows(
        truncated_df.drop("actual_units"),
        collect_rows(forecast.drop_columns("actual_units")),
    )


def test_revenue_forecast_beats_trailing_average_baseline(spark, sample_dir, tmp_path):
    forecast = models.daily_revenue_forecast(spark, sample_dir).toArrow()
    result = forecast.to_pandas()
    revenue = dict(
        collect_rows(
            run_sql(
                "SELECT sale_date::DATE, sum(sales) FROM sale_history GROUP BY 1",
                sample_dir,
            )
        )
    )
    days = [
        models.LAST_QUARTER_START + dt.timedelta(offset) for offset in range(-28, 92)
    ]
    baseline = float(sum(revenue.get(day, 0) for day in days[:28])) / 28
    assert_rows(
        forecast.drop_columns("forecast_sales"),
        [(day, revenue.get(day, 0), baseline) for day in days[28:]],
    )
    assert _total_absolute_error(
        result, "forecast_sales", "actual_sales"
    ) <= 0.9 * _total_absolute_error(result, "baseline_sales", "actual_sales")

    truncated_dir = _write_truncated_history(
        spark, sample_dir, models.LAST_QUARTER_START, tmp_path
    )
    truncated_df = models.daily_revenue_forecast(spark, truncated_dir)
    assert_rows(
        truncated_df.drop("actual_sales"),
        collect_rows(forecast.drop_columns("actual_sales")),
    )


def test_revenue_forecast_does_not_extrapolate_initial_ramp_up(spark):
    initial_sales = [
        sale(day, "Hat", 1 + day**2, time=at("2001-01-01") + dt.timedelta(day))
        for day in range(60)
    ]
    forecast = forecast_daily_revenue(
        with_calendar_columns(table(spark, SALES, initial_sales)),
        models.LAST_QUARTER_START,
        7,
    ).toPandas()
    assert forecast.forecast_sales.between(0, 60**2).all()


def test_risk_ranks_low_stock_products_higher(spark, sample_dir, tmp_path):
    risks = models.low_stock_risk(spark, sample_dir).toArrow()
    expected_sql = """
        SELECT product,
               (stock_quantity - coalesce(sum(quantity_sold) FILTER (sale_date < '2023-07-01'), 0))::BIGINT AS rest,
               coalesce(sum(quantity_sold) FILTER (sale_date < '2024-01-01'), 0) >= 0.9 * stock_quantity
        FROM opening_stock LEFT JOIN sale_history USING (product)
        GROUP BY product, stock_quantity HAVING stock_quantity > 0 AND rest > 0.1 * stock_quantity
    """
    assert_rows(
        risks.drop_columns("risk"), collect_rows(run_sql(expected_sql, sample_dir))
    )
    result = risks.to_pandas()
    positives = result.risk[result.became_low].to_numpy()
    negatives = result.risk[~result.became_low].to_numpy()
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.8
    assert ((result.risk - result.became_low) ** 2).mean() < result.became_low.var()

    truncated_df = models.low_stock_risk(
        spark,
        _write_truncated_history(
            spark, sample_dir, models.LAST_HALF_YEAR_START, tmp_path
        ),
    )
    assert_rows(
        truncated_df.drop("became_low"), collect_rows(risks.drop_columns("became_low"))
    )


def test_recommended_stock_costs_less_than_prior_year_baseline(spark, sample_dir):
    stock = read_table(spark, sample_dir, "opening_stock")
    revisions = read_table(spark, sample_dir, "stock_revisions")
    lines = read_sales_lines(spark, sample_dir)
    plan = optimize_stock_levels(
        lines, stock, revisions, as_of=dt.date(2023, 7, 1), n_months=6
    ).toPandas()
    units = {
        row[:3]: row[3] for row in collect_rows(run_sql(MONTHLY_UNITS_SQL, sample_dir))
    }
    actual_units, prior_year_units = [
        np.array(
            [
                units.get((product, year, month), 0)
                for product, month in zip(plan["product"], plan.month)
            ]
        )
        for year in (2023, 2022)
    ]

    def total_cost(stock_levels) -> float:
        return np.maximum(
            4 * (actual_units - stock_levels), stock_levels - actual_units
        ).sum()

    assert total_cost(plan.recommended_stock) < min(
        total_cost(prior_year_units), total_cost(plan.expected_units)
    )
    assert 0.7 <= (plan.recommended_stock >= actual_units).mean() <= 0.9
    assert (np.minimum(plan.order_units, plan.excess_units) == 0).all()
    assert plan.order_units.any() and plan.excess_units.any()


def _generate_seasonal_sales(*extra_sales: tuple) -> list[tuple]:
    """Generate three years of sales: 100 socks per day, 300 capes each October and 3 in each other month."""
    socks = [
        sale(1, "Sock", 100, time=at("2021-01-01") + dt.timedelta(day))
        for day in range(1095)
    ]
    months = [
        dt.datetime(year, month, 15)
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    return [
        *socks,
        *[
            sale(2, "Cape", 300 if time.month == 10 else 3, time=time)
            for time in months
        ],
        *extra_sales,
    ]


def test_stock_plan_covers_all_products_and_preserves_seasonal_peak(spark):
    extra_sales = [
        sale(3, "Unlisted"),
        sale(4, "Undated", time=None),
        sale(5, "Sock", time="2095-12-31"),
    ]
    lines = with_calendar_columns(
        table(spark, SALES, _generate_seasonal_sales(*extra_sales))
    )
    stock = table(spark, STOCK_LIST, [("Sock", 10), ("Cape", 10), ("Unsold", 7)])
    revisions = table(spark, STOCK_REVISIONS, [("Revised", 5, 1, at("2023-01-01"))])
    plan = optimize_stock_levels(
        lines, stock, revisions, models.NEXT_YEAR_START
    ).toPandas()

    products = ["Cape", "Revised", "Sock", "Undated", "Unlisted", "Unsold"]
    by_month = plan.set_index(["product", "year", "month"]).sort_index()
    assert list(by_month.index) == [
        (product, 2024, month) for product in products for month in range(1, 13)
    ]
    cape = by_month.loc["Cape", 2024]
    assert 240 <= cape.expected_units[10] <= cape.recommended_stock[10] <= 400
    assert cape.expected_units.drop(10).max() < 10
    assert (by_month.loc["Unsold"].excess_units == 7).all() and not by_month.loc[
        "Unsold"
    ].recommended_stock.any()


def test_revenue_forecast_fully_reflects_peak_days_and_closures(spark):
    def units_sold(day: dt.datetime) -> int:
        return (
            0 if day.month == 11 else 3_200 if (day.month, day.day) == (10, 15) else 100
        )

    days = [at("2020-10-01") + dt.timedelta(day) for day in range(1095)]
    lines = with_calendar_columns(
        table(
            spark,
            SALES,
            [
                sale(1, "Hat", units_sold(day), time=day)
                for day in days
                if units_sold(day)
            ],
        )
    )
    forecast = forecast_daily_revenue(lines, models.LAST_QUARTER_START, 92)
    by_month = dict(
        collect_rows(forecast.groupBy(F.month("date")).agg(F.sum("forecast_sales")))
    )
    assert by_month == pytest.approx({10: 6_200, 11: 0, 12: 3_100}, abs=250)


def test_segments_are_compact_stable_and_deterministic(spark, sample_dir):
    segments = models.seasonal_segments(spark, sample_dir).toArrow()
    result = segments.to_pandas().set_index("product")
    monthly_units = run_sql(
        MONTHLY_UNITS_SQL.replace("WHERE", "WHERE quantity_sold > 0 AND"), sample_dir
    ).to_pandas()
    units = monthly_units.pivot_table("units", "product", "month", "sum", fill_value=0)
    assert (
        result.units.to_dict()
        == units.sum(axis=1)[lambda total: total >= 100].to_dict()
    )

    shares = units.loc[result.index].div(result.units, axis=0)
    centroids = shares.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[np.arange(len(result)), result.segment], result.distance
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    assert_rows(models.seasonal_segments(spark, sample_dir), collect_rows(segments))


def test_fewer_distinct_profiles_than_segments(spark):
    lines = with_calendar_columns(
        table(
            spark,
            SALES,
            [sale(1, "Hat", 100), sale(2, "Cap", 300), sale(3, "Kite", 99)],
        )
    )
    assert_rows(
        segment_by_seasonality(lines), [("Hat", 100, 0, 0.0), ("Cap", 300, 0, 0.0)]
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    recommendations = collect_rows(models.basket_recommendations(spark, sample_dir))
    popularity_sql = f"""
        SELECT product FROM ({BASKET_ITEMS_SQL} AND sale_date < '2023-07-01')
        GROUP BY product HAVING count(*) >= 10 ORDER BY count(*) DESC, product
    """
    pairs_sql = f"""
        WITH later AS ({BASKET_ITEMS_SQL} AND sale_date >= '2023-07-01')
        SELECT a.product, b.product FROM later a JOIN later b USING (sale_id)
    """
    eligible = run_sql(popularity_sql, sample_dir)["product"].to_pylist()
    pair_counts = Counter(collect_rows(run_sql(pairs_sql, sample_dir)))
    assert sorted(row[:2] for row in recommendations) == [
        (name, n) for name in sorted(eligible) for n in range(1, 6)
    ]
    assert len(
        {
            (product, other)
            for product, _, other, _ in recommendations
            if other != product
        }
    ) == len(recommendations)
    assert all(
        other in eligible and n == pair_counts[product, other]
        for product, _, other, n in recommendations
    )
    baseline = sum(
        pair_counts[a, b]
        for a in eligible
        for b in [name for name in eligible if name != a][:5]
    )
    assert sum(row[3] for row in recommendations) >= 1.2 * baseline

    truncated_dir = _write_truncated_history(
        spark, sample_dir, models.LAST_HALF_YEAR_START, tmp_path
    )
    assert_rows(
        models.basket_recommendations(spark, truncated_dir).drop("test_orders"),
        [row[:3] for row in recommendations],
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    normal_payloads = [
        payload(order_id, "Hat", 1 + order_id % 3, 10.0) for order_id in range(1000)
    ]
    anomalies = {
        "unusual_price": [payload(2000, "Hat", 1, 0.1)],
        "large_refund": [payload(2001, "Hat", -40, 10.0)],
        "wrong_amount": [payload(2002, "Hat", 3, 10.0, Sales=3.0)],
        "clock_mismatch": [payload(2003, "Hat", 1, 10.0, "2000-01-01 00:00:00")],
        "repeated_lines": [payload(2004, "Hat", 1, 10.0)] * 3,
    }
    payloads = [
        *normal_payloads,
        *[value for values in anomalies.values() for value in values],
        b"",
        None,
    ]
    messages = table(
        spark,
        MESSAGES,
        [(0, n, at("2024-01-01 10:00"), value) for n, value in enumerate(payloads)],
    )
    scores = detect_anomalous_orders(
        decode_events(messages, keep=["broker_time"])
    ).toPandas()
    assert len(scores) == 1005
    top_anomalies = scores.nlargest(5, "score").sort_values("sale_id")
    assert list(top_anomalies.main_reason) == list(anomalies)
    assert set(scores.sale_id[scores.is_unusual]) == set(top_anomalies.sale_id)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, estimate",
    [
        (models.demand_forecast, "forecast_units"),
        (models.daily_revenue_forecast, "forecast_sales"),
        (models.low_stock_risk, "risk"),
        (models.optimal_stock_levels, "recommended_stock"),
        (models.seasonal_segments, "distance"),
        (models.basket_recommendations, "test_orders"),
        (models.unusual_orders, "score"),
    ],
)
def test_estimates_are_finite_on_edge_case_or_empty_data(
    spark, request, folder, query, estimate
):
    values = (
        query(spark, request.getfixturevalue(folder)).toPandas()[estimate].astype(float)
    )
    assert (np.isfinite(values) & (values >= 0)).all()
    assert len(values) > 0 or folder == "empty_dir"
