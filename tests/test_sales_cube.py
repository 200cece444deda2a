"""Tests that the sales cube computes exact distinct order counts while keeping shuffle volume low."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from tests.support import assert_rows, sale, table
from tillbook.operators import frames
from tillbook.operators.lines import with_calendar_columns
from tillbook.operators.reports import build_sales_cube
from tillbook.schemas import SALES


def compute_expected_cube(sales: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for sale_id, product, quantity, _, time, amount in sales:
        period_starts = {"all": None}
        if time is not None:
            period_starts |= {
                "day": time.date(),
                "month": time.date().replace(day=1),
                "year": dt.date(time.year, 1, 1),
            }
        for grain, start in period_starts.items():
            for product_key in {product, None}:
                groups[grain, start, product_key].append((sale_id, quantity, amount))
    cube = []
    for key, lines in groups.items():
        order_ids, quantities, amounts = zip(*lines)
        non_null = [amount for amount in amounts if amount is not None]
        cube.append(
            (
                *key,
                len(lines),
                len(set(order_ids)),
                sum(quantities),
                sum(non_null) if non_null else None,
            )
        )
    return cube


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, 0])
def test_orders_spanning_periods_count_once_per_period(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    choice = random.Random(0).choice
    times = [
        None,
        "2022-12-31 23:59",
        "2023-01-01 00:00",
        "2023-01-01 18:00",
        "2023-01-02 09:00",
        "2023-02-01 09:00",
    ]
    sales = [
        sale(
            choice(range(120)),
            choice(["Hat", "hat", "", None]),
            choice([-1, 0, 2]),
            choice(["1.50", None]),
            choice(times),
        )
        for _ in range(400)
    ]
    sales += sales[:40]
    assert_rows(
        build_sales_cube(with_calendar_columns(table(spark, SALES, sales))),
        compute_expected_cube(sales),
    )


def test_empty_input_returns_empty_cube(spark):
    assert_rows(build_sales_cube(with_calendar_columns(table(spark, SALES, []))), [])


def test_order_ids_are_shuffled_without_amounts(spark, capsys):
    build_sales_cube(
        with_calendar_columns(table(spark, SALES, [sale(1, "Hat"), sale(2, "Cap")]))
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    with_order_ids = [columns for columns in exchange_inputs if "sale_id" in columns]
    assert with_order_ids
    assert not [
        columns
        for columns in with_order_ids
        if re.search("sum#|sales#|quantity_sold#", columns)
    ]
