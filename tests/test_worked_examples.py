"""Test reports against hand-calculated results on a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_rows, at, payload, sale
from tillbook.queries import messages, reports, stock

MONDAY = date(2023, 1, 30)
TUESDAY = date(2023, 1, 31)
WEDNESDAY = date(2023, 2, 1)
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write sample tables: hats sell at 2.00 (cumulative units 4, 9, 7, 13), with stock revised from 10 to 20 to 12."""
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        sale_history=[
            sale(1, "Hat", 4, "2.00", "2023-01-30 09:00"),
            sale(1, "Hat", 5, "2.00", "2023-01-31 09:30"),
            sale(2, "Hat", -2, "2.00", "2023-01-31 09:45"),
            sale(3, "Hat", 6, "2.00", "2023-02-01 17:00"),
            sale(3, "Cap", 7, "3.00", "2023-02-01 17:00"),
            sale(4, "Cap", 1, "3.00", None),
        ],
        opening_stock=[("Hat", 10), ("Cap", 50)],
        stock_revisions=[
            ("Hat", 20, 1, at("2023-01-31 12:00")),
            ("Hat", 12, 2, at("2023-02-01 12:00")),
            ("Cap", 90, 3, at("2023-12-01")),
            ("Cap", 70, 4, at("2023-12-01")),
            ("Cap", 0, 5, at("2024-01-01")),
        ],
        sale_messages=[
            (
                0,
                0,
                at("2023-02-01 17:00"),
                payload(3, "Hat", 5, time="2023-02-01 17:00:00"),
            ),
            (
                0,
                1,
                at("2023-02-01 18:00"),
                payload(9, "Hat", 1, time="2023-02-01 18:00:00"),
            ),
            (
                0,
                2,
                at("2023-02-02 10:00"),
                payload(10, "Hat", 1, time="2023-02-02 10:00:00"),
            ),
        ],
    )


EXPECTED = {
    reports.sales_cube: [
        *[("day", MONDAY, product, 1, 1, 4, 8) for product in ("Hat", None)],
        *[("day", TUESDAY, product, 2, 2, 3, 6) for product in ("Hat", None)],
        *[("month", JANUARY, product, 3, 2, 7, 14) for product in ("Hat", None)],
        *[(grain, FEBRUARY, "Hat", 1, 1, 6, 12) for grain in ("day", "month")],
        *[(grain, FEBRUARY, "Cap", 1, 1, 7, 21) for grain in ("day", "month")],
        *[(grain, FEBRUARY, None, 2, 1, 13, 33) for grain in ("day", "month")],
        ("year", JANUARY, "Hat", 4, 3, 13, 26),
        ("year", JANUARY, "Cap", 1, 1, 7, 21),
        ("year", JANUARY, None, 5, 3, 20, 47),
        ("all", None, "Hat", 4, 3, 13, 26),
        ("all", None, "Cap", 2, 2, 8, 24),
        ("all", None, None, 6, 4, 21, 50),
    ],
    reports.smoothed_demand: [
        ("Hat", 3, 13 / 3 * 0.98**3 + 0.02 * (4 * 0.98**2 + 3 * 0.98 + 6)),
        ("Cap", 1, 7.0),
    ],
    reports.return_rates: [("Hat", 15, 2, 4, 2 / 15), ("Cap", 8, 0, 0, 0.0)],
    reports.trading_hours: [(1, 9, 1, 4, 8), (2, 9, 2, 3, 6), (3, 17, 2, 13, 33)],
    stock.refill_schedule: [("Hat", 1, WEDNESDAY, 13)],
    stock.stockout_times: [
        ("Hat", 10, at("2023-01-31 09:30"), 9, at("2023-02-01 17:00"))
    ],
    stock.oversold_sales: [("Hat", 2023, 2, 1, 6, 12)],
    stock.month_end_stock: [
        ("Hat", 2023, 1, 20, 7, 7, 13),
        ("Hat", 2023, 2, 12, 6, 13, -1),
        ("Cap", 2023, 1, 50, 0, 0, 50),
        ("Cap", 2023, 2, 50, 7, 7, 43),
    ],
    stock.days_of_cover: [
        ("Hat", -3, 13, WEDNESDAY, 0.0),
        ("Cap", 42, 7, WEDNESDAY, 168.0),
    ],
    stock.overstock_value: [("Cap", WEDNESDAY, 35, Decimal("3.00"), 105)],
    stock.stock_ageing: [
        ("Hat", None, 10, 0, None),
        ("Hat", at("2023-01-31 12:00"), 2, 0, 335),
        ("Cap", None, 50, 42, None),
        ("Cap", at("2023-12-01"), 20, 20, 31),
    ],
    messages.reconcile_history_with_topic: [
        (3, "Hat", 1, 1, 6, 5, "different"),
        (3, "Cap", 1, 0, 7, 0, "missing"),
        (9, "Hat", 0, 1, 0, 1, "unexpected"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_rows(spark, shop, query):
    assert_rows(query(spark, shop), EXPECTED[query])


def test_price_elasticity_is_minus_two_for_inverse_square_demand(spark, tmp_path):
    points = [(16, "1.00"), (4, "2.00"), (1, "4.00")] * 4
    sales = [
        sale(month, "Hat", *point, time=f"2023-{month:02}-01")
        for month, point in enumerate(points, 1)
    ]
    assert_rows(
        reports.price_elasticity(spark, write_tables(tmp_path, sale_history=sales)),
        [("Hat", 12, -2.0)],
    )
