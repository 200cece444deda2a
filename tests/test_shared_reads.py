"""Tests that multi-output jobs scan their input once, without data loss or double counting.

The messages and orders are synthetic, and the failures are simulated.
"""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, payload, sale, table
from tillbook.plans.preparation import seed_stock
from tillbook.schemas import SALES
from tillbook.sources import files
from tillbook.sources.backup import Backup
from tillbook.sources.csv_files import read_stock, write_sales

OVERLONG_NAME = "x" * 41
EDGE_CASE_MESSAGES = [
    payload(1, "Hat", 3),
    payload(1, "Hat", 3),
    payload(None, "Hat", -1),
    payload(2, "Cap", Quantity_Sold=None),
    payload(3, None),
    payload(4, ""),
    payload(5, OVERLONG_NAME),
    b"not json",
]
EDGE_CASE_HISTORY = [
    sale(1, "Hat", 2),
    sale(1, "Hat", 2),
    sale(None, "Hat", 5),
    sale(3, OVERLONG_NAME),
    sale(6, "Kite", None, None, None),
    sale(7, None),
    sale(8, ""),
]


def with_read_counter(df, column):
    """Return a DataFrame with the same rows and an accumulator that counts row reads."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read = F.udf(
        lambda _: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(count_read(column)), read_counter


def fail_after_call(target, name):
    """Return a wrapper that calls the named function on ``target`` and then raises ``ConnectionError``."""
    original = getattr(target, name)

    def call_and_fail(*args):
        original(*args)
        raise ConnectionError("the line went dead")

    return call_and_fail


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_batch_is_backed_up_exactly_once_across_failures_and_compaction(
    spark, tmp_path, monkeypatch, file_format
):
    backup = Backup(str(tmp_path / "backup"), file_format)
    lines = [sale(order_id, "Hat") for order_id in range(9)]
    events = table(spark, SALES, lines).repartition(3)
    for step, failure in [
        ("write_note", Mock(side_effect=ConnectionError)),
        ("move", fail_after_call(files, "move")),
    ]:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, step, failure)
            backup.append(events, "first")
    assert 0 < backup.compact(spark, str(tmp_path / "compacted")).count() < len(lines)
    for load_id in ("first", "first", "second"):
        backup.append(events, load_id)
    assert_rows(backup.read(spark), lines * 2)


def test_connector_backups_do_not_accept_batch_writes(spark, tmp_path):
    assert not any(
        backup.takes_batches(spark)
        for backup in (Backup(None, "mongodb"), Backup(str(tmp_path), "delta"))
    )


@pytest.mark.parametrize(
    "lines, stock",
    [
        (EDGE_CASE_HISTORY, [("Hat", 1000), ("Kite", 1000), (OVERLONG_NAME, 1000)]),
        (
            [
                sale(1, "Hat", 600),
                sale(1, "Hat", 600),
                sale(2, None, 9000),
                sale(3, "", 9000),
            ],
            [("Hat", 2000)],
        ),
        ([sale(1, "Hat", -1500)], [("Hat", -1000)]),
        ([sale(1, "Hat", None, None)], [("Hat", None)]),
        ([], []),
    ],
)
def test_seeding_stock_from_best_seller_scans_sales_once(spark, tmp_path, lines, stock):
    sales, read_counter = with_read_counter(table(spark, SALES, lines), "product")
    seed_stock(sales, str(tmp_path), quantity=None)
    assert_rows(read_stock(spark, str(tmp_path)), stock)
    assert read_counter.value == len(lines)
