"""Tests for incremental upserts, append table compaction, and consistent CSV parsing across locations."""

import shutil
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, sale, table
from tillbook import cli
from tillbook.schemas import STOCK_LIST
from tillbook.sources import csv_files, files
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.parquet_tables import AppendTable


def test_merge_writes_only_changed_rows(spark, tmp_path):
    def make_products(count, quantity):
        columns = F.col("id").cast("string"), F.lit(quantity).cast("bigint")
        return spark.range(count).select(*columns).toDF(*STOCK_LIST.names)

    log = ChangeLog(spark, str(tmp_path), STOCK_LIST, ["product"], max_parts=3)
    log.create(make_products(100_000, 0))
    base_files = set(tmp_path.rglob("*.parquet"))
    log.merge(make_products(100, 1), "batch_1")
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - base_files
        )
        == 100
    )

    for batch in range(2, 9):
        log.merge(make_products(100 - batch, batch), f"batch_{batch}")
    assert (
        base_files <= set(tmp_path.rglob("*.parquet"))
        and len(list(tmp_path.glob("part=*"))) <= 5
    )
    expected_counts = [
        (0, 99_900),
        (1, 2),
        *[(batch, 1) for batch in range(2, 8)],
        (8, 92),
    ]
    assert_rows(log.read().groupBy("stock_quantity").count(), expected_counts)
    assert_rows(
        log.look_up(make_products(2, 0).select("product")), [("0", 8), ("1", 8)]
    )


def test_failed_merge_has_no_effect(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), STOCK_LIST, ["product"])
    log.create(table(spark, STOCK_LIST, [("Hat", 1), (None, 1)]))
    with pytest.raises(Exception, match="stopped"):
        log.merge(
            log.read().withColumn(
                "stock_quantity", F.raise_error("stopped").cast("bigint")
            ),
            "second",
        )
    assert not log.has_merged("second")
    log.merge(table(spark, STOCK_LIST, [(None, 2)]), "second")
    assert log.has_merged("second")
    assert_rows(log.read(), [("Hat", 1), (None, 2)])


def test_append_table_compaction_preserves_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    alerts = AppendTable(spark, str(tmp_path / "alerts"), STOCK_LIST)

    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            alerts.append(
                table(spark, STOCK_LIST, [("Hat", batch_id)]),
                f"stream_{'0' * 32}_{batch_id}",
            )

    alerts.append(table(spark, STOCK_LIST, [("Hat", 7)]), "by_hand")
    append_batches(8, 9, 10)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_note", Mock(side_effect=ConnectionError))
        alerts.fold()
    assert alerts.read().count() == 4

    alerts.fold()
    append_batches(10, 11, 12)
    cli.main(["compact-table", "--table", alerts.folder])
    cli.main(
        ["show-table", "--table", alerts.folder, "--output", str(tmp_path / "shown")]
    )
    expected = [("Hat", batch_id) for batch_id in range(7, 13)]
    assert_rows(spark.read.parquet(str(tmp_path / "shown")), expected)

    assert len(obsolete_dirs := alerts.retired()) == 5
    for path in obsolete_dirs:
        shutil.rmtree(path)
    assert_rows(alerts.read(), expected)
    assert_rows(spark.read.parquet(alerts.folder).drop("load_id"), expected)


def test_unrelated_file_among_many_partitions_blocks_overwrite(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for day in range(500):
        (tmp_path / f"day={day}").mkdir()
    files.require_safe_to_overwrite(spark, str(tmp_path))
    (tmp_path / "ledger.xlsx").touch()
    with pytest.raises(FileExistsError, match="ledger.xlsx"):
        files.require_safe_to_overwrite(spark, str(tmp_path))


def test_multiline_parsing_is_independent_of_success_marker(spark, tmp_path):
    header = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"
    (tmp_path / "march.csv").write_text(
        f'{header}\n1,Hat,1,2,,"High Street\nFlat 2"\n2,Cap,1,2,,\n'
    )
    for _ in range(2):
        lines = csv_files.read_extracts(spark, str(tmp_path), multi_line=True)
        assert_rows(
            lines.select("order_id", "purchase_address"),
            [("1", "High Street\nFlat 2"), ("2", None)],
        )
        assert (
            csv_files.read_extracts(spark, str(tmp_path), multi_line=False).count() == 3
        )
        (tmp_path / "_SUCCESS").touch()


@pytest.mark.parametrize("multi_line", [True, False])
def test_sales_are_read_by_column_name(spark, tmp_path, multi_line):
    path = tmp_path / "sales.csv"
    path.write_text(
        "Sales,Till,Sale_Date,Quantity_Sold,Product,Each_Price,Sale_ID\n3,A,2023-01-01 10:00:00,2,Hat,1.5,7\n"
    )
    assert_rows(
        csv_files.read_sales(spark, str(path), multi_line), [sale(7, "Hat", 2, "1.50")]
    )
    with pytest.raises(ValueError, match="lacks Stock_Quantity"):
        csv_files.read_stock(spark, str(path), multi_line)


def test_schema_inference_keeps_specified_columns_as_strings(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(
        "Product,Stock_Quantity,Weight\n007,3,0.5\n7,4,2\n"
    )
    stock = csv_files.read_with_inferred_schema(
        spark, str(tmp_path), as_text=["Product"]
    )
    assert stock.dtypes == [
        ("Product", "string"),
        ("Stock_Quantity", "int"),
        ("Weight", "double"),
    ]
    assert_rows(stock, [("007", 3, 0.5), ("7", 4, 2.0)])
