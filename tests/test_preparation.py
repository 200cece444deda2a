"""Tests for the jobs that write the prepared sales file, stock file and stored tables. All orders are synthetic."""

from pathlib import Path

import pytest

from tests.small_shop import HEADER, write_sample_dataset
from tests.support import assert_rows, at, collect_rows, sale, table
from tillbook.operators.audits import audit_stages, get_duplicate_rows
from tillbook.operators.extracts import union_extracts
from tillbook.plans import maintenance
from tillbook.plans.preparation import RejectedLinesError, prepare_sales, seed_stock
from tillbook.schemas import (
    ORDER_COLUMNS,
    RAW_ORDERS,
    SALES,
    STOCK_LIST,
    STOCK_REVISIONS,
)
from tillbook.session import temporary_settings
from tillbook.sources import csv_files
from tillbook.sources.parquet_tables import MergeTable
from tillbook.sources.tables import read_table


def _read_output_lines(output_dir: Path, header: str) -> list[str]:
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    assert {part[0] for part in parts} == {header}
    return [line for part in parts for line in part[1:]]


def _prepare(spark, base_dir: Path, **options) -> None:
    prepare_sales(
        spark,
        str(base_dir / "extracts"),
        str(base_dir / "sales"),
        str(base_dir / "quarantine"),
        **options,
    )


def test_each_cleaning_stage_drops_expected_rows(spark, tmp_path):
    extracts_dir, _ = write_sample_dataset(tmp_path)
    audit = audit_stages(csv_files.read_extracts(spark, extracts_dir)).filter(
        "column_name = 'purchase_address'"
    )
    expected = [
        ("raw", 14, 3),
        ("no_blanks", 12, 1),
        ("no_duplicates", 10, 1),
        ("no_headers", 9, 1),
    ]
    assert_rows(audit.select("stage", "n_rows", "n_null"), expected)


def test_prepared_sales_are_sorted_by_time_and_overwritten_on_rerun(spark, tmp_path):
    write_sample_dataset(tmp_path)
    _prepare(spark, tmp_path)
    _prepare(spark, tmp_path, strict=True)
    assert _read_output_lines(
        tmp_path / "sales", "Sale_ID,Product,Quantity_Sold,Each_Price,Sale_Date,Sales"
    ) == [
        "103,Lamp,1,20.00,2019-01-02 10:00:00,20.00",
        "101,Cable,3,11.95,2019-01-05 08:46:00,35.85",
        "101,Phone,1,600.00,2019-01-05 08:46:00,600.00",
        "102,Cable,2,11.95,2019-01-31 23:59:00,23.90",
        "104,Cable,2,11.95,2019-02-01 00:00:00,23.90",
        "104,Cable,2,11.95,2019-02-01 00:00:00,23.90",
        "105,Phone,1,600.00,2019-02-14 12:30:00,600.00",
        "106,Monitor,4,150.00,2019-02-20 17:05:00,600.00",
        "107,Phone,1,600.00,2020-01-01 00:10:00,600.00",
    ]


def test_strict_preparation_quarantines_and_then_fails(spark, tmp_path):
    write_sample_dataset(tmp_path)
    (tmp_path / "extracts" / "march.csv").write_text(
        f"{HEADER}\n108,Cable,two,11.95,03/01/19 09:00,\n"
    )
    with pytest.raises(RejectedLinesError, match="march.csv"):
        _prepare(spark, tmp_path, strict=True)
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(
        rejected,
        [
            (
                "108",
                "Cable",
                "two",
                "11.95",
                "03/01/19 09:00",
                None,
                "march.csv",
                "bad_quantity",
            )
        ],
    )
    assert not (tmp_path / "sales").exists()


def test_reordered_columns_are_rejected_or_aligned_by_name(spark, tmp_path):
    header = "Order ID,Product,Price Each,Quantity Ordered,Order Date,Purchase Address"
    (tmp_path / "odd.csv").write_text(f"{header}\n1,Hat,30,2,01/05/19 08:46,\n")
    with pytest.raises(Exception, match="odd.csv"):
        csv_files.read_extracts(spark, str(tmp_path)).collect()
    aligned = csv_files.read_extracts(spark, str(tmp_path), mixed_layouts=True)
    assert_rows(aligned, [("1", "Hat", "2", "30", "01/05/19 08:46", None, "odd.csv")])


def test_mixed_layouts_are_aligned_even_when_files_are_split(
    spark, awkward_dir, tmp_path
):
    extract_files = read_table(spark, awkward_dir, "extract_files")
    for name, text in collect_rows(extract_files):
        (tmp_path / name).write_bytes(text.encode())
    expected = collect_rows(
        union_extracts(extract_files).select(*ORDER_COLUMNS, "file_name")
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert_rows(
            csv_files.read_extracts(spark, str(tmp_path), mixed_layouts=True), expected
        )


def test_read_sales_rounds_to_cents_and_rejects_malformed_files(spark, tmp_path):
    header = "Sale_ID,Product,Quantity_Sold,Each_Price,Sale_Date,Sales"
    (tmp_path / "good.csv").write_text(
        f"{header}\n1,Cable,3,11.95,2019-01-05 08:46:00,35.849999999999994\n"
    )
    (tmp_path / "bad.csv").write_text(
        f"{header}\n1,Cable,three,11.95,2019-01-05 08:46:00,35.85\n"
    )
    assert_rows(
        csv_files.read_sales(spark, f"{tmp_path}/good.csv"),
        [sale(1, "Cable", 3, "11.95", "2019-01-05 08:46")],
    )
    with pytest.raises(Exception, match="bad.csv"):
        csv_files.read_sales(spark, f"{tmp_path}/bad.csv").collect()


def test_rejects_output_dir_containing_input(spark, tmp_path):
    extracts_dir, _ = write_sample_dataset(tmp_path)
    with pytest.raises(ValueError, match="must not be, or lie inside"):
        prepare_sales(spark, extracts_dir, str(tmp_path), f"{tmp_path}-quarantine")


@pytest.mark.parametrize("target", ["", "stock.csv"])
def test_does_not_overwrite_unrelated_path(spark, tmp_path, target):
    write_sample_dataset(tmp_path)
    with pytest.raises(FileExistsError):
        seed_stock(table(spark, SALES, [sale(1, "Hat")]), str(tmp_path / target))
    assert (tmp_path / "stock.csv").is_file()


def test_reseeding_overwrites_stock_file(spark, tmp_path):
    sales = table(
        spark, SALES, [sale(1, ' Belt, 32" ', 1200), sale(2, ""), sale(3, None, 9000)]
    )
    seed_stock(sales, str(tmp_path))
    assert _read_output_lines(tmp_path, "Product,Stock_Quantity") == [
        '" Belt, 32"" ",31000'
    ]
    seed_stock(sales, str(tmp_path), quantity=None)
    assert _read_output_lines(tmp_path, "Product,Stock_Quantity") == [
        '" Belt, 32"" ",2000'
    ]


def test_returns_all_duplicates_across_chunk_boundaries(spark):
    rows = [(str(copies), *"abcde") for copies in range(1, 9) for _ in range(copies)]
    raw = table(spark, RAW_ORDERS, [(*row, "a.csv") for row in rows])
    expected = [
        (str(copies), *"abcde") for copies in range(1, 9) for _ in range(copies - 1)
    ]
    assert_rows(get_duplicate_rows(raw, chunk_size=3), expected)


HISTORY = [
    sale(1, "Hat", time="2023-11-05"),
    sale(1, "Hat", time="2023-12-05"),
    sale(1, "Cap", time="2023-12-05"),
    sale(2, None, time=None),
    sale(3, "Hat", time="2023-01-01"),
]
CORRECTIONS = [
    ("1", "Hat", "5", "1", "01/02/24 10:00", None, "a.csv"),
    ("2", "", "6", "1", None, None, "a.csv"),
]
EXPECTED_MERGED = [
    (*sale(1, "Hat", 5, time="2024-01-02 10:00"), "extract"),
    (*sale(2, None, 6, time=None), "extract"),
    (*HISTORY[2], "history"),
    (*HISTORY[4], "history"),
]


def _merge(spark, base_dir: Path) -> MergeTable:
    history = maintenance.open_history(
        table(spark, SALES, HISTORY), str(base_dir / "history")
    )
    maintenance.merge_new_extracts(
        table(spark, RAW_ORDERS, CORRECTIONS), history, str(base_dir / "quarantine")
    )
    return history


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    maintenance.open_history(table(spark, SALES, HISTORY), str(tmp_path / "history"))
    unaffected_files = list((tmp_path / "history/data/part=202301").iterdir())
    for _ in range(2):
        assert_rows(_merge(spark, tmp_path).read(), EXPECTED_MERGED)
    assert all(file.exists() for file in unaffected_files)


def test_merge_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    history = maintenance.open_history(
        table(spark, SALES, HISTORY), str(tmp_path / "history")
    )

    def truncate_partition_and_fail(self, df):
        df.limit(0).write.parquet(f"{self.folder}/data/part=202312", mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "overwrite_partitions", truncate_partition_and_fail)
        _merge(spark, tmp_path)
    assert (*HISTORY[2], "history") not in collect_rows(history.read())
    assert_rows(_merge(spark, tmp_path).read(), EXPECTED_MERGED)


def test_older_revision_does_not_overwrite_newer(spark, tmp_path):
    newer = [("Hat", 30, 2, at("2024-02-01")), ("Kite", 7, 4, at("2024-01-01"))]
    older = [
        ("Hat", 20, 3, at("2024-01-01")),
        ("Hat", 25, 1, at("2024-02-01")),
        ("Cap", None, 5, at("2024-03-01")),
    ]
    opening_stock = table(spark, STOCK_LIST, [("Hat", 10), ("Cap", 10)])
    for revisions in (newer, older, older, newer):
        stock_list = maintenance.open_stock_list(opening_stock, str(tmp_path / "stock"))
        maintenance.apply_stock_revisions(
            table(spark, STOCK_REVISIONS, revisions), stock_list, str(tmp_path / "bad")
        )
        assert_rows(stock_list.read(), [*newer, ("Cap", 10, None, None)])
    assert_rows(spark.read.parquet(str(tmp_path / "bad")).drop("load_id"), [older[2]])
