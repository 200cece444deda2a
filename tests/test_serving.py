"""Tests for loading, restoring and compacting the serving tables and the backup."""

import dataclasses
import shutil
import sys
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import assert_rows, at, sale, table
from tillbook.operators.lines import to_sales_lines
from tillbook.plans import maintenance
from tillbook.queries.messages import EVENTS_SQL
from tillbook.schemas import SALES, STOCK_LIST
from tillbook.sources import monthly_files
from tillbook.sources.backup import Backup
from tillbook.sources.csv_files import read_sales
from tillbook.sources.parquet_tables import AppendTable

OVERLONG_NAME = "x" * 41
FIRST_BATCH = [
    sale(1, "Hat", 2),
    sale(1, "Hat", 2),
    sale(2, None, 1, None, None),
    sale(3, OVERLONG_NAME),
]
SECOND_BATCH = [
    sale(4, "Hat", 3, time="2024-05-01"),
    sale(5, "hat "),
    sale(6, "Cap", -1),
]


@pytest.fixture
def stock(spark):
    return table(
        spark, STOCK_LIST, [("Hat", 10), ("Cap", 5), ("Kite", 1), (OVERLONG_NAME, 1)]
    )


def test_empty_load_is_written_only_to_overwrite_existing_load(spark, tmp_path):
    quarantine = AppendTable(spark, str(tmp_path), SALES)
    for load_id, rows in [("first", FIRST_BATCH), ("second", []), ("first", [])]:
        quarantine.append_if_any(table(spark, SALES, rows), load_id)
    assert [entry.name for entry in tmp_path.iterdir()] == ["load_id=first"]
    assert quarantine.read().isEmpty()


def test_compaction_is_idempotent_and_detects_data_mismatch(
    spark, tmp_path, monkeypatch
):
    backup = Backup(str(tmp_path / "backup"))
    target = str(tmp_path / "compacted")
    table(spark, SALES, FIRST_BATCH).repartition(4).write.parquet(backup.folder)
    sold_at = at("2023-01-01 10:00")
    for _ in range(2):
        summary = maintenance.compact_backup(spark, backup, target)
        assert_rows(
            summary,
            [
                (2023, 1, 3, sold_at, sold_at, Decimal(5), 1),
                (None, None, 1, None, None, None, 1),
            ],
        )
    assert_rows(Backup(target).read(spark), FIRST_BATCH)

    table(spark, SALES, FIRST_BATCH).write.parquet(backup.folder, mode="append")
    original_write = monthly_files.write_by_month
    monkeypatch.setattr(
        monthly_files,
        "write_by_month",
        lambda df, path: original_write(df.fillna("Cap"), path),
    )
    with pytest.raises(RuntimeError, match="differs from the original"):
        maintenance.compact_backup(spark, backup, target)
    assert_rows(backup.read(spark), FIRST_BATCH * 2)


def _run_during_next_compaction(monkeypatch, callback) -> None:
    """Run ``callback`` once, after the new monthly files are written but before they are committed."""
    original_write = monthly_files.write_by_month

    def write_with_callback(df, path):
        monkeypatch.setattr(monthly_files, "write_by_month", original_write)
        original_write(df, path)
        callback()

    monkeypatch.setattr(monthly_files, "write_by_month", write_with_callback)
