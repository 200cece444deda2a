"""Tests that published messages and temporary table exports are compressed and round-trip unchanged."""

import gzip
import json
from pathlib import Path
from unittest.mock import Mock

from tests.support import assert_rows, sale, table
from tillbook.operators.events import decode_events, encode_events
from tillbook.plans.preparation import publish_events
from tillbook.schemas import SALES
from tillbook.sources import csv_files, files, tables
from tillbook.sources.topics import FolderTopic

SALES_ROWS = [
    sale(sale_id, f'Piqué "Hat",\nsize {sale_id % 7}') for sale_id in range(3000)
]


def test_publishes_compressed_json_lines_within_max_records_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(files.COMPRESSED_TEXT_OPTIONS, "maxRecordsPerFile", "500")
    csv_files.write_sales(table(spark, SALES, SALES_ROWS), f"{tmp_path}/sales")
    topic = FolderTopic(f"{tmp_path}/topic")
    publish_events(spark, f"{tmp_path}/sales", topic)

    compressed = [part.read_bytes() for part in tmp_path.glob("topic/part-*")]
    decompressed = [gzip.decompress(part) for part in compressed]
    assert sum(map(len, compressed)) * 4 < sum(map(len, decompressed))
    assert max(len(text.splitlines()) for text in decompressed) == 500
    assert sorted(
        json.loads(line)["Sale_ID"]
        for text in decompressed
        for line in text.splitlines()
    ) == list(range(3000))
    assert_rows(decode_events(topic.read(spark)), SALES_ROWS)


def test_topic_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    FolderTopic(str(tmp_path), {"compression": "none"}).publish(
        encode_events(table(spark, SALES, SALES_ROWS[:2]))
    )
    FolderTopic(str(tmp_path)).publish(
        encode_events(table(spark, SALES, SALES_ROWS[2:4]))
    )
    assert {part.suffix for part in tmp_path.glob("part-*")} == {".txt", ".gz"}
    assert_rows(decode_events(FolderTopic(str(tmp_path)).read(spark)), SALES_ROWS[:4])


def test_large_table_export_is_compressed_and_avoids_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(tables, "spread", Mock(side_effect=AssertionError("shuffled")))
    table(spark, SALES, SALES_ROWS).write.parquet(f"{tmp_path}/sale_history.parquet")
    export_dir = tables.export_csv(spark, str(tmp_path), "sale_history")
    csv_files.write_sales(table(spark, SALES, SALES_ROWS), f"{tmp_path}/plain")
    assert {
        Path(name).suffix
        for name in files.list_dir(spark, export_dir)
        if name.startswith("part-")
    } == {".gz"}
    assert files.get_dir_size(spark, export_dir) * 4 < files.get_dir_size(
        spark, f"{tmp_path}/plain"
    )
    assert_rows(csv_files.read_sales(spark, export_dir), SALES_ROWS)
