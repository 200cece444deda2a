"""Tests for streaming job behavior on batch replays, sink failures and restarts.

The messages, failures and broker address are synthetic.
"""

import datetime as dt
import os
import time
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    payload,
    collect_rows,
    table,
)
from tillbook.queries import streams as stream_queries
from tillbook.schemas import MESSAGES, SALES, STOCK_LIST
from tillbook.sources.csv_files import read_stock
from tillbook.sources.topics import ArchivedTopic, KafkaTopic
from tillbook.streaming import monitors, summaries
from tillbook.streaming.handover import backfill_and_stream_to_serving
from tillbook.streaming.ingest import run_live_ingest, show_sales
from tillbook.streaming.receipts import keep_receipts
from tillbook.streaming.runner import Streams

START_TIME = at("2024-03-10 00:00")


def test_persisted_debug_view_contains_each_line_once(spark, awkward_dir):
    debug_df = stream_queries.stream_sink_debug(spark, awkward_dir)
    assert_matches_sql(
        debug_df.drop("batch_id"), stream_queries.EVENT_LINES_SQL, awkward_dir
    )
    assert_rows(debug_df.select("batch_id").distinct(), [(0,), (1,)])


@pytest.fixture
def run_batch(spark, tmp_path):
    """Return a helper that appends (seconds after START_TIME, payload) messages and runs a job to completion."""
    offsets = iter(range(1000))

    def run(job, messages, **job_kwargs):
        rows = [
            (0, next(offsets), START_TIME + dt.timedelta(seconds=seconds), value)
            for seconds, value in messages
        ]
        table(spark, MESSAGES, rows).write.parquet(
            str(tmp_path / "topic"), mode="append"
        )
        with Streams(spark, str(tmp_path / "checkpoints"), interval=None) as streams:
            stream_df = streams.subscribe(ArchivedTopic(str(tmp_path / "topic")))
            output_table = job(
                streams, stream_df, folder=str(tmp_path / "table"), **job_kwargs
            )
        return output_table.read()

    return run


def test_deduplicates_chained_resends_across_restarts(run_batch):
    run_batch(monitors.drop_resends, [(0, b"a"), (0, None), (0, None), (3000, b"a")])
    run_batch(monitors.drop_resends, [(3001, b""), (3001, b"")])
    deduplicated_df = run_batch(
        monitors.drop_resends, [(6600, b"a"), (10200.001, b"a")]
    )
    assert sorted(collect_rows(deduplicated_df.select("topic_offset"))) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (7,),
    ]


def test_detects_outage_across_restart(run_batch):
    assert run_batch(monitors.record_outages, [(0, None), (3600, None)]).isEmpty()
    outages_df = run_batch(monitors.record_outages, [(10800.9, None)])
    assert_rows(
        outages_df, [(at("2024-03-10 01:00"), at("2024-03-10 03:00:00.900"), 7200)]
    )


def test_low_stock_alert_fires_once_in_triggering_batch(spark, run_batch):
    def process_sales(*quantities, at_second):
        messages = [(at_second, payload(1, "Hat", quantity)) for quantity in quantities]
        alerts_df = run_batch(
            monitors.raise_low_stock_alerts,
            messages,
            stock=table(spark, STOCK_LIST, [("Hat", 10)]),
        )
        return collect_rows(alerts_df.select("total_quantity_sold", "topic_offset"))

    assert process_sales(8, -3, 3, at_second=0) == []
    assert process_sales(1, -9, at_second=1) == [(9, 3)]
    assert process_sales(20, at_second=2) == [(9, 3)]


def test_debug_view_respects_row_limit(run_batch):
    assert (
        run_batch(
            show_sales,
            [(0, payload(sale_id, "Hat")) for sale_id in range(30)],
            rows_shown=25,
        ).count()
        == 25
    )


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (monitors.drop_resends, "topic_offset", [0, 4]),
        (monitors.record_outages, "silent_seconds", [4000]),
        (monitors.raise_low_stock_alerts, "topic_offset", [2]),
    ],
)
def test_partition_lagging_one_batch_does_not_affect_results(
    spark, run_batch, job, column, expected
):
    options = {"delay_seconds": 3000}
    if job is monitors.raise_low_stock_alerts:
        options["stock"] = table(spark, STOCK_LIST, [("Hat", 10)])
    hat_sale = payload(1, "Hat", 5)
    run_batch(job, [(0, hat_sale), (5000, hat_sale)], **options)
    result_df = run_batch(
        job,
        [(2500, hat_sale), (12_000, payload(2, "Cap")), (9000, hat_sale)],
        **options,
    )
    assert_rows(result_df.select(column), [(value,) for value in expected])


def test_message_later_than_allowed_delay_raises(run_batch):
    run_batch(monitors.record_outages, [(0, None), (5000, None)], delay_seconds=60)
    with pytest.raises(StreamingQueryException, match="LateMessageError"):
        run_batch(monitors.record_outages, [(2500, None)], delay_seconds=60)


def test_late_line_merges_two_receipts(run_batch):
    def process_lines(*lines):
        receipts_df = run_batch(
            keep_receipts,
            [(seconds, payload(1, product)) for seconds, product in lines],
        )
        return sorted(
            collect_rows(receipts_df.select("first_arrival", "n_lines", "n_products"))
        )

    assert process_lines((0, "Hat"), (0, "Hat"), (3600, "Cap")) == [
        (START_TIME, 2, 1),
        (at("2024-03-10 01:00"), 1, 1),
    ]
    assert process_lines((1800, "Hat"), (5400.001, None)) == [
        (START_TIME, 4, 2),
        (at("2024-03-10 01:30:00.001"), 1, 0),
    ]


def test_return_promotes_product_without_new_sales_to_top_rank(run_batch):
    run_batch(
        summaries.keep_top_products,
        [(0, payload(1, "Hat", 9)), (0, payload(2, "Cap", 5))],
        n=1,
    )
    ranking_df = run_batch(
        summaries.keep_top_products, [(1, payload(3, "Hat", -8))], n=1
    )
    assert_rows(ranking_df.select("product", "sales_rank"), [("Cap", 1)])


KAFKA = KafkaTopic(
    "broker.invalid:9092", "checkouts", {"kafka.security.protocol": "SSL"}
)
KAFKA_CONNECTION = {
    "format": "kafka",
    "kafka.bootstrap.servers": "broker.invalid:9092",
    **KAFKA.options,
}


def test_kafka_subscribe_passes_expected_reader_options(spark, monkeypatch):
    query = "SELECT NULL AS key, X'7B7D' AS value, 2 AS partition, 7L AS offset, TIMESTAMP '2024-01-01' AS timestamp"
    mock_load = Mock(return_value=spark.sql(query))
    monkeypatch.setattr(DataStreamReader, "load", mock_load)

    messages_df = KAFKA.subscribe(spark)
    mock_load.assert_called_with(
        **KAFKA_CONNECTION, subscribe="checkouts", startingOffsets="earliest"
    )
    assert messages_df.schema.simpleString() == MESSAGES.simpleString()
    assert_rows(messages_df, [(2, 7, at("2024-01-01"), b"{}")])

    KAFKA.subscribe(spark, since_millis=1234)
    start_options = {
        "startingTimestamp": "1234",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    mock_load.assert_called_with(
        **KAFKA_CONNECTION, subscribe="checkouts", **start_options
    )


def test_kafka_publish_passes_expected_writer_options(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df.columns, options)),
    )
    KAFKA.publish(spark.createDataFrame([("{}",)], "message string"))
    assert calls == [
        (["value"], {**KAFKA_CONNECTION, "topic": "checkouts", "kafka.acks": "all"})
    ]
