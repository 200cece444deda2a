"""Tests for the query plan and partitioning properties that the jobs need in order to scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, table
from tillbook import session
from tillbook.operators import frames
from tillbook.operators.cleaning import split_valid_and_rejected
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.lines import Period, filter_period, to_sales_lines
from tillbook.operators.ordering import sort_with_salt
from tillbook.queries import extracts, messages, reports, stock
from tillbook.schemas import SALES
from tillbook.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_stock_position_prunes_columns_and_aggregates_before_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(stock.stock_position(spark, sample_dir))
    assert "ReadSchema: struct<product:string,quantity_sold:bigint>" in plan
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.mark.parametrize(
    "query", [extracts.union_extracts, extracts.infer_extract_types]
)
def test_extract_files_are_scanned_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("ReadSchema") == 1


def test_valid_and_rejected_outputs_do_not_rescan_extracts(spark, sample_dir, plan_of):
    for output in split_valid_and_rejected(read_table(spark, sample_dir, "raw_orders")):
        assert "ReadSchema" not in plan_of(output)


def test_skew_join_applies_in_caller_created_session(spark, monkeypatch, plan_of):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "16")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        caller_session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    lines = caller_session.range(60_000).withColumn(
        "product", F.greatest(F.col("id") % 1000 - 600, F.lit(0))
    )
    lookup = frames.broadcast_if_small(caller_session.range(400).toDF("product"))
    totals = lines.join(lookup, "product").groupBy("product").agg(F.sum("id"))
    assert len(totals.collect()) == 400
    assert "skew=true" in plan_of(totals)


def test_monthly_top_products_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "1, Partial" in plan_of(reports.top_products_by_month(spark, sample_dir))


def test_filtering_events_does_not_reparse_json(spark, sample_dir, plan_of):
    assert (
        plan_of(messages.decode_events(spark, sample_dir).dropna()).count("from_json")
        == 1
    )


def test_salted_sort_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=12).select(
        F.greatest("id", F.lit(55_000)).alias("value")
    )
    partition_sizes = collect_rows(
        sort_with_salt(df, [F.col("value")]).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes) <= 30_000


def test_large_baskets_do_not_cause_pair_explosion(spark):
    # Generating all pairs for the first two baskets would produce 40 billion rows.
    large_baskets = spark.range(400_000).select(
        (F.col("id") % 2).alias("sale_id"), F.floor(F.col("id") / 2).alias("item")
    )
    basket_items = large_baskets.union(
        spark.createDataFrame([(2, 10), (2, 20), (2, -1)], large_baskets.schema)
    )
    assert_rows(find_frequent_pairs(basket_items, min_orders=3), [(10, 20, 3)])


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, plan_of):
    lookup = spark.range(100).withColumn("name", F.lit("x" * 100))
    assert "BroadcastHashJoin" in plan_of(
        spark.range(10**9).join(frames.broadcast_if_small(lookup), "id")
    )
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 10_000)
    assert "Broadcast" not in plan_of(
        spark.range(10**9).join(frames.broadcast_if_small(lookup), "id")
    )


def test_skew_join_applies_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, numPartitions=6).select(
        key, F.xxhash64("id").alias("noise")
    )
    lookup = frames.broadcast_if_small(df.groupBy("key").count())
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session.temporary_settings(spark, skew_settings):
        totals = (
            df.join(lookup, "key").groupBy("key").agg(F.max("noise"), F.max("count"))
        )
        totals.collect()
        assert "SortMergeJoin(skew=true)" in plan_of(totals)
