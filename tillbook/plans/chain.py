"""Restartable end-to-end pipeline from raw extracts to dashboard metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import is_low
from tillbook.operators.events import encode_events
from tillbook.operators.stock import compute_product_status
from tillbook.plans.preparation import prepare_sales, seed_stock
from tillbook.sources import csv_files, files
from tillbook.sources.backup import Backup
from tillbook.sources.serving import ServingTables
from tillbook.sources.topics import FolderTopic
from tillbook.streaming.ingest import run_live_ingest


def extracts_to_dashboard(
    spark: SparkSession,
    extracts: str,
    work_dir: str,
    serving: ServingTables,
    multi_line: bool = False,
) -> DataFrame:
    """Run the prepare, seed, publish and ingest stages, then return revenue and stock status per product.

    Intermediate data is stored under ``work_dir``, which must be dedicated to this set of extracts. A rerun skips
    completed stages and retries the incomplete one, so nothing is double-counted.
    """
    sales_file = f"{work_dir}/sales"
    stock_file = f"{work_dir}/stock"
    topic = FolderTopic(f"{work_dir}/messages")
    rejected_path = f"{work_dir}/quarantine/unreadable"
    stages: dict[str, Callable[[], None]] = {
        "prepare": lambda: prepare_sales(
            spark, extracts, sales_file, rejected_path, multi_line=multi_line
        ),
        "seed": lambda: seed_stock(
            csv_files.read_sales(spark, sales_file), stock_file, quantity=None
        ),
        "publish": lambda: topic.publish(
            encode_events(csv_files.read_sales(spark, sales_file)), replace=True
        ),
        "ingest": lambda: run_live_ingest(
            spark,
            topic,
            stock_file,
            Backup(f"{work_dir}/backup"),
            serving,
            quarantine=f"{work_dir}/quarantine/too_long",
            checkpoints=f"{work_dir}/checkpoints",
            start="earliest",
            interval=None,
        ),
    }
    for name, run_stage in stages.items():
        marker_path = f"{work_dir}/finished/{name}"
        if not files.exists(spark, marker_path):
            run_stage()
            files.write_note(spark, marker_path, "")
    serving.create()
    status = compute_product_status(serving.sales(), serving.stocks())
    return status.withColumn("is_low", is_low(F.col("total_quantity_sold")))
