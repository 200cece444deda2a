"""Replay stored tables through a streaming job, to test it or to recompute its result.

The tables are delivered in chunks, identified by an ``instalment`` column. The job processes each one, stops, and
restarts from its checkpoints, just as it would after a deployment or a failure.
"""

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import spread
from tillbook.session import create_scratch_dir
from tillbook.sources import files
from tillbook.streaming.runner import Streams

Result = TypeVar("Result")

DEFAULT_INSTALMENTS = 2


def split_by_arrival_time(messages: DataFrame) -> DataFrame:
    """Assign every message to an ``instalment``, splitting at the approximate median arrival time."""
    median_time = messages.agg(F.percentile_approx("broker_time", 0.5, 100)).scalar()
    return spread(messages).withColumn(
        "instalment", F.when(F.col("broker_time") <= median_time, 0).otherwise(1)
    )


def split_by_dates(messages: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Assign every message to an ``instalment``, starting a new one on each of ``dates``."""
    boundary_flags = [
        (F.col("broker_time").cast("date") >= date).cast("int") for date in dates
    ]
    return spread(messages).withColumn("instalment", sum(boundary_flags, F.lit(0)))


def split_by_key(df: DataFrame, key: str) -> DataFrame:
    """Assign every row to an ``instalment`` by hashing ``key``, for jobs whose result does not depend on order."""
    return spread(df).withColumn(
        "instalment", F.when(F.xxhash64(key) < 0, 0).otherwise(1)
    )


def replay_in_steps(
    job: Callable[..., Result],
    *sources: DataFrame,
    instalments: int = DEFAULT_INSTALMENTS,
    **kwargs,
) -> Iterator[Result]:
    """Run ``job(streams, *one stream per source, **kwargs)`` to completion on each instalment and yield its result."""
    spark = sources[0].sparkSession
    scratch_dir = create_scratch_dir(spark)
    for index, source in enumerate(sources):
        source.write.parquet(f"{scratch_dir}/waiting/{index}", partitionBy="instalment")

    def stream_instalment(index: int, instalment: int) -> DataFrame:
        staging_dir = f"{scratch_dir}/waiting/{index}/instalment={instalment}"
        landing_dir = f"{scratch_dir}/landed/{index}"
        files.create_dir(spark, landing_dir)
        if files.exists(spark, staging_dir):
            files.move(spark, staging_dir, f"{landing_dir}/{instalment}")
        schema = sources[index].drop("instalment").schema
        return spark.readStream.schema(schema).parquet(
            landing_dir, recursiveFileLookup=True
        )

    # Partition state by the session's shuffle partition count if set, otherwise use one partition per core.
    num_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    for instalment in range(instalments):
        inputs = [stream_instalment(index, instalment) for index in range(len(sources))]
        with Streams(
            spark,
            f"{scratch_dir}/checkpoints",
            interval=None,
            state_partitions=num_partitions,
        ) as streams:
            result = job(streams, *inputs, **kwargs)
        yield result


def replay(job: Callable[..., Result], *sources: DataFrame, **kwargs) -> Result:
    """Run :func:`replay_in_steps` to completion and return the job's last result."""
    return list(replay_in_steps(job, *sources, **kwargs))[-1]
