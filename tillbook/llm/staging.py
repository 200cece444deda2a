"""Materialise large intermediate results as compressed Parquet on shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import create_scratch_dir, short_lived_folder, temporary_settings

# Once a result is written, its upstream shuffle files are never read again, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(
    df: DataFrame, path: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. ``path`` must not exist yet and defaults to a scratch directory."""
    spark = df.sparkSession
    path = path or f"{create_scratch_dir(spark)}/rows"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a version of :func:`stage` whose tables are deleted when the ``with`` block exits."""
    table_ids = count()
    with short_lived_folder(spark) as temp_dir:
        yield lambda df: stage(df, f"{temp_dir}/{next(table_ids)}")
