"""Spark session setup and helpers for storing intermediate results in the shared checkpoint directory."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

# Settings that must be in place before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Optimize skewed joins even when that introduces an extra shuffle downstream.
_PREFERRED_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with skew join optimization and checkpoint cleanup enabled by default."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    enable_skew_join_optimization(spark)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization for the session, unless the deployment has configured it explicitly."""
    for key, value in get_unconfigured_settings(spark, _PREFERRED_SETTINGS).items():
        spark.conf.set(key, value)


def get_unconfigured_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set in the session config."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a one-process session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _generate_scratch_path(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillbook_{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = _generate_scratch_path(spark)
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory under the checkpoint directory and delete it when the ``with`` block exits."""
    with files.folder_for_a_while(spark, _generate_scratch_path(spark)) as scratch_dir:
        yield scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`materialize` for iterative many-to-many joins.

    A checkpoint retains its plan's size estimate, and each join multiplies the estimates until arithmetic on
    huge numbers dominates planning time. Reading from Parquet resets the estimate to the actual data size.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def materialized_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` within a ``with`` block. Its files are deleted on exit, regardless of session config."""
    with short_lived_folder(df.sparkSession) as scratch_dir:
        df.write.parquet(f"{scratch_dir}/rows")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
