"""Utilities for directories and small metadata files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

# Entries that Spark writes to an output directory: part files, commit metadata and partition directories.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS)|_temporary|\.spark-staging|\w+="
)

# Writer options for text that Spark decompresses automatically. Gzip is not splittable, so part files are kept small.
COMPRESSED_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def find_unused_path(spark: SparkSession, prefix: str) -> str:
    """Return ``prefix`` with the lowest numeric suffix that gives an unused path."""
    return next(
        path for suffix in count() if not exists(spark, path := f"{prefix}{suffix}")
    )


def get_dir_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _create_new_dir(spark: SparkSession, path: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. The path must not already exist."""
    fs, hadoop_path = _create_new_dir(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def folder_for_a_while(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a directory that is deleted when the ``with`` block exits. The path must not already exist."""
    fs, hadoop_path = _create_new_dir(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, so that overwriting an output cannot delete an input."""
    folders = sorted(qualify_path(spark, path).rstrip("/") + "/" for path in paths)
    for outer, inner in zip(folders, folders[1:]):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must not be, or lie inside, {outer}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, so that a mistyped path does not cause data loss."""
    for name in list_dir(spark, path):
        if not _OUTPUT_ENTRY_PATTERN.match(name):
            raise FileExistsError(
                f"{path} holds {name}, so it is not an earlier output and will not be replaced."
            )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file via a hidden temporary file and a rename, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_filesystem_and_path(spark, qualify_path(spark, path))
    if is_local := hadoop_path.toUri().getScheme() == "file":
        # Local checksums are stored in a sidecar file, and the two files cannot be renamed atomically.
        fs = hadoop.FileSystem.getLocal(fs.getConf()).getRawFileSystem()
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{hadoop_path.getName()}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if is_local and fs.rename(temp_path, hadoop_path):
        return
    rename_enum = getattr(hadoop, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf()).rename(
        temp_path, hadoop_path, rename_options
    )
