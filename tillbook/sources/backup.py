"""Backup of decoded checkout events, from which all other tables can be rebuilt."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillbook.operators.lines import with_calendar_columns
from tillbook.schemas import SALE_COLUMNS, SALES, SALES_TABLE
from tillbook.sources import files
from tillbook.sources.monthly_files import PartitionManifest, MonthlyPartitionStore
from tillbook.sources.parquet_tables import create_empty_df

_BACKUP_SCHEMA = StructType([*SALES, SALES_TABLE["year"], SALES_TABLE["month"]])
_FILE_FORMATS = ("parquet", "json")


@dataclass(frozen=True)
class Backup:
    """An event backup in a directory of Parquet or JSON files, or in any store with a Spark connector.

    File backups have exactly-once semantics. For a document store such as MongoDB, pass the connector's
    ``format`` and ``options`` with ``folder=None``; how replayed batches are handled depends on the connector.
    """

    folder: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.folder is None and self.format in _FILE_FORMATS:
            raise ValueError(f"A {self.format} backup needs a folder.")

    def writer(self, events: DataFrame) -> DataStreamWriter | DataFrameWriter:
        writer = events.writeStream if events.isStreaming else events.write
        writer = writer.format(self.format).options(**self.options)
        return writer if self.folder is None else writer.option("path", self.folder)

    def takes_batches(self, spark: SparkSession) -> bool:
        """Return whether :meth:`append` is supported. If a file sink log exists, readers ignore files not in it."""
        return self.format in _FILE_FORMATS and not files.exists(
            spark, f"{self.folder}/_spark_metadata"
        )

    def append(self, events: DataFrame, load_id: str) -> None:
        """Idempotently append a stream's latest micro-batch to the backup.

        The batch is written to a hidden staging directory, marked complete, and then moved into place. A retry
        moves any remaining files.
        """
        spark = events.sparkSession
        marker_path = f"{self.folder}/_drafted"
        staged_load_id, _, staging_dir = (
            files.read_text_file(spark, marker_path) or ""
        ).partition(" ")
        if staged_load_id != load_id:
            staging_dir = self._empty_draft(spark)
            self.writer(events).option("path", f"{self.folder}/{staging_dir}").save(
                mode="append"
            )
            files.write_note(spark, marker_path, f"{load_id} {staging_dir}")
        for name in files.list_dir(spark, f"{self.folder}/{staging_dir}"):
            if name.startswith("part-"):
                files.move(
                    spark,
                    f"{self.folder}/{staging_dir}/{name}",
                    f"{self.folder}/{name}",
                )

    def _empty_draft(self, spark: SparkSession) -> str:
        """Return the name of the first staging directory with no leftovers from a failed attempt."""
        candidates = (f"_draft_{index}" for index in count())
        return next(
            name
            for name in candidates
            if set(files.list_dir(spark, f"{self.folder}/{name}")) <= {"_SUCCESS"}
        )

    def _load(self, spark: SparkSession, paths: str | list[str] | None) -> DataFrame:
        return spark.read.load(paths, self.format, SALES, **self.options).select(
            *SALE_COLUMNS
        )

    def _compacted(self, spark: SparkSession) -> MonthlyPartitionStore | None:
        folder = self.folder and files.read_text_file(
            spark, f"{self.folder}/_compacted_to"
        )
        return MonthlyPartitionStore(spark, folder, _BACKUP_SCHEMA) if folder else None

    def _files(
        self, spark: SparkSession, store: MonthlyPartitionStore
    ) -> dict[str, str]:
        """Map the unique name of each file committed by the stream to its path."""
        if files.qualify_path(spark, self.folder) == store.folder:
            return {}
        return {
            path.rpartition("/")[2]: unquote(path)
            for path in self._load(spark, self.folder).inputFiles()
        }

    def _newer(
        self, spark: SparkSession, paths: dict[str, str], manifest: PartitionManifest
    ) -> DataFrame:
        uncompacted_paths = [
            paths[name] for name in paths.keys() - manifest.taken.get("files", [])
        ]
        return (
            self._load(spark, uncompacted_paths)
            if uncompacted_paths
            else create_empty_df(spark, SALES)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the union of compacted and uncompacted events, reading each event once."""
        if (store := self._compacted(spark)) is None:
            return self._load(spark, self.folder)
        manifest = store.gathered()
        compacted_df = store.read(manifest.partitions).select(*SALE_COLUMNS)
        return compacted_df.unionByName(
            self._newer(spark, self._files(spark, store), manifest)
        )

    def compact(self, spark: SparkSession, target: str) -> DataFrame:
        """Compact new files into the monthly partitions in ``target`` and return all compacted events.

        Safe to run while the stream is writing. A store that is not file-based is copied in full and remains in use.
        """
        store = MonthlyPartitionStore(
            spark, files.qualify_path(spark, target), _BACKUP_SCHEMA
        )
        if self._compacted(spark) not in (None, store):
            raise ValueError(
                f"This backup is compacted to {self._compacted(spark).folder}, not to {target}."
            )
        if self.folder is None:
            store.replace(
                with_calendar_columns(self.read(spark)).hint(
                    "rebalance", "year", "month"
                ),
                {},
            )
        else:
            files.require_disjoint_paths(spark, target, self.folder)
            manifest = store.gathered()
            paths = self._files(spark, store)
            compacted_inputs = {
                "files": sorted({*manifest.taken.get("files", []), *paths})
            }
            store.absorb(
                with_calendar_columns(self._newer(spark, paths, manifest)),
                compacted_inputs,
            )
        for folder in filter(None, [target, self.folder]):
            files.write_note(spark, f"{folder}/_compacted_to", store.folder)
        return store.read(store.gathered().partitions)

    def retired_files(self, spark: SparkSession) -> list[str]:
        """List the source files that have been compacted. They are no longer read and are safe to delete."""
        if (store := self._compacted(spark)) is None:
            return []
        compacted_files = set(store.gathered().taken.get("files", []))
        return [
            f"{self.folder}/{name}"
            for name in files.list_dir(spark, self.folder)
            if name in compacted_files
        ]
