"""Plain Parquet tables with idempotent writes, safe for job reruns and replayed micro-batches."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.checks import validate_rows_match
from tillbook.operators.frames import broadcast_if_small, join_null_safe
from tillbook.session import materialize
from tillbook.sources import files

# Load ID of a streaming write: the stream ID followed by the batch ID.
STREAM_LOAD_PATTERN = r"^(stream_[0-9a-f]{32})_(\d+)$"

# Load ID prefix for compaction output. No other load ID contains a hyphen.
_COMPACTION_PREFIX = "fold-"


def place_in_series(load_id: str) -> tuple[str, int]:
    """Parse a load ID into ``(stream_id, batch_id)``, or return ``(load_id, 0)`` for a non-streaming load."""
    match = re.match(STREAM_LOAD_PATTERN, load_id)
    return (match[1], int(match[2])) if match else (load_id, 0)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_or_empty(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read the folders that exist, or return an empty DataFrame if none do."""
    existing = [folder for folder in folders if files.exists(spark, folder)]
    if not existing:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*existing).select(*schema.names)


def overwrite_table(
    rows: DataFrame, folder: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and return the stored table."""
    files.require_safe_to_overwrite(rows.sparkSession, folder)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partitions) or None)
    return read_or_empty(rows.sparkSession, rows.schema, folder)


def by_month(date: Column | str) -> Column:
    """Return a year-month partition key such as 202403, or 0 for null dates."""
    return F.zeroifnull(F.year(date) * 100 + F.month(date))


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten on every write."""

    spark: SparkSession
    folder: str
    schema: StructType

    def replace(self, rows: DataFrame) -> None:
        overwrite_table(rows.select(*self.schema.names), self.folder)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.schema, self.folder)


@dataclass(frozen=True)
class AppendTable:
    """A table of appended loads, partitioned by load ID. Reusing a load ID overwrites that load.

    :meth:`fold` compacts small streaming loads into one, which supersedes them when the manifest is committed. No
    files are deleted; :meth:`retired` lists the obsolete loads.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "AppendTable":
        """Open an existing table in ``folder``, taking its schema from a completed load."""
        load_paths = (
            f"{folder}/{name}"
            for name in files.list_dir(spark, folder)
            if re.fullmatch(r"load_id=\w+", name)
        )
        completed_path = next(
            (path for path in load_paths if files.exists(spark, f"{path}/_SUCCESS")),
            None,
        )
        if completed_path is None:
            raise FileNotFoundError(f"No job has appended rows to {folder}.")
        return cls(spark, folder, spark.read.parquet(completed_path).schema)

    def append(self, rows: DataFrame, load_id: str) -> None:
        rows.select(*self.schema.names).write.parquet(
            self._folder_of(load_id), mode="overwrite"
        )

    def append_if_any(self, rows: DataFrame, load_id: str) -> None:
        """Like :meth:`append`, but skip new empty loads so that a sparse stream does not create one per batch."""
        if files.exists(self.spark, self._folder_of(load_id)) or not rows.isEmpty():
            self.append(rows, load_id)

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read all active loads, or a single uncompacted load if ``load_id`` is given."""
        load_ids = self._loads()[0] if load_id is None else [load_id]
        return self._read(load_ids)

    def fold(self) -> None:
        """Compact each stream's batches except the latest, the only one that can be incomplete or replayed.

        Safe to run concurrently with streams and readers. An interrupted compaction has no effect.
        """
        batches = sorted(map(place_in_series, self._loads()[0]))
        latest_batch_ids = dict(batches)
        committed = [
            (stream_id, batch_id)
            for stream_id, batch_id in batches
            if batch_id < latest_batch_ids[stream_id]
        ]
        if len(committed) < 2:
            return
        manifest = self._note()
        target = files.find_unused_path(self.spark, self._folder_of(_COMPACTION_PREFIX))
        df = self._read(
            [f"{stream_id}_{batch_id}" for stream_id, batch_id in committed]
        )
        df.hint("rebalance").write.parquet(target)
        validate_rows_match(df, read_or_empty(self.spark, self.schema, target), target)
        manifest = {
            "folds": [*manifest["folds"], target.rpartition("=")[2]],
            "through": manifest["through"] | dict(committed),
        }
        files.write_note(self.spark, f"{self.folder}/_folded", json.dumps(manifest))

    def retired(self) -> list[str]:
        """List the folders of superseded loads and incomplete compactions. Delete them only between compactions."""
        return [self._folder_of(load_id) for load_id in self._loads()[1]]

    def _note(self) -> dict:
        """Read the manifest: completed compactions (``folds``) and each stream's last compacted batch (``through``)."""
        manifest_json = files.read_text_file(self.spark, f"{self.folder}/_folded")
        return (
            json.loads(manifest_json) if manifest_json else {"folds": [], "through": {}}
        )

    def _loads(self) -> tuple[list[str], list[str]]:
        """Return the stored load IDs as ``(active, obsolete)``."""
        manifest, active, obsolete = self._note(), [], []
        for name in files.list_dir(self.spark, self.folder):
            if name.startswith("load_id="):
                stream_id, batch_id = place_in_series(
                    load_id := name.removeprefix("load_id=")
                )
                is_incomplete = (
                    re.fullmatch(rf"{_COMPACTION_PREFIX}\d+", load_id)
                    and load_id not in manifest["folds"]
                )
                (
                    obsolete
                    if is_incomplete
                    or batch_id <= manifest["through"].get(stream_id, -1)
                    else active
                ).append(load_id)
        return active, obsolete

    def _read(self, load_ids: Iterable[str]) -> DataFrame:
        return read_or_empty(self.spark, self.schema, *map(self._folder_of, load_ids))

    def _folder_of(self, load_id: str) -> str:
        return f"{self.folder}/load_id={load_id}"


@dataclass(frozen=True)
class MergeTable:
    """A table in ``<folder>/data`` whose rows are upserted by key. Supports one writer at a time.

    A merge rewrites only the affected partitions. Their new contents are fully staged before any existing file is
    deleted, so an interrupted merge is completed by the next one.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    partition: Column

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        if partitions is None:
            return read_or_empty(self.spark, self.schema, f"{self.folder}/data")
        return read_or_empty(self.spark, self.schema, *map(self._folder_of, partitions))

    def create(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, unless it is already initialized.

        There is no shuffle, so large inputs should be roughly sorted by partition, as prepared sales are.
        """
        if not files.exists(self.spark, f"{self.folder}/created"):
            overwrite_table(
                self._placed(rows), f"{self.folder}/data", partitions=["part"]
            )
            files.write_note(self.spark, f"{self.folder}/created", "")

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Rebalancing splits large partitions across tasks."""
        writer = (
            self._placed(rows)
            .hint("rebalance", "part")
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(f"{self.folder}/data", mode="overwrite", partitionBy="part")

    def merge(self, updates_df: DataFrame) -> set[int]:
        """Upsert ``updates_df``, replacing all rows with a matching key, and return the affected partitions.

        A row's key does not necessarily determine its partition, so the key columns of the whole table are scanned.
        """
        self.recover()
        updates_df = materialize(updates_df.select(*self.schema.names))
        existing_keys = self.read().select(*self.keys, self.partition.alias("part"))
        matched_df = join_null_safe(
            existing_keys,
            updates_df.select(*self.keys).distinct(),
            self.keys,
            "left_semi",
        )
        matched_keys = broadcast_if_small(matched_df.distinct())
        affected_partitions = self._partitions_of(updates_df) | {
            row.part for row in matched_keys.select("part").distinct().collect()
        }
        if not any(
            files.exists(self.spark, self._folder_of(partition))
            for partition in affected_partitions
        ):
            self.overwrite_partitions(updates_df)
            return affected_partitions

        unchanged_df = join_null_safe(
            self.read(affected_partitions),
            matched_keys.select(*self.keys),
            self.keys,
            "left_anti",
        )
        staged_df = overwrite_table(
            unchanged_df.unionByName(updates_df), f"{self.folder}/staged"
        )
        empty_partitions = affected_partitions - self._partitions_of(staged_df)
        files.write_note(
            self.spark,
            f"{self.folder}/pending",
            json.dumps({"emptied": sorted(empty_partitions)}),
        )
        self.recover()
        return affected_partitions

    def recover(self) -> None:
        """Apply any pending staged rows to the table. Call this before deriving updates from :meth:`read`."""
        pending_json = files.read_text_file(self.spark, f"{self.folder}/pending")
        if not pending_json:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(f"{self.folder}/staged")
        self.overwrite_partitions(staged_df)
        for partition in json.loads(pending_json)["emptied"]:
            staged_df.limit(0).write.parquet(
                self._folder_of(partition), mode="overwrite"
            )
        files.write_note(self.spark, f"{self.folder}/pending", "")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self.partition.alias("part"))

    def _partitions_of(self, rows: DataFrame) -> set[int]:
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def _folder_of(self, partition: int) -> str:
        return f"{self.folder}/data/part={partition}"
