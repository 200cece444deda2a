"""A keyed, merge-on-read Parquet table for small incremental upserts."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.frames import broadcast_if_small
from tillbook.sources import files
from tillbook.sources.parquet_tables import create_empty_df


@dataclass(frozen=True)
class ChangeLog:
    """A table that writes each merge as a new part and resolves the latest row per key on read.

    When there are more than ``max_parts``, small recent parts are compacted. A large part is rewritten only once
    the newer parts add up to its size. A manifest lists the active parts, so an interrupted merge has no effect.
    Supports one writer at a time. Keys whose latest row fails the SQL predicate ``is_present`` are treated as deleted.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    is_present: str = "true"
    max_parts: int = 30

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/_parts")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ChangeLog":
        """Open an existing table from the manifest in ``folder``."""
        if (manifest_json := files.read_text_file(spark, f"{folder}/_parts")) is None:
            raise FileNotFoundError(f"No job has stored a keyed table in {folder}.")
        manifest = json.loads(manifest_json)
        return cls(
            spark,
            folder,
            StructType.fromJson(manifest["schema"]),
            manifest["keys"],
            manifest["is_present"],
        )

    def _state(self) -> tuple[list[list[int]], str | None]:
        """Return the ID and size of each active part, oldest first, and the load ID of the latest merge."""
        manifest = json.loads(
            files.read_text_file(self.spark, f"{self.folder}/_parts") or "{}"
        )
        return manifest.get("parts", []), manifest.get("load_id")

    def _latest(
        self,
        parts: list[list[int]],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        part_ids = [part_id for part_id, _ in parts]
        folders = [f"{self.folder}/part={part_id}" for part_id in part_ids]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )
        df = prefilter(df) if prefilter else df
        if len(parts) > 1:
            recency = F.array_position(F.lit(part_ids), F.col("part"))
            agg_exprs = [
                F.max_by(name, recency).alias(name)
                for name in self.schema.names
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(*agg_exprs)
        return df.select(*self.schema.names)

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return the latest row per key. ``where`` is pushed down to the scan and may reference only key columns."""
        return self._latest(self._state()[0], lambda df: df.filter(where)).filter(
            self.is_present
        )

    def look_up(self, keys_df: DataFrame, where: Column | str = "true") -> DataFrame:
        """Like :meth:`read`, limited to the keys in a single-column DataFrame. Only matching rows are shuffled."""
        (join_key,) = keys_df.columns
        keys_df = broadcast_if_small(keys_df.distinct())
        in_range = F.col(join_key).between(
            *map(F.lit, keys_df.agg(F.min(join_key), F.max(join_key)).first())
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df.filter(where).filter(in_range).join(keys_df, join_key, "left_semi")
            )

        return self._latest(self._state()[0], filter_by_keys).filter(self.is_present)

    def has_merged(self, load_id: str) -> bool:
        """Return whether the latest merge used ``load_id``. A stream only ever replays its latest batch."""
        return self._state()[1] == load_id

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it is already initialized."""
        if self._state()[1] is None:
            self.merge(df, "first")

    def _write(self, df: DataFrame, active_parts: list[list[int]]) -> list[int]:
        """Write a part under the lowest free ID, overwriting any obsolete part there, and return its ID and size."""
        part_id = next(
            candidate for candidate in count() if candidate not in dict(active_parts)
        )
        folder = f"{self.folder}/part={part_id}"
        files.require_safe_to_overwrite(self.spark, folder)
        df.select(*self.schema.names).write.parquet(folder, mode="overwrite")
        return [part_id, files.get_dir_size(self.spark, folder)]

    def merge(self, updates_df: DataFrame, load_id: str) -> DataFrame:
        """Idempotently upsert rows and return them as stored. Expects one row per key."""
        parts = self._state()[0]
        parts.append(new_part := self._write(updates_df, parts))
        if len(parts) > self.max_parts:
            sizes = [size for _, size in parts]
            start = next(
                (i for i in range(len(parts) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
                len(parts) - 2,
            )
            parts[start:] = [
                self._write(self._latest(parts[start:]).orderBy(*self.keys), parts)
            ]
        table_metadata = {
            "schema": self.schema.jsonValue(),
            "keys": list(self.keys),
            "is_present": self.is_present,
        }
        manifest = {"parts": parts, "load_id": load_id, **table_metadata}
        files.write_note(self.spark, f"{self.folder}/_parts", json.dumps(manifest))
        return self._latest([new_part])
