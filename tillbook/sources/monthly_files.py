"""Compaction of many small writes into a few large Parquet files, partitioned by month of sale."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.checks import validate_rows_match
from tillbook.sources import files
from tillbook.sources.parquet_tables import create_empty_df

_PARTITION_COLUMNS = ("year", "month")

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_by_month(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, partitionBy=_PARTITION_COLUMNS)


def list_month_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List the partitions written by :func:`write_by_month`, such as ``year=2024/month=3``."""
    years = [name for name in files.list_dir(spark, folder) if name.startswith("year=")]
    return [
        f"{year}/{month}"
        for year in years
        for month in files.list_dir(spark, f"{folder}/{year}")
    ]


@dataclass(frozen=True)
class PartitionManifest:
    """The subfolder of each partition (``months``) and caller-defined metadata on the compacted inputs (``taken``)."""

    months: dict[str, str]
    taken: dict

    @property
    def partitions(self) -> list[str]:
        return [f"{subfolder}/{month}" for month, subfolder in self.months.items()]


@dataclass(frozen=True)
class MonthlyPartitionStore:
    """Monthly partitions stored under ``folder``. Supports one writer at a time.

    Partitions are always written to a new subfolder and become visible when the manifest is committed, so an
    interrupted write loses no data and concurrent readers are unaffected. Superseded files are not deleted.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def gathered(self) -> PartitionManifest:
        manifest_json = files.read_text_file(self.spark, f"{self.folder}/_gathered")
        return (
            PartitionManifest(**json.loads(manifest_json))
            if manifest_json
            else PartitionManifest({}, {})
        )

    def read(self, paths: list[str]) -> DataFrame:
        """Read the given subfolders or partitions, adding each row's source path as ``file``."""
        if not paths:
            return create_empty_df(self.spark, self.schema).withColumn(
                "file", F.lit(None).cast("string")
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        df = reader.parquet(*[f"{self.folder}/{path}" for path in paths])
        return df.select(*self.schema.names, F.col("_metadata.file_path").alias("file"))

    def new_subfolder(self, name: str) -> str:
        """Return ``load_id=<name>-<attempt>`` with the lowest unused attempt number."""
        return files.find_unused_path(
            self.spark, f"{self.folder}/load_id={name}-"
        ).rpartition("/")[2]

    def _write(self, rows: DataFrame) -> PartitionManifest:
        subfolder = self.new_subfolder("months")
        write_by_month(rows.select(*self.schema.names), f"{self.folder}/{subfolder}")
        return PartitionManifest(
            dict.fromkeys(
                list_month_partitions(self.spark, f"{self.folder}/{subfolder}"),
                subfolder,
            ),
            {},
        )

    def _commit(self, months: dict[str, str], taken: dict) -> None:
        files.write_note(
            self.spark,
            f"{self.folder}/_gathered",
            json.dumps({"months": months, "taken": taken}),
        )

    def replace(self, rows: DataFrame, taken: dict) -> None:
        """Replace all data with ``rows``. There is no shuffle, so large inputs should be roughly sorted by time."""
        self._commit(self._write(rows).months, taken)

    def absorb(self, rows: DataFrame, taken: dict) -> None:
        """Append rows by rewriting only the affected partitions, and validate the new files before committing."""
        current_manifest = self.gathered()
        path_segments = [
            F.concat(
                F.lit(f"{column}="),
                F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)),
            )
            for column in _PARTITION_COLUMNS
        ]
        affected_months = {
            row[0]
            for row in rows.select(F.concat_ws("/", *path_segments))
            .distinct()
            .collect()
        }
        existing_df = self.read(
            [
                f"{current_manifest.months[month]}/{month}"
                for month in affected_months & current_manifest.months.keys()
            ]
        )
        combined_df = existing_df.drop("file").unionByName(
            rows.select(*self.schema.names)
        )

        new_manifest = self._write(combined_df.hint("rebalance", *_PARTITION_COLUMNS))
        validate_rows_match(
            combined_df, self.read(new_manifest.partitions).drop("file"), self.folder
        )
        self._commit(current_manifest.months | new_manifest.months, taken)
