"""Sources and sinks for checkout messages: a Kafka topic or a file-based substitute.

``subscribe`` takes a start timestamp in epoch milliseconds, or ``None`` to read all messages.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import MESSAGES
from tillbook.sources import files


def _filter_modified_since(stream: DataFrame, since_millis: int | None) -> DataFrame:
    if since_millis is None:
        return stream
    return stream.filter(
        F.unix_millis(F.col("_metadata.file_modification_time")) >= since_millis
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    ``options``, such as security settings and rate limits, are passed through to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, since_millis: int | None) -> dict[str, str]:
        start_options = {"startingOffsets": "earliest"}
        if since_millis is not None:
            start_options = {
                "startingTimestamp": str(since_millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **start_options,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka records to the message schema. Broker timestamps become local times in the session time zone."""
        return records.select(
            F.col("partition").cast("bigint").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
            F.col("value").alias("payload"),
        )

    def subscribe(
        self, spark: SparkSession, since_millis: int | None = None
    ) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.source_options(since_millis))
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``message`` without a key and wait for acknowledgement. Task retries can produce duplicates."""
        messages.select(F.col("message").alias("value")).write.save(
            format="kafka", **self.sink_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by text files, one message per line. Messages have a ``payload`` but no offset or broker time.

    Output is gzip-compressed unless ``options`` sets another ``compression``, such as ``none``. The folder may
    contain both compressed and uncompressed files.
    """

    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, since_millis: int | None = None
    ) -> DataFrame:
        files.create_dir(spark, self.folder)
        lines = _filter_modified_since(
            spark.readStream.options(**self.options).text(self.folder), since_millis
        )
        return lines.select(F.col("value").cast("binary").alias("payload"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.folder).select(
            F.col("value").cast("binary").alias("payload")
        )

    def publish(self, messages: DataFrame, replace: bool = False) -> None:
        if replace:
            files.require_safe_to_overwrite(messages.sparkSession, self.folder)
        writer = (
            messages.select("message")
            .write.options(**files.COMPRESSED_TEXT_OPTIONS)
            .options(**self.options)
        )
        writer.mode("overwrite" if replace else "append").text(self.folder)


@dataclass(frozen=True)
class ArchivedTopic:
    """A read-only topic backed by a Parquet dump of complete message records."""

    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, since_millis: int | None = None
    ) -> DataFrame:
        stream = (
            spark.readStream.schema(MESSAGES)
            .options(**self.options)
            .parquet(self.folder)
        )
        return _filter_modified_since(stream, since_millis)

    def publish(self, messages: DataFrame) -> None:
        raise ValueError(
            "An archive is read-only. Publish to Kafka or to a folder of JSON lines."
        )


Topic = KafkaTopic | FolderTopic | ArchivedTopic
