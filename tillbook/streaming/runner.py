"""Start and monitor streaming queries with durable checkpoints."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import temporary_settings, get_unconfigured_settings
from tillbook.sources import files
from tillbook.sources.parquet_tables import read_or_empty
from tillbook.sources.topics import Topic

DEFAULT_INTERVAL = "5 seconds"
STARTS = ("earliest", "latest")

_POLL_SECONDS = 1
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# State grows with the product catalog and, for landing files, with the lines seen, so store it off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``number`` and ``load_id`` stay the same when it is retried after a failure."""

    rows: DataFrame
    number: int
    load_id: str


@dataclass(frozen=True)
class BatchStateTable:
    """A table that persists state from one micro-batch to the next.

    Spark only ever retries the latest batch, so two alternating directories are enough: a batch never overwrites
    its own input state.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def saved_before(self, batch: Batch) -> bool:
        return files.exists(self.spark, f"{self.folder}/{(batch.number - 1) % 2}")

    def before(self, batch: Batch) -> DataFrame:
        return read_or_empty(
            self.spark, self.schema, f"{self.folder}/{(batch.number - 1) % 2}"
        )

    def save(self, batch: Batch, rows: DataFrame) -> None:
        rows.select(*self.schema.names).write.parquet(
            f"{self.folder}/{batch.number % 2}", mode="overwrite"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple sinks, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class MicroBatchFanOut:
    """Computes each micro-batch of the query ``name`` once and passes it to the sinks in ``outputs``, in order.

    If one sink fails, all of them receive that batch again after the restart.
    """

    name: str
    outputs: list[Callable[[Batch], object]] = field(default_factory=list)

    def deliver(self, batch: Batch) -> None:
        with cached(batch.rows):
            for output in self.outputs:
                output(batch)


class Streams:
    """A group of streaming queries that run and fail together.

    Start them inside a ``with`` block. Exiting it waits for all queries to terminate; if one fails, the others are
    stopped and its error is raised. Each query resumes from its own directory under ``checkpoints``. With
    ``interval=None`` the queries process the available data and then stop. ``state_partitions`` is fixed by the
    first run and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoints: str,
        interval: str | None = DEFAULT_INTERVAL,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.checkpoints = checkpoints
        self._trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        self._settings = get_unconfigured_settings(spark, _STATE_SETTINGS)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            running = [] if exc_value else self._queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self._queries:
            if query.isActive:
                query.stop()

    def subscribe(self, topic: Topic, start: str = "earliest") -> DataFrame:
        """Stream the topic's messages from the ``earliest`` offset, or the ``latest`` as of the job's first run.

        The starting position is persisted once, so all queries begin at the same message regardless of when they start.
        """
        if start not in STARTS:
            raise ValueError(f"start must be one of {STARTS}, not {start!r}.")
        position_path = f"{self.checkpoints}/start"
        start_position = files.read_text_file(self.spark, position_path)
        if not start_position:
            start_position = (
                start if start == "earliest" else str(time.time_ns() // 1_000_000)
            )
            files.write_note(self.spark, position_path, start_position)
        return topic.subscribe(
            self.spark, None if start_position == "earliest" else int(start_position)
        )

    def start(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint = f"{self.checkpoints}/{name}"
        writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
        with temporary_settings(self.spark, self._settings):
            self._queries.append(writer.trigger(**self._trigger).start())

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[Batch], object],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` on every micro-batch. It must consume all rows and be idempotent."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            # The query id is tied to the checkpoint, so a run from a new checkpoint cannot overwrite older loads.
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # Spark disables AQE for stateful streams, but ``handler`` runs batch queries, so restore the setting.
            with temporary_settings(
                rows.sparkSession,
                {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                handler(
                    Batch(
                        rows, batch_id, f"stream_{query_id.replace('-', '')}_{batch_id}"
                    )
                )

        self.start(
            name, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    @contextmanager
    def shared(self, name: str, stream: DataFrame) -> Iterator[MicroBatchFanOut]:
        """Read a stream once for all sinks added inside the ``with`` block. The query starts on exit."""
        fan_out = MicroBatchFanOut(name)
        yield fan_out
        self.each_batch(name, stream, fan_out.deliver)

    def carried_rows(self, name: str, schema: StructType) -> BatchStateTable:
        """Return the state table for the query ``name``, stored in its checkpoint so that both are reset together."""
        return BatchStateTable(self.spark, f"{self.checkpoints}/{name}/carried", schema)
