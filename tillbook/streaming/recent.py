"""Expiring state for micro-batches, and arrival-order processing built on it."""

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources import files
from tillbook.sources.parquet_tables import read_or_empty
from tillbook.streaming.runner import Batch, Streams, cached


class LateMessageError(RuntimeError):
    """A message arrived after newer ones were processed, so order-dependent results would be incorrect."""


def to_timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class ExpiringRowStore:
    """A store that retains rows until a broker-time watermark (``horizon``), advanced by each batch, passes them.

    Each batch writes only its own rows, reusing the directory of an expired part. Spark only ever retries the latest
    batch, so two alternating manifests are enough for a retry to start from the same state.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def _found_by(self, batch: Batch) -> dict:
        manifest = files.read_text_file(
            self.spark, f"{self.folder}/after_{(batch.number - 1) % 2}"
        )
        return (
            json.loads(manifest)
            if manifest
            else {"horizon": dt.datetime.min.isoformat(), "newest_in": {}}
        )

    def horizon(self, batch: Batch) -> dt.datetime:
        return dt.datetime.fromisoformat(self._found_by(batch)["horizon"])

    def before(self, batch: Batch) -> DataFrame:
        """Return rows from earlier batches. Some may predate the watermark, since a batch's rows expire together."""
        part_paths = [
            f"{self.folder}/{part}" for part in self._found_by(batch)["newest_in"]
        ]
        return read_or_empty(self.spark, self.schema, *part_paths)

    def advance(
        self,
        batch: Batch,
        watermark: dt.datetime,
        rows: DataFrame | None,
        max_time: dt.datetime,
    ) -> None:
        """Advance the watermark and store ``rows``, which must have arrived no later than ``max_time``."""
        previous_parts = self._found_by(batch)["newest_in"]
        active_parts = {
            part: ts
            for part, ts in previous_parts.items()
            if dt.datetime.fromisoformat(ts) >= watermark
        }
        if rows is not None:
            part = next(
                part for part in map(str, count()) if part not in previous_parts
            )
            rows.select(*self.schema.names).write.parquet(
                f"{self.folder}/{part}", mode="overwrite"
            )
            active_parts[part] = max_time.isoformat()
        manifest = json.dumps(
            {"horizon": watermark.isoformat(), "newest_in": active_parts}
        )
        files.write_note(
            self.spark, f"{self.folder}/after_{batch.number % 2}", manifest
        )


def create_expiring_row_store(
    streams: Streams, query_name: str, store_name: str, schema: StructType
) -> ExpiringRowStore:
    """Create a store inside the query's checkpoint directory, so that state and checkpoint are reset together."""
    return ExpiringRowStore(
        streams.spark, f"{streams.checkpoints}/{query_name}/{store_name}", schema
    )


def foreach_batch_in_order(
    streams: Streams,
    name: str,
    stream: DataFrame,
    handler: Callable[[Batch, dt.datetime], None],
    delay_seconds: float,
) -> None:
    """Call ``handler(batch, watermark)`` with rows up to ``watermark``, none older than those of an earlier call.

    A topic guarantees order only within a partition, so each row is buffered until a row ``delay_seconds`` newer
    arrives, which lets a partition lag by that much. A row that lags further raises :class:`LateMessageError`.
    """
    buffer = create_expiring_row_store(streams, name, "held", stream.schema)
    broker_time = F.col("broker_time")

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as incoming:
            min_time, max_time = incoming.agg(
                F.min(broker_time), F.max(broker_time)
            ).first()
            watermark = prev_watermark = buffer.horizon(batch)
            if min_time is not None:
                if min_time < prev_watermark:
                    raise LateMessageError(
                        f"A message of {min_time} came when {name} had acted on those up to {prev_watermark}. Start again "
                        f"from new checkpoints, with a delay of more than {delay_seconds} seconds."
                    )
                watermark = max(
                    prev_watermark, max_time - dt.timedelta(seconds=delay_seconds)
                )
            pending = incoming.unionByName(
                buffer.before(batch).filter(
                    broker_time > to_timestamp_ntz_literal(prev_watermark)
                )
            )
            handler(
                replace(
                    batch,
                    rows=pending.filter(
                        broker_time <= to_timestamp_ntz_literal(watermark)
                    ),
                ),
                watermark,
            )
            deferred = (
                incoming.filter(broker_time > to_timestamp_ntz_literal(watermark))
                if max_time and max_time > watermark
                else None
            )
            buffer.advance(batch, watermark, deferred, max_time)

    streams.each_batch(name, stream, process_batch)
