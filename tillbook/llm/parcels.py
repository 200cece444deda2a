"""Shuffle large numbers of small fixed-width records as a few compressed Spark rows.

One Spark row per n-gram costs several times the n-gram's own size, and about a microsecond per shuffle. Records
sent from one logical partition to another are therefore batched into one *message*: a row with the destination
partition id in ``part`` and the packed ``records``. Records are numpy structured arrays, and must include
``ADDRESS_FIELDS`` to be routed.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillbook.llm.arrays import run_starts

ADDRESS_FIELDS = [("to", "<u4"), ("sender", "<u4")]
MESSAGE_SCHEMA = "part int, records binary"


def records(kind: np.dtype, size: int, **fields) -> np.ndarray:
    """Create a structured array with the given field values, zero-filling the other fields."""
    result = np.zeros(size, kind)
    for name, values in fields.items():
        result[name] = values
    return result


def pack_records(rows: np.ndarray) -> bytes:
    """Compress records one byte plane at a time, since bytes at the same offset tend to be similar.

    All-zero planes, such as the high bytes of small integers, are stored as just a flag.
    """
    set_bits = np.zeros(1, rows.dtype)
    for name in rows.dtype.names:
        uint_dtype = f"<u{rows.dtype[name].itemsize}"
        set_bits[name].view(uint_dtype)[0] = np.bitwise_or.reduce(
            rows[name].view(uint_dtype)
        )
    plane_mask = set_bits.view(np.uint8) > 0
    planes = rows.view(np.uint8).reshape(-1, rows.itemsize).T
    # Always store one plane so that the record count can be recovered.
    plane_mask[0] = True
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        int(plane_mask.sum()) * len(rows)
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(planes[i].copy()) + compressor.flush(flush_mode)
        for i in np.flatnonzero(plane_mask)
    ]
    return b"".join([plane_mask.tobytes(), *blocks, compressor.flush()])


def unpack_records(payloads: Iterable[pa.BinaryScalar], kind: np.dtype) -> np.ndarray:
    """Decompress any number of packed payloads and concatenate their records in order."""
    chunks = [np.zeros((0, kind.itemsize), np.uint8)]
    for payload in payloads:
        packed = memoryview(payload.as_buffer())
        positions = np.flatnonzero(packed[: kind.itemsize])
        planes = np.frombuffer(
            zstandard.decompress(packed[kind.itemsize :]), np.uint8
        ).reshape(len(positions), -1)
        chunks.append(np.zeros((planes.shape[1], kind.itemsize), np.uint8))
        for position, plane in zip(positions, planes):
            chunks[-1][:, position] = plane
    return np.concatenate(chunks).reshape(-1).view(kind)


class ShuffleRouter:
    """Routes records to ``n_partitions`` destination partitions.

    With more destinations than ``fan_out``, messages would shrink to single records. They are then routed through
    relay partitions, each of which merges records from many senders for a narrower range of destinations. Each
    relay level costs one extra shuffle.
    """

    def __init__(self, kind: np.dtype, n_partitions: int, fan_out: int):
        self._kind = kind
        self._strides = [1]
        while self._strides[0] * fan_out < n_partitions:
            self._strides.insert(0, self._strides[0] * fan_out)

    @staticmethod
    def _parcels(rows: np.ndarray, stride: int) -> pa.Table:
        partition_ids = (
            rows["to"]
            if stride == 1
            else rows["to"] // stride * stride + rows["sender"] % stride
        )
        if np.any(partition_ids[1:] < partition_ids[:-1]):
            order = np.argsort(partition_ids, kind="stable")
            rows, partition_ids = rows.take(order), partition_ids[order]
        starts = run_starts(partition_ids)
        payloads = [
            pack_records(partition_rows)
            for partition_rows in np.split(rows, starts)[1:]
        ]
        return pa.table(
            {
                "part": partition_ids[starts].astype(np.int32),
                "records": pa.array(payloads, pa.binary()),
            }
        )

    def post(self, rows: np.ndarray) -> pa.Table:
        """Pack records into messages for the first hop. Runs inside a task."""
        return self._parcels(rows, self._strides[0])

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Route messages through all relay levels, preserving record order for each sender and destination pair."""

        def make_relay(stride: int):
            return lambda group: self._parcels(self.receive(group), stride)

        for stride in self._strides[1:]:
            messages = messages.groupBy("part").applyInArrow(
                make_relay(stride), MESSAGE_SCHEMA
            )
        return messages

    def receive(self, messages: pa.Table) -> np.ndarray:
        """Unpack the records from the messages. Runs inside a task."""
        return unpack_records(messages["records"], self._kind)
