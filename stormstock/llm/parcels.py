"""Shuffle billions of small integer records in compressed batches instead of one row each.

Records are the columns of a 2D array. Spark groups the batches (parcels) by destination address.
Each sender's fan-out is capped so that batches stay large enough to compress well. If there are
more addresses than the fan-out allows, records are routed through a multi-stage shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from stormstock.session import IntSetting

PARCELS = "address long, payload binary"
# Maximum number of batches per sender.
FAN_OUT = IntSetting("spark.stormstock.parcelFanOut", 512)


def pack(*fields: np.ndarray) -> bytes:
    """Serialise equal-length integer arrays, compressing each byte plane as a separate block."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header, blocks = [len(fields), len(fields[0])], []
    for field in fields:
        min_value, max_value = (
            (int(field.min()), int(field.max())) if len(field) else (0, 0)
        )
        width = ((max_value - min_value).bit_length() + 7) // 8
        header += [min_value, width]
        if width:
            field_bytes = (
                (field - np.int64(min_value)).astype("<i8", copy=False).view(np.uint8)
            )
        for byte_index in range(width):
            blocks.append(compressor.compress(field_bytes[byte_index::8].copy()))
            blocks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([np.array(header, "<i8").tobytes(), *blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Deserialise the output of ``pack`` into a 2D array with one row per field."""
    field_count, record_count = np.frombuffer(packed, "<i8", 2).tolist()
    field_headers = np.frombuffer(packed, "<i8", 2 * field_count, 16).reshape(
        field_count, 2
    )
    plane_count = int(field_headers[:, 1].sum())
    decompressed = zstandard.decompress(
        packed[16 + field_headers.nbytes :], plane_count * record_count + 1
    )
    planes = iter(
        np.frombuffer(decompressed, np.uint8).reshape(plane_count, record_count)
    )
    fields = np.zeros((field_count, record_count), "<i8")
    for field, (min_value, width) in zip(fields, field_headers):
        for byte_index in range(width):
            field.view(np.uint8)[byte_index::8] = next(planes)
        field += min_value
    return fields


def opened(batches: pa.Table, field_count: int) -> np.ndarray:
    """Decode the batches for one address. Each sender's records stay contiguous and in order."""
    return _decode_records(batches, field_count + 1)[1:]


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan that routes records to addresses 0 through ``addresses`` - 1."""

    addresses: int
    fan_out: int

    def send(self, addresses: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Pack records and their destination addresses into rows with the ``PARCELS`` schema."""
        return _pack_by_address([addresses, *fields], self._spans()[0])

    def delivered(self, batches: DataFrame) -> GroupedData:
        """Apply any intermediate shuffle stages and group the batches by destination address."""
        for span, next_span in pairwise(self._spans()):
            batches = _reshuffle(batches, span, next_span)
        return batches.groupBy("address")

    def _spans(self) -> list[int]:
        """Return the number of consecutive addresses that share a batch at each stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.addresses:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def plan_route(spark: SparkSession, address_count: int) -> ShuffleRoute:
    """Plan a shuffle to ``address_count`` addresses using the session's fan-out limit."""
    return ShuffleRoute(address_count, max(2, FAN_OUT.of(spark)))


def _reshuffle(batches: DataFrame, span: int, next_span: int) -> DataFrame:
    """Repack batches covering ``span`` addresses into batches covering ``next_span``.

    Each address range is salted into ``span`` groups, so a group holds about one address's worth
    of data. Batches are sorted first so that task retries produce identical output.
    """
    salt = pmod(xxhash64("payload"), lit(span)).alias("share")
    return batches.groupBy("address", salt).applyInArrow(
        lambda group: _pack_by_address(
            list(_decode_records(group.sort_by("payload"))), next_span
        ),
        PARCELS,
    )


def _decode_records(batches: pa.Table, field_count: int = 0) -> np.ndarray:
    decoded = [unpack(payload.as_py()) for payload in batches["payload"]]
    return (
        np.concatenate(decoded, axis=1)
        if decoded
        else np.zeros((field_count, 0), np.int64)
    )


def _pack_by_address(fields: list[np.ndarray], span: int) -> pa.Table:
    buckets = fields[0] // span
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    payloads = [
        pack(*[field[order[start:stop]] for field in fields])
        for start, stop in pairwise([*starts, len(order)])
    ]
    return pa.table(
        {"address": buckets[order[starts]], "payload": pa.array(payloads, pa.binary())}
    )
