"""Shuffle short text segments to buckets in compressed blocks (parcels) whose size does not shrink as the corpus grows.

Short texts only compress well in batches, so each task packs its segments for one address (the shuffle key) into one
parcel. With millions of buckets, that would leave one segment per parcel. Each task therefore writes to at most
``fan_out`` addresses: an address covers a range of buckets, and the next shuffle stage subdivides that range. Two
stages support 67 million buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from halfstar.llm import arrays

PARCEL_SCHEMA = "address INT, n_pieces INT, n_bytes INT, labels BINARY, contents BINARY"
BUFFER_BYTES = 24 << 20

# Segment header: source location, an anchor for matching, and the destination bucket. The payload is optional.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i4"),
        ("bucket", "<i4"),
    ]
)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes segments to ``n_buckets`` buckets in as few shuffle stages as ``fan_out`` allows."""

    n_buckets: int
    fan_out: int = 8192

    @property
    def strides(self) -> list[int]:
        """The number of buckets per address at each shuffle stage. All stages have roughly the same fan-out."""
        n_stages = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        width = next(width for width in count(1) if width**n_stages >= self.n_buckets)
        return [width**stages_left for stages_left in reversed(range(n_stages))]

    def post(self, segments: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Assign segments to buckets by key hash and pack them into parcels.

        ``segments`` has the columns ``(doc_id, start, size)`` and optionally ``anchor`` and ``bytes``.
        """
        buckets = arrays.mix64(keys.view(np.uint64)) % np.uint64(self.n_buckets)
        return _pack(
            segments.append_column("bucket", pa.array(buckets.astype(np.int32))),
            self.strides[0],
        )

    def deliver(self, parcels: DataFrame, n_partitions: int) -> GroupedData:
        """Shuffle the parcels produced by ``post`` and group them by bucket.

        A segment goes to the same downstream partition however a retried task packs it, so retries cannot lose or
        duplicate data.
        """
        for stride, next_stride in pairwise(self.strides):
            n_salts = math.ceil(n_partitions / math.ceil(self.n_buckets / stride))
            salted = parcels.withColumn(
                "address", col("address") * n_salts + spark_partition_id() % n_salts
            )
            parcels = _forward_parcels(
                salted.repartitionById(n_partitions, "address").groupBy("address"),
                next_stride,
            )
        return parcels.repartitionById(n_partitions, "address").groupBy("address")


def unpack(parcels: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Decompress parcels into segment tables of about ``BUFFER_BYTES``.

    Segments without a payload are yielded in separate tables that have no ``bytes`` column.
    """
    codec = pa.Codec("zstd")
    buffers = {False: [], True: []}
    buffered_bytes = 0
    for batch in parcels:
        for _, n_segments, n_bytes, compressed_headers, compressed_payload in zip(
            *batch.to_pydict().values(), strict=True
        ):
            byte_planes = np.frombuffer(
                codec.decompress(
                    compressed_headers, n_segments * _HEADER_DTYPE.itemsize
                ),
                np.uint8,
            )
            payload = (
                codec.decompress(compressed_payload, n_bytes, asbytes=True)
                if n_bytes
                else b""
            )
            buffers[n_bytes > 0].append(
                (byte_planes.reshape(-1, n_segments).T.tobytes(), payload)
            )
            buffered_bytes += len(byte_planes) + n_bytes
            if buffered_bytes > BUFFER_BYTES:
                yield from map(_joined, filter(None, buffers.values()))
                buffers, buffered_bytes = {False: [], True: []}, 0
    yield from map(_joined, filter(None, buffers.values()))


def repack(parcels: Iterable[pa.RecordBatch], stride: int) -> Iterator[pa.RecordBatch]:
    """Repack the segments of one address into new parcels that each cover ``stride`` buckets."""
    for segments in unpack(parcels):
        yield from _pack(segments, stride)


def _forward_parcels(by_address: GroupedData, stride: int) -> DataFrame:
    def repack_group(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return repack(parcels, stride)

    return by_address.applyInArrow(repack_group, PARCEL_SCHEMA)


def _joined(parts: list[tuple[bytes, bytes]]) -> pa.Table:
    header_bytes, payload = (b"".join(column) for column in zip(*parts, strict=True))
    headers = np.frombuffer(header_bytes, _HEADER_DTYPE)
    columns = {name: headers[name] for name in _HEADER_DTYPE.names}
    if payload:
        columns["bytes"] = arrays.to_binary_array(
            np.frombuffer(payload, np.uint8), arrays.lengths_to_offsets(headers["size"])
        )
    return pa.table(columns)


def _pack(segments: pa.Table, stride: int) -> Iterator[pa.RecordBatch]:
    """Build one parcel per address. Headers are byte-transposed so that their many zeros form compressible runs."""
    if not segments.num_rows:
        return
    addresses = segments["bucket"].to_numpy() // stride
    segments = segments.take(np.argsort(addresses, kind="stable"))
    addresses, counts = arrays.unique_counts(addresses)
    headers = np.zeros(segments.num_rows, _HEADER_DTYPE)
    for name in set(_HEADER_DTYPE.names) & set(segments.column_names):
        headers[name] = segments[name].to_numpy()
    codec = pa.Codec("zstd")
    byte_planes = headers.view(np.uint8).reshape(len(headers), -1).T
    bounds = arrays.lengths_to_offsets(counts)
    compressed_headers = [
        codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(bounds)
    ]
    payload_sizes = np.zeros(len(counts))
    compressed_payloads = [b""] * len(counts)
    if "bytes" in segments.column_names:
        data, offsets = arrays.to_byte_buffer(segments["bytes"])
        payload_sizes = np.diff(offsets[bounds])
        compressed_payloads = [
            codec.compress(data[start:end], asbytes=True)
            for start, end in pairwise(offsets[bounds])
        ]
    metadata = {"address": addresses, "n_pieces": counts, "n_bytes": payload_sizes}
    columns = {name: values.astype(np.int32) for name, values in metadata.items()}
    yield pa.record_batch(
        {**columns, "labels": compressed_headers, "contents": compressed_payloads}
    )
