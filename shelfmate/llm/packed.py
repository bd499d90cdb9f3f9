"""Shuffle fixed-width records in packed batches.

Shuffling one row per word would move several times the size of the corpus. Instead, each row holds
all ``records`` of one ``kind`` going from one sender to one ``bucket``. Records are transposed into
byte planes and compressed, so ids and positions only take space for the bits that vary.

With millions of buckets, a sender would have just one record per bucket. To keep batches large,
records are then routed over multiple hops, each resolving one digit of the target bucket id.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmate.llm import arrays
from shelfmate.sources.scratch import MAX_TASKS

PACKED_SCHEMA = "bucket int, kind string, size int, records binary"

# Maximum number of buckets that a single sender writes to.
MAX_FAN_OUT = 4096


class RecordType(NamedTuple):
    """A named record schema, listing the name and NumPy dtype of each field."""

    name: str
    fields: list[tuple[str, str]]

    @property
    def dtype(self) -> np.dtype:
        """The structured dtype, including a ``target`` field for the destination bucket."""
        return np.dtype([*self.fields, ("target", "<u4")])

    def pack(
        self, buckets: np.ndarray, columns: dict[str, np.ndarray] | np.ndarray
    ) -> pa.Table:
        """Pack records into one row per non-empty bucket. Scalar columns apply to every record."""
        buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        sort_idx = np.argsort(buckets, kind="stable")
        offsets = arrays.run_offsets(arrays.changes(buckets[sort_idx]))
        records = np.empty(len(sort_idx), self.dtype)
        for name in records.dtype.names:
            records[name] = (
                columns[name][sort_idx] if np.ndim(columns[name]) else columns[name]
            )
        record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
        codec = pa.Codec("zstd", 1)
        blobs = [
            codec.compress(record_bytes[start:end].T.tobytes(), asbytes=True)
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        return pa.table(
            {
                "bucket": buckets[sort_idx[offsets[:-1]]].astype(np.int32),
                "kind": pa.repeat(self.name, len(blobs)),
                "size": np.diff(offsets).astype(np.int32),
                "records": pa.array(blobs, pa.binary()),
            }
        )

    def unpack(self, rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
        """Return this type's records as a structured array, along with the rows of other types."""
        type_mask = rows["kind"].to_numpy() == self.name
        matching_rows = rows.filter(type_mask)
        dtype = self.dtype
        offsets = arrays.lengths_to_offsets(matching_rows["size"].to_numpy()).tolist()
        record_bytes = np.empty((offsets[-1], dtype.itemsize), np.uint8)
        for blob, start, end in zip(matching_rows["records"], offsets, offsets[1:]):
            planes = pa.decompress(
                blob.as_buffer(), (end - start) * dtype.itemsize, "zstd"
            )
            record_bytes[start:end] = (
                np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T
            )
        return record_bytes.reshape(-1).view(dtype), rows.filter(~type_mask)


class Shuffle(NamedTuple):
    """A multi-hop shuffle whose bucket ids have ``hops`` digits in base ``fan_out``."""

    kinds: tuple[RecordType, ...]
    fan_out: int
    hops: int

    @classmethod
    def of(cls, kinds: tuple[RecordType, ...], min_buckets: int) -> "Shuffle":
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_buckets)
        return cls(kinds, math.ceil(min_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def send(
        self, kind: RecordType, sender: int, hashes: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Hash-partition records and pack them for the first hop. ``sender`` is also a hash."""
        return self._forward(
            kind, 0, sender, columns | {"target": hashes % self.buckets}
        )

    def deliver(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str = PACKED_SCHEMA,
    ) -> DataFrame:
        """Shuffle the rows from ``send`` to their target buckets and apply ``func`` per bucket."""
        for hop in range(1, self.hops):
            rows = self._per_bucket(rows, self._relay(hop), PACKED_SCHEMA)
        return self._per_bucket(rows, func, schema)

    def _per_bucket(
        self, rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        partitioned = rows.repartitionById(min(self.buckets, MAX_TASKS), "bucket")
        return partitioned.groupBy("bucket").applyInArrow(func, schema)

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def relay(rows: pa.Table) -> pa.Table:
            bucket = rows["bucket"][0].as_py()
            forwarded = (
                self._forward(kind, hop, bucket, kind.unpack(rows)[0])
                for kind in self.kinds
            )
            return pa.concat_tables(forwarded)

        return relay

    def _forward(
        self,
        kind: RecordType,
        hop: int,
        sender: int,
        columns: dict[str, np.ndarray] | np.ndarray,
    ) -> pa.Table:
        """Pack for the next bucket id: the target's digits through this hop, then the sender's."""
        stride = self.fan_out ** (self.hops - hop - 1)
        return kind.pack(
            columns["target"] // stride * stride + int(sender) % stride, columns
        )
