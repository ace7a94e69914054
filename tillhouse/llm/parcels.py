"""Group billions of small integer records, such as one per word, without creating a Spark row for each.

Shuffling a Spark row costs about 40 bytes and a microsecond, several times the cost of the text such a record
represents. Instead, each task packs all its records for one hash range into a single compressed row, a *parcel*,
and Spark groups the parcels. Records are stored as an int64 matrix with one row per field.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import hash_to_bucket, find_runs
from tillhouse.llm.frames import get_shuffle_partitions

PARCELS_SCHEMA = "bucket long, records long, layout binary, body binary"
RECORDS_PER_BUCKET = 750_000
FAN_OUT = 512

Records = np.ndarray | Sequence[np.ndarray]


def pack(records: Records, buckets: np.ndarray) -> pa.RecordBatch:
    """Encode one parcel per bucket, storing fields at minimal byte width and compressing each byte plane separately."""
    if not len(buckets):
        return _build_parcel_batch([], [], b"", [])
    relative_buckets = buckets - buckets.min()
    order = np.argsort(
        relative_buckets.astype(np.min_scalar_type(relative_buckets.max())),
        kind="stable",
    )
    layout, planes = [], []
    for field in records:
        min_value = int(field.min())
        width = math.ceil((int(field.max()) - min_value).bit_length() / 8)
        layout.append((min_value, width))
        if width:
            planes.extend(
                (field[order] - min_value)
                .view(np.uint8)
                .reshape(-1, 8)[:, :width]
                .T.copy()
            )

    compressor = zstandard.ZstdCompressor(level=1)
    bodies = []
    starts, sizes = find_runs(buckets[order])
    for start, size in zip(starts.tolist(), sizes.tolist()):
        stream = compressor.compressobj(size * len(planes))
        blocks = [
            stream.compress(plane[start : start + size])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        bodies.append(b"".join([*blocks, stream.flush()]))
    return _build_parcel_batch(
        buckets[order[starts]], sizes, np.array(layout, "<i8").tobytes(), bodies
    )


def _build_parcel_batch(
    buckets: Sequence[int], sizes: Sequence[int], layout: bytes, bodies: list[bytes]
) -> pa.RecordBatch:
    int_columns = [pa.array(column, pa.int64()) for column in (buckets, sizes)]
    binary_columns = [
        pa.array(column, pa.binary()) for column in ([layout] * len(bodies), bodies)
    ]
    return pa.record_batch(
        int_columns + binary_columns, ["bucket", "records", "layout", "body"]
    )


def unpack(parcels: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode one or more parcels into records, preserving parcel order."""
    sizes = parcels["records"].to_pylist()
    decompressor = zstandard.ZstdDecompressor()
    layouts = [
        np.frombuffer(layout, "<i8").reshape(-1, 2)
        for layout in parcels["layout"].to_pylist()
    ]
    records = np.zeros((len(layouts[0]), sum(sizes)), "<i8")
    record_bytes = records.view(np.uint8).reshape(len(records), -1, 8)
    start = 0
    for size, layout, body in zip(sizes, layouts, parcels["body"]):
        planes = iter(
            np.frombuffer(decompressor.decompress(body.as_buffer()), np.uint8).reshape(
                -1, size
            )
        )
        for field_idx, width in enumerate(layout[:, 1].tolist()):
            for byte_idx in range(width):
                record_bytes[field_idx, start : start + size, byte_idx] = next(planes)
        records[:, start : start + size] += layout[:, :1]
        start += size
    return records


def count_records(parcels: DataFrame) -> int:
    """Return the total number of records in a DataFrame of parcels."""
    return parcels.agg(F.sum("records")).first()[0] or 0


@dataclass(frozen=True)
class Buckets:
    """Partitions records into equal-width ranges of the hash returned by ``route``.

    Each task writes to at most ``fan_out`` destinations, so parcels stay large regardless of the bucket count.
    With more buckets than that, records are first shuffled to a range of adjacent buckets and then repartitioned.
    """

    count: int
    route: Callable[[Records], np.ndarray]
    fan_out: int = FAN_OUT

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        num_records: float,
        hash_fn: Callable[[Records], np.ndarray],
    ) -> Buckets:
        """Create enough buckets for each to fit in worker memory, with at least one per shuffle partition."""
        return cls(
            max(
                math.ceil(num_records / RECORDS_PER_BUCKET),
                get_shuffle_partitions(spark),
            ),
            hash_fn,
        )

    def deal(self, records: Records) -> pa.RecordBatch:
        """Partition records by bucket into ``PARCELS_SCHEMA`` rows. Call this from within a task."""
        return self._deal(records, self._run_lengths()[0])

    def apply(
        self,
        parcels: DataFrame,
        func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` once per bucket with the bucket id and all its records, in no guaranteed order."""
        run_lengths = self._run_lengths()
        for run_length, next_run_length in zip(run_lengths, run_lengths[1:]):
            # Each range holds the records of ``run_length`` buckets, so salt it into that many groups.
            salted = parcels.withColumn(
                "share", pmod(xxhash64("layout", "body"), lit(run_length))
            )
            parcels = _apply_per_group(
                salted,
                ["bucket", "share"],
                self._dealer(next_run_length),
                PARCELS_SCHEMA,
            )
        return _apply_per_group(parcels, ["bucket"], func, schema)

    def _run_lengths(self) -> list[int]:
        lengths = [1]
        while lengths[0] * self.fan_out < self.count:
            lengths.insert(0, lengths[0] * self.fan_out)
        return lengths

    def _deal(self, records: Records, run_length: int) -> pa.RecordBatch:
        return pack(
            records, hash_to_bucket(self.route(records), self.count) // run_length
        )

    def _dealer(
        self, run_length: int
    ) -> Callable[[int, np.ndarray], list[pa.RecordBatch]]:
        return lambda _, records: [self._deal(records, run_length)]


def _apply_per_group(
    parcels: DataFrame,
    keys: list[str],
    func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from func(key[0].as_py(), unpack(pa.Table.from_batches(list(batches))))

    return parcels.groupBy(*keys).applyInArrow(process_group, schema)
