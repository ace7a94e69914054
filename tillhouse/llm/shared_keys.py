"""Find keys shared by multiple owners, such as shingles that occur in more than one document.

A *posting* records that an owner contains a key. Each task emits postings for one *block* of owners at a time.
Within a block, only one representative posting per key goes to the key's bucket, carrying the block's count;
the others are salted across all buckets. This limits skew: even a key shared by every owner adds only one record
per block to its bucket. The results are shuffled back by block, which co-locates each owner's postings again.

Block boundaries must be deterministic across task retries, so callers emit postings from sorted partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.arrays import combine, factorize, mix64, find_runs
from tillhouse.llm.frames import Save
from tillhouse.llm.parcels import PARCELS_SCHEMA, Buckets, Records
from tillhouse.llm.words import text_chunks


class Postings(NamedTuple):
    """Parallel arrays of postings. ``note`` is a caller-defined number, such as a position, returned unchanged."""

    key: np.ndarray
    owner: np.ndarray
    note: np.ndarray


class SharedPostings(NamedTuple):
    """Postings of shared keys, with each key's total posting count and minimum owner."""

    key: np.ndarray
    owner: np.ndarray
    note: np.ndarray
    block: np.ndarray
    frequency: np.ndarray
    first_owner: np.ndarray


def _route_by_key(records: Records) -> np.ndarray:
    key, owner, note, _, count, _ = records
    shuffle_key = key.copy()
    salted_idx = np.flatnonzero(count == 0)
    shuffle_key[salted_idx] = combine(
        combine(key[salted_idx], owner[salted_idx]), note[salted_idx]
    )
    return shuffle_key


def _route_by_block(records: Records) -> np.ndarray:
    return SharedPostings(*records).block


@dataclass(frozen=True)
class SharedKeyCounter:
    """Counts shared keys in two shuffles: ``post`` emits postings, ``tally`` aggregates and ``read`` consumes them."""

    outward: Buckets
    homeward: Buckets

    @classmethod
    def sized_for(
        cls, spark: SparkSession, num_postings: float, passes: int = 1
    ) -> SharedKeyCounter:
        """Create a counter for roughly ``num_postings`` postings, aggregated in ``passes`` equal parts."""
        return cls(
            Buckets.holding(spark, num_postings / passes, _route_by_key),
            Buckets.holding(spark, num_postings, _route_by_block),
        )

    def post(self, postings: Postings, block: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate whole blocks in a task and pack them for the shuffle. ``block`` is each posting's block hash."""
        local_key = postings.key ^ block
        order = np.argsort(local_key)
        starts, sizes = find_runs(local_key[order])
        owners = postings.owner[order]
        min_owners = np.minimum.reduceat(owners, starts)
        min_owner_idx = np.flatnonzero(owners == np.repeat(min_owners, sizes))
        representatives = order[
            min_owner_idx[find_runs(local_key[order[min_owner_idx]])[0]]
        ]

        count, has_other_owner = np.zeros((2, len(order)), np.int64)
        count[representatives], has_other_owner[representatives] = (
            sizes,
            np.maximum.reduceat(owners, starts) > min_owners,
        )
        return self.outward.deal([*postings, block, count, has_other_owner])

    def tally(self, postings_df: DataFrame) -> DataFrame:
        """Aggregate postings by key and route the results back by block. Keys with one owner get no frequency."""

        def count_keys(_: int, records: np.ndarray) -> Iterable[pa.RecordBatch]:
            key, owner, _, _, count, has_other_owner = records
            order = np.flatnonzero(count)
            order = order[np.argsort(key[order])]
            starts, sizes = find_runs(key[order])
            repeated = order[np.repeat(sizes > 1, sizes) | (has_other_owner[order] > 0)]

            starts, sizes = find_runs(key[repeated])
            min_owners = np.minimum.reduceat(owner[repeated], starts)
            is_shared = (owner[repeated] > np.repeat(min_owners, sizes)) | (
                has_other_owner[repeated] > 0
            )
            totals = np.add.reduceat(count[repeated], starts) * np.logical_or.reduceat(
                is_shared, starts
            )

            frequency = np.zeros_like(count)
            first_owner = owner.copy()
            frequency[repeated], first_owner[repeated] = np.repeat(
                totals, sizes
            ), np.repeat(min_owners, sizes)
            output_idx = np.flatnonzero((frequency > 0) | (count == 0))
            yield self.homeward.deal(
                [field[output_idx] for field in (*records[:4], frequency, first_owner)]
            )

        return self.outward.apply(postings_df, count_keys, PARCELS_SCHEMA)

    def read(
        self,
        key_counts: DataFrame,
        func: Callable[[SharedPostings], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the shared postings, a few whole blocks at a time. Order is not guaranteed."""

        def process_bucket(_: int, records: np.ndarray) -> Iterable[pa.RecordBatch]:
            postings = SharedPostings(*records)
            distinct, codes = factorize(postings.key)
            count_row_by_key = np.full(len(distinct), -1)
            count_rows = np.flatnonzero(postings.frequency)
            count_row_by_key[codes[count_rows]] = count_rows
            shared_idx = np.flatnonzero(count_row_by_key[codes] >= 0)
            if len(shared_idx):
                yield from func(
                    SharedPostings(
                        *records[:4].take(shared_idx, 1),
                        *records[4:].take(count_row_by_key[codes[shared_idx]], 1),
                    )
                )

        return self.homeward.apply(key_counts, process_bucket, schema)


def find_shared_keys(
    df: DataFrame,
    owner_col: str,
    build_postings: Callable[[pa.RecordBatch], Postings],
    estimated_postings: float,
    save: Save,
    passes: int = 1,
) -> tuple[SharedKeyCounter, DataFrame]:
    """Count the keys that ``build_postings`` extracts from each chunk of (``owner_col``, text) rows.

    Returns the counter and its results. Each of the ``passes`` scans all texts and handles an equal share of
    the keys, which reduces peak shuffle space. ``estimated_postings`` is the approximate total across passes.
    """
    counter = SharedKeyCounter.sized_for(df.sparkSession, estimated_postings, passes)

    def run_pass(pass_index: int) -> DataFrame:
        def emit_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                postings = build_postings(chunk)
                selected_idx = np.flatnonzero(
                    (postings.key & 0xFFFF).astype(np.uint16) % passes == pass_index
                )
                block = np.full(
                    len(selected_idx), mix64(chunk[owner_col].to_numpy()).sum()
                )
                yield counter.post(
                    Postings(*(field[selected_idx] for field in postings)), block
                )

        return save(
            counter.tally(
                df.sortWithinPartitions(owner_col).mapInArrow(
                    emit_postings, PARCELS_SCHEMA
                )
            )
        )

    return counter, reduce(
        DataFrame.union, [run_pass(pass_index) for pass_index in range(passes)]
    )
