"""Read-only lookup tables from a hash to a few integers, stored as sorted arrays that workers memory-map.

A table is sharded by hash range, with one Arrow file of sorted keys per shard. Most keys have the same small
counts, so values are dictionary-encoded: each key has a narrow code that indexes the shard's distinct value rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    factorize,
    hash_to_bucket,
    hash_tuples,
    to_list_array,
    find_runs,
)
from tillhouse.llm.files import publishing

# Linux limits a process to about 65,000 memory mappings in total.
MAX_MAPPED_SHARDS = 8192


def _shard_name(shard_id: int) -> str:
    return f"{shard_id:08d}.arrow"


def write_shard(
    table_dir: str, shard_id: int, keys: np.ndarray, values: Sequence[np.ndarray]
) -> int:
    """Write one shard's distinct keys and their values from within a task. Return the number of bytes written."""
    sort_order = np.argsort(keys.view(np.uint64))
    unique_indices, codes = factorize(hash_tuples(values))
    arrays = {
        "keys": keys.view(np.uint64)[sort_order],
        "codes": codes[sort_order].astype(np.min_scalar_type(len(unique_indices) - 1)),
        "values": np.concatenate([field[unique_indices] for field in values]),
    }
    batch = pa.record_batch(
        {
            name: to_list_array(array, np.array([len(array)]))
            for name, array in arrays.items()
        }
    )
    with publishing(f"{table_dir}/{_shard_name(shard_id)}") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return batch.nbytes


class HashArrays:
    """Task-side reader for one table. Only the pages that lookups touch are read, and workers share them.

    ``nonempty_shards`` flags the shards that have keys, so that a missing file is an error rather than a lookup miss.
    """

    def __init__(self, path: str, nonempty_shards: np.ndarray, fields: int):
        self._path = path
        self._filled = nonempty_shards
        self._fields = fields
        self._mapped: dict[int, list[np.ndarray]] = {}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for ``keys``, one row per field, with zeros for missing keys."""
        unique_keys, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
        result = np.zeros((self._fields, len(unique_keys)), np.int64)
        shard_ids = hash_to_bucket(unique_keys, len(self._filled))
        for start, size in zip(*find_runs(shard_ids)):
            if self._filled[shard_ids[start]]:
                shard_keys, codes, values = self._shard(int(shard_ids[start]))
                query_keys = unique_keys[start : start + size]
                positions = np.searchsorted(shard_keys, query_keys).clip(
                    max=len(shard_keys) - 1
                )
                hits = np.flatnonzero(shard_keys[positions] == query_keys)
                result[:, start + hits] = values.reshape(self._fields, -1)[
                    :, codes[positions[hits]]
                ]
        return result.take(inverse, axis=1)

    def _shard(self, shard_id: int) -> list[np.ndarray]:
        if shard_id not in self._mapped:
            if len(self._mapped) >= MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            with pa.memory_map(f"{self._path}/{_shard_name(shard_id)}") as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._mapped[shard_id] = [
                column.values.to_numpy() for column in batch.columns
            ]
        return self._mapped[shard_id]
