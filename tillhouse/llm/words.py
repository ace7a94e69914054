"""Vectorized word tokenization and n-gram hashing that operate directly on Arrow byte buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import combine, hash_spans, slice_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
CHUNK_BYTES = 4 << 20


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes of ``text`` to bound per-task memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, chunk_bytes):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """A batch of tokenized texts: each word's byte range in ``data`` and the word count per text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, *, lower: bool = False) -> Words:
    """Tokenize texts into matches of ``WORD_PATTERN``. ``lower`` lowercases ASCII letters only."""
    data, offsets = text_bytes(pc.ascii_lower(texts) if lower else texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return Words(data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` items starting at each position.

    Windows are built by repeated doubling. Those that extend past the end of the array wrap around.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes, np.roll(hashes, -step))
        current_size += step
    return hashes
