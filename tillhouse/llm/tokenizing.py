"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    factorize,
    hash_spans,
    sizes_to_offsets,
    positions_within_groups,
    concat_ranges,
)
from tillhouse.llm.frames import select_texts
from tillhouse.llm.words import text_bytes, text_chunks

MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 200
# Token ids take more memory than the words they encode, and the vocabulary is held in memory as well.
_CHUNK_BYTES = 1 << 20


def _is_printable_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


class CachingEncoder:
    """Produces the same ids as a ``tokenizers`` definition without special tokens, caching the ids of each word.

    A byte-level BPE never merges across the start of a space adjacent to a printable character, so texts can be
    split there and cached ids reused. Any other tokenizer type falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark runs one worker per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = self._splits_at_spaces(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    @staticmethod
    def _splits_at_spaces(definition: dict) -> bool:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model["type"] == "BPE"
            and not definition["normalizer"]
            and not any(model.get(name) for name in unsupported_options)
            and all(
                token["content"].isascii()
                and " " not in token["content"]
                and not (token["lstrip"] or token["rstrip"])
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        data, offsets = text_bytes(texts)
        is_printable = np.pad(_is_printable_ascii(data), 1)
        is_boundary = np.append(
            (data == 0x20) & (is_printable[:-2] | is_printable[2:]), True
        )
        # A trailing space must not count as adjacent to the first character of the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        hashes = hash_spans(data, boundaries[:-1], boundaries[1:])
        unique_idx, codes = factorize(hashes)
        id_offsets, sizes = self._entries(
            hashes[unique_idx], data, boundaries[unique_idx], boundaries[unique_idx + 1]
        )
        ids = self._ids[concat_ranges(id_offsets[codes], sizes[codes])]
        return ids, np.diff(
            sizes_to_offsets(sizes[codes])[np.searchsorted(boundaries, offsets)]
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # An encoding is many times the size of its ids, so keep only one in memory at a time.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.fromiter(
            map(len, ids), np.int64
        )

    def _forget(self) -> None:
        self._known, self._ids = np.empty((3, 0), np.int64), np.empty(0, np.uint32)

    def _entries(
        self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cache offset and token count of each of the given distinct words, encoding cache misses."""
        if self._known.shape[1] > MAX_CACHED_WORDS:
            self._forget()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._known[0], hashes[order])
        is_miss = positions == np.searchsorted(self._known[0], hashes[order], "right")
        miss_idx = order[is_miss]
        ids, sizes = self._encode_words(data, starts[miss_idx], ends[miss_idx])
        new_entries = [
            hashes[miss_idx],
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
            sizes,
        ]
        self._known, self._ids = np.insert(
            self._known, positions[is_miss], new_entries, axis=1
        ), np.append(self._ids, ids)
        entries = np.empty((2, len(hashes)), np.int64)
        entries[:, order] = self._known[1:, positions + np.cumsum(is_miss) - is_miss]
        return entries

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, concatenated where that cannot change their ids, then split the ids by byte offset."""
        joined = data[concat_ranges(starts, ends - starts)].tobytes()
        offsets = sizes_to_offsets(ends - starts)
        is_batch_start = np.arange(len(starts)) % _WORDS_PER_CALL == 0
        is_batch_start[1:] |= (data[starts[1:]] != 0x20) | ~_is_printable_ascii(
            data[ends[:-1] - 1]
        )
        bounds = offsets[np.append(is_batch_start, True)].tolist()
        ids, _ = self._encode_each(
            [joined[start:end].decode() for start, end in zip(bounds, bounds[1:])]
        )
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (counts - 1) // capacity + 1
    doc_idx = np.repeat(np.arange(len(counts)), piece_counts)
    piece_idx = positions_within_groups(piece_counts)
    ends = counts[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(ends - starts)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    serialized_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_idx), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        ends - starts,
        serialized_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _release_memory() -> None:
    """Release unused memory to the OS. Spark reuses the worker, which would otherwise retain it across later jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` and append ``eos_id``, returning rows of doc_id, piece, start, length and ids.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than that. ``ids``
    holds little-endian unsigned 32-bit integers. The tokenizer's JSON file is read once and shipped with the job.

    A null text is treated as empty and yields just ``eos_id``. Rows with a null or duplicate id are tokenized too,
    so intentional repeats are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    definition = Path(tokenizer_file).read_text("utf-8")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or CachingEncoder(definition)
            ids, counts = encoder.encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                capacity,
            )
        del encoder
        _release_memory()

    return select_texts(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
