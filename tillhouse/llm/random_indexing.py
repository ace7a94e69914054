"""Word vectors by random indexing (Kanerva et al., 2000), mean-pooled per document.

Every word has a fixed sparse random *index vector*. Its *context vector* is the sum of the index vectors of
all its neighbours in the corpus, so words with similar contexts get similar vectors. Training is a single pass
of sums. Words are hashed into a fixed number of slots, which bounds the table size for any corpus.

Most low-quality signals, such as all caps or repeated words, occur on words too rare to learn. Each word is
therefore also represented by its *form*: the classes of its first and last characters, its length, and whether
it repeats the previous word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import hash_to_bucket, to_list_array, mix64, sizes_to_offsets
from tillhouse.llm.parcels import PARCELS_SCHEMA, Buckets, Records
from tillhouse.llm.words import Words, split_words, text_chunks

MAX_CELLS = 1 << 24

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
_LENGTH_BIN_EDGES = (4, 8, 16)
_FORM_SHAPE = (
    len(_CHARACTER_CLASSES) + 2,
    len(_CHARACTER_CLASSES) + 2,
    len(_LENGTH_BIN_EDGES) + 1,
    2,
)
_WORDS_PER_BATCH = 1 << 14


def _encode_word_forms(
    words: Words, hashes: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    # Two extra classes cover all other ASCII symbols and the bytes of non-ASCII characters.
    byte_classes = len(_CHARACTER_CLASSES) + (np.arange(256) >= 128)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_classes[list(characters.encode())] = class_id
    length_bins = sum(words.ends - words.starts >= edge for edge in _LENGTH_BIN_EDGES)
    repeats_previous = has_previous & (hashes == np.roll(hashes, 1))
    features = (
        byte_classes[words.data[words.starts]],
        byte_classes[words.data[words.ends - 1]],
        length_bins,
        repeats_previous,
    )
    return np.ravel_multi_index(features, _FORM_SHAPE)


@dataclass(frozen=True)
class RandomIndexing:
    """Configuration of the vector table. An index vector has ``nonzeros`` entries of 1 or -1."""

    word_slots: int = 1 << 15
    dimensions: int = 64
    nonzeros: int = 2
    seed: int = 0

    @property
    def shape(self) -> tuple[int, int]:
        """The table shape: one row per word slot, followed by one row per form."""
        return self.word_slots + math.prod(_FORM_SHAPE), self.dimensions

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimension indices and signs of the nonzero entries, with one column per table row."""
        rng = np.random.default_rng(self.seed)
        size = (self.nonzeros, self.shape[0])
        return rng.integers(self.dimensions, size=size), rng.choice(
            np.array([-1, 1]), size=size
        )

    def table_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's slot and form rows, the indices of words with a predecessor, and per-text word counts."""
        words = split_words(texts)
        hashes = words.hashes()
        has_previous = np.ones(len(hashes) + 1, bool)
        has_previous[sizes_to_offsets(words.counts)] = False
        rows = [
            hash_to_bucket(hashes, self.word_slots),
            self.word_slots + _encode_word_forms(words, hashes, has_previous[:-1]),
        ]
        return np.stack(rows), np.flatnonzero(has_previous), words.counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class WordVectors:
    """A learned table of unit vectors."""

    indexing: RandomIndexing
    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Concatenate each text's mean word vector and mean form vector. Texts without words get zeros."""
        rows, _, counts = self.indexing.table_rows(texts)
        sums = np.zeros((len(texts), len(rows), self.indexing.dimensions))
        for total, (first, end) in zip(
            sums, pairwise(sizes_to_offsets(counts).tolist())
        ):
            for start in range(first, end, _WORDS_PER_BATCH):
                total += self.table.take(
                    rows[:, start : min(start + _WORDS_PER_BATCH, end)].T, axis=0
                ).sum(axis=0)
        return (sums.reshape(len(texts), -1) / np.maximum(counts, 1)[:, None]).astype(
            np.float32
        )


def learn_word_vectors(
    docs: DataFrame, indexing: RandomIndexing = RandomIndexing()
) -> WordVectors:
    """Sum the context vectors over the full ``text`` of every row. Only the final table is collected to the driver."""
    num_rows, dimensions = indexing.shape
    if num_rows * dimensions > MAX_CELLS:
        raise ValueError(
            f"A table of more than {MAX_CELLS} numbers is too large to send to every task"
        )
    texts = docs.select(col("text").cast("string").alias("text"))

    def route_by_row(records: Records) -> np.ndarray:
        return mix64(records[0] // dimensions)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells, (positions, signs) = (
            np.zeros(num_rows * dimensions, np.int64),
            indexing.index_vectors(),
        )
        for chunk in text_chunks(batches):
            table_rows, right_idx, _ = indexing.table_rows(chunk["text"])
            for feature_rows in table_rows:
                left = feature_rows[right_idx - 1]
                right = feature_rows[right_idx]
                for word, neighbour in ((left, right), (right, left)):
                    for position, sign in zip(positions, signs):
                        np.add.at(
                            cells,
                            word * dimensions + position[neighbour],
                            sign[neighbour],
                        )
        yield buckets.deal([nonzero_idx := np.flatnonzero(cells), cells[nonzero_idx]])

    def merge_partial_sums(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        row_ids, inverse = np.unique(records[0] // dimensions, return_inverse=True)
        sums = np.bincount(
            inverse * dimensions + records[0] % dimensions,
            records[1],
            len(row_ids) * dimensions,
        )
        yield pa.record_batch(
            [row_ids, to_list_array(sums, np.full(len(row_ids), dimensions))],
            ["row", "context"],
        )

    buckets = Buckets.holding(
        docs.sparkSession,
        num_rows * dimensions * texts.rdd.getNumPartitions(),
        route_by_row,
    )
    summed = buckets.apply(
        texts.mapInArrow(compute_partial_sums, PARCELS_SCHEMA),
        merge_partial_sums,
        "row long, context array<double>",
    ).toArrow()
    contexts, index_vectors = np.zeros((2, num_rows, dimensions), np.float32)
    contexts[summed["row"].to_numpy()] = (
        summed["context"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    for position, sign in zip(*indexing.index_vectors()):
        index_vectors[np.arange(num_rows), position] += sign
    # Adding a word's own index vector separates words with identical contexts and is a fallback for unseen words.
    return WordVectors(
        indexing,
        _normalize_rows(_normalize_rows(contexts) + _normalize_rows(index_vectors) / 2),
    )
