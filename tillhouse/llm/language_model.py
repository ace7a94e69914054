"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Spark counts the highest-order n-grams over the full corpus and derives each lower order from the one above,
without pruning. Each order is pre-aggregated and then partitioned by the hash of the full n-gram, so frequent
words and phrases do not cause skew. Counts are stored as sorted hash arrays that scoring tasks memory-map, so
scoring needs no shuffle and no part of the model passes through the Spark driver.

Tokens are the words of a text with A-Z lowercased, followed by one end-of-text token.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.errors import TillhouseError
from tillhouse.llm.arrays import (
    combine,
    hash_tuples,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.files import mounted_path
from tillhouse.llm.frames import estimate_word_count, steps, select_texts
from tillhouse.llm.hash_arrays import HashArrays, write_shard
from tillhouse.llm.parcels import (
    PARCELS_SCHEMA,
    Buckets,
    Records,
    count_records,
    pack,
    unpack,
)
from tillhouse.llm.words import split_words, text_chunks
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.storage import Folder

MAX_DISTRIBUTED_BYTES = 16 << 30
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to give usable estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"
_END_HASH = 0
# Word id 0 is reserved: lookups return it for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Lower-order n-grams also store stats on their extensions: the total count, and how many have count 1, 2 and 3+.
_CONTEXT_FIELDS = 4
_SHARD_STATS_SCHEMA = "shard long, bytes long, entries long, total long, n1 long, n2 long, n3 long, n4 long"


@dataclass(frozen=True)
class CountTable:
    """Metadata for a stored count table.

    ``entries`` is the number of nonzero counts and ``total`` is their sum. ``rare`` holds the number of entries
    with a count of 1, 2, 3 and 4.
    """

    name: str
    shards: int
    empty_shards: list[int]
    bytes: int
    entries: int
    total: int
    rare: list[int]

    def discounts(self) -> np.ndarray:
        """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
        if all(self.rare):
            n = self.rare
            scale = self.rare[0] / (self.rare[0] + 2 * self.rare[1])
            estimates = [
                count - (count + 1) * scale * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    def open(self, model_path: str, fields: int) -> HashArrays:
        """Open the table's hash arrays from within a Spark task."""
        is_nonempty = np.ones(self.shards, bool)
        is_nonempty[self.empty_shards] = False
        return HashArrays(f"{model_path}/{self.name}", is_nonempty, fields)


@dataclass(frozen=True)
class LanguageModel:
    """A stored model's location, vocabulary table (``words``) and n-gram tables (``grams``, unigrams first)."""

    folder: str
    words: CountTable
    grams: list[CountTable]


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by ``train_language_model``."""
    model_dir = Folder(spark, folder)
    vocab_table, *ngram_tables = (
        CountTable(**table) for table in model_dir.read_json(_METADATA_FILE)
    )
    return LanguageModel(model_dir.uri, vocab_table, ngram_tables)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts as one flat array, and the token count of each text."""
    words = split_words(texts, lower=True)
    return (
        np.insert(words.hashes(), np.cumsum(words.counts), _END_HASH),
        words.counts + 1,
    )


def _pad_token_ids(
    ids: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens; return the padded ids and the non-padding positions."""
    offsets = sizes_to_offsets(counts + order - 1)
    padded_ids = np.full(offsets[-1], _START_ID)
    positions = concat_ranges(offsets[:-1] + order - 1, counts)
    padded_ids[positions] = ids
    return padded_ids, positions


def _hash_ngrams(length: int, records: Records) -> np.ndarray:
    return hash_tuples(records[:length])


def _sum_by_ngram(length: int, records: Records) -> list[np.ndarray]:
    """Group records by the n-gram in the first ``length`` fields and sum the remaining fields."""
    keys = _hash_ngrams(length, records)
    order = np.argsort(keys.view(np.uint64))
    starts, _ = find_runs(keys[order])
    first_rows = order[starts]
    return [ids[first_rows] for ids in records[:length]] + [
        np.add.reduceat(n[order], starts) for n in records[length:]
    ]


def _unique_table_name(prefix: str) -> str:
    """Generate a name unique across models, since Spark puts all distributed files in one executor directory."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _write_count_shard(
    folder: str, shard: int, keys: np.ndarray, values: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Write a shard and return its statistics. The first array in ``values`` must hold the counts."""
    counts = values[0]
    counts_of_counts = {
        f"n{count}": np.count_nonzero(counts == count) for count in (1, 2, 3, 4)
    }
    sizes = {
        "bytes": write_shard(folder, shard, keys, values),
        "entries": np.count_nonzero(counts),
    }
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, **sizes, "total": counts.sum(), **counts_of_counts}]
    )


def _build_count_table(name: str, n_shards: int, shard_stats: DataFrame) -> CountTable:
    spark = shard_stats.sparkSession
    with steps(spark) as save:
        shard_stats = save(shard_stats)
        sums = [coalesce(F.sum(column), lit(0)) for column in shard_stats.columns[1:]]
        n_written, n_bytes, entries, total, *counts_of_counts = shard_stats.agg(
            F.count("*"), *sums
        ).first()
        missing = (
            spark.range(n_shards).subtract(shard_stats.select("shard")).collect()
            if n_written < n_shards
            else []
        )
    return CountTable(
        name,
        n_shards,
        sorted(shard for (shard,) in missing),
        n_bytes,
        entries,
        total,
        counts_of_counts,
    )


def _count_words(texts: DataFrame, estimated_words: float, folder: str) -> CountTable:
    """Write each word's count and id. Frequent words get small ids so that n-grams compress well."""
    # A word occurs about four times per text chunk on average.
    buckets = Buckets.holding(
        texts.sparkSession, estimated_words / 4, partial(_hash_ngrams, 1)
    )
    name = _unique_table_name("words")

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield buckets.deal(
                np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)
            )

    def write_vocab_shard(shard: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        word_hashes, counts = _sum_by_ngram(1, records)
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            _FIRST_WORD_ID + shard + buckets.count * np.arange(len(counts))
        )
        yield _write_count_shard(
            f"{folder}/{name}", shard, mix64(word_hashes), [counts, ids]
        )

    return _build_count_table(
        name,
        buckets.count,
        buckets.apply(
            texts.mapInArrow(count_tokens, PARCELS_SCHEMA),
            write_vocab_shard,
            _SHARD_STATS_SCHEMA,
        ),
    )


def _derive_lower_order_counts(
    length: int, records: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield continuation counts for the suffixes of distinct n-grams, then context stats for their prefixes."""
    records = records[: length + 1, records[length] > 0]
    count = records[length]
    suffixes = _sum_by_ngram(length - 1, [*records[1:length], np.ones_like(count)])
    yield suffixes + [np.zeros_like(suffixes[0])] * _CONTEXT_FIELDS
    count_indicators = [
        mask.astype(np.int64) for mask in (count == 1, count == 2, count > 2)
    ]
    prefixes = _sum_by_ngram(
        length - 1, [*records[: length - 1], count, *count_indicators]
    )
    yield [*prefixes[: length - 1], np.zeros_like(prefixes[0]), *prefixes[length - 1 :]]


def _aggregate_counts(
    buckets: Buckets, length: int, partial_counts: DataFrame
) -> DataFrame:
    """Sum partial counts by n-gram, returning one packed row per bucket."""

    def aggregate_bucket(bucket: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        summed = _sum_by_ngram(length, records)
        yield pack(summed, np.full(len(summed[0]), bucket))

    return buckets.apply(partial_counts, aggregate_bucket, PARCELS_SCHEMA)


def _map_parcels(
    packed_df: DataFrame,
    func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bucket in enumerate(batch["bucket"].to_pylist()):
                yield from func(bucket, unpack(batch.slice(row, 1)))

    return packed_df.mapInArrow(map_partition, schema)


def _count_lower_order(
    ngram_counts: DataFrame, length: int
) -> tuple[Buckets, DataFrame]:
    buckets = Buckets.holding(
        ngram_counts.sparkSession,
        2 * count_records(ngram_counts),
        partial(_hash_ngrams, length - 1),
    )
    partial_counts = _map_parcels(
        ngram_counts,
        lambda _, ngrams: map(buckets.deal, _derive_lower_order_counts(length, ngrams)),
        PARCELS_SCHEMA,
    )
    return buckets, _aggregate_counts(buckets, length - 1, partial_counts)


def _write_ngram_table(
    ngram_counts: DataFrame, length: int, n_shards: int, folder: str
) -> CountTable:
    name = _unique_table_name(f"{length}-grams")

    def write_ngram_shard(shard: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield _write_count_shard(
            f"{folder}/{name}", shard, _hash_ngrams(length, records), records[length:]
        )

    return _build_count_table(
        name,
        n_shards,
        _map_parcels(ngram_counts, write_ngram_shard, _SHARD_STATS_SCHEMA),
    )


def _distribute_tables(
    spark: SparkSession, folder: str, tables: Sequence[CountTable]
) -> Callable[[], str]:
    """Copy the tables to executors unless ``folder`` is mounted; return a function giving their path in a task."""
    if path := mounted_path(folder):
        return lambda: path
    if sum(table.bytes for table in tables) > MAX_DISTRIBUTED_BYTES:
        raise TillhouseError(
            f"The model is too large to copy to every executor; mount {folder} on them instead"
        )
    for table in tables:
        if table.bytes:
            spark.sparkContext.addFile(f"{folder}/{table.name}", recursive=True)
    return SparkFiles.getRootDirectory


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train a model of the given ``order`` on the full ``text`` of every row and save it to a new ``folder``.

    If no folder is given, the model lasts for the lifetime of the Spark application. Null text is treated as
    empty and contributes one end-of-text token. Rows are not deduplicated, and other columns are ignored.
    Empty input produces a model containing only the unknown token.
    """
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string").alias("text"))
    model_dir = Folder(spark, folder or scratch_folder(spark, "language-model"))
    if order < 1 or model_dir.names():
        raise ValueError(
            f"The order must be positive, and {model_dir.uri} must be new or empty"
        )
    estimated_words = estimate_word_count(texts)
    vocab_table = _count_words(texts, estimated_words, model_dir.uri)
    get_model_path = _distribute_tables(spark, model_dir.uri, [vocab_table])
    top_buckets = Buckets.holding(spark, estimated_words, partial(_hash_ngrams, order))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocab_table.open(get_model_path(), fields=2)
        for chunk in text_chunks(batches):
            tokens, counts = _hash_tokens(chunk["text"])
            padded_ids, positions = _pad_token_ids(
                vocabulary.look_up(mix64(tokens))[1], counts, order
            )
            ngrams = [padded_ids[positions - lag] for lag in reversed(range(order))]
            yield top_buckets.deal(
                _sum_by_ngram(order, [*ngrams, np.ones_like(positions)])
            )

    # Release each order's intermediate counts once its table is written and the next lower order is computed.
    ngram_tables: list[CountTable] = []
    with ExitStack() as stack:
        buckets = top_buckets
        ngram_counts = stack.enter_context(steps(spark))(
            _aggregate_counts(
                top_buckets, order, texts.mapInArrow(count_ngrams, PARCELS_SCHEMA)
            )
        )
        for length in range(order, 0, -1):
            with stack.pop_all():
                current_counts, n_shards = ngram_counts, buckets.count
                if length > 1:
                    buckets, lower_order_counts = _count_lower_order(
                        current_counts, length
                    )
                    ngram_counts = stack.enter_context(steps(spark))(lower_order_counts)
                ngram_tables.insert(
                    0,
                    _write_ngram_table(current_counts, length, n_shards, model_dir.uri),
                )
    model_dir.create_json(
        _METADATA_FILE, [asdict(table) for table in (vocab_table, *ngram_tables)]
    )
    return LanguageModel(model_dir.uri, vocab_table, ngram_tables)


class _Scorer:
    """Scores documents against a memory-mapped model within a Spark task."""

    def __init__(self, model: LanguageModel, path: str):
        self._model, top_table = model, model.grams[-1]
        self._words = model.words.open(path, fields=2)
        self._grams = [
            table.open(path, 1 if table is top_table else 1 + _CONTEXT_FIELDS)
            for table in model.grams
        ]

    def probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, interpolating from a uniform base up through each order."""
        padded_ids, positions = _pad_token_ids(ids, counts, len(self._grams))
        unigrams = self._model.grams[0]
        n1, n2 = unigrams.rare[:2]
        context_stats = np.array(
            [[unigrams.total], [n1], [n2], [unigrams.entries - n1 - n2]]
        )
        probability = np.full(len(positions), 1 / (self._model.words.entries + 1))
        keys = mix64(padded_ids)
        for table, arrays in zip(self._model.grams, self._grams):
            ngram_stats, discounts = arrays.look_up(keys), table.discounts()
            count = ngram_stats[0, positions]
            total = context_stats[0]
            backoff_mass = sum(
                discount * extensions
                for discount, extensions in zip(discounts[1:], context_stats[1:])
            )
            mass = count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            probability = np.divide(mass, total, out=probability, where=total > 0)
            context_stats, keys = ngram_stats[1:].take(positions - 1, axis=1), combine(
                np.roll(keys, 1), padded_ids
            )
        return probability

    def score(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch of documents, returning one row per document."""
        tokens, counts = _hash_tokens(chunk["text"])
        corpus_counts, ids = self._words.look_up(mix64(tokens))
        vocab_table = self._model.words
        starts = sizes_to_offsets(counts)[:-1]
        unigram_probs = (corpus_counts + 0.5) / (
            vocab_table.total + 0.5 * (vocab_table.entries + 1)
        )
        token_metrics = {
            "n_known": (corpus_counts > 0).astype(np.int64),
            "unigram_score": np.log10(unigram_probs),
            "score": np.log10(self.probabilities(ids, counts)),
        }
        sums = {
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        }
        return pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": counts, **sums})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text. ``unigram_score`` is the same under a unigram
    model with add-0.5 smoothing; the difference measures the contribution of word order.

    Null text is scored as empty. Every row is scored, including those with null or duplicate ids. Other columns
    are ignored, and empty input returns no rows. Executors memory-map the model in place if its folder is
    mounted. Otherwise Spark copies it to them, subject to ``MAX_DISTRIBUTED_BYTES``.
    """
    get_model_path = _distribute_tables(
        docs.sparkSession, model.folder, [model.words, *model.grams]
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_Scorer(model, get_model_path()).score, text_chunks(batches))

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scored = select_texts(docs).mapInArrow(score_partition, schema)
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
