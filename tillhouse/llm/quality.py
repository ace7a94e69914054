"""Classify document quality using pooled random-indexing word vectors and a calibrated two-layer network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.frames import steps, select_texts, unwrap_columns, wrap_columns
from tillhouse.llm.network import Network, fit_network
from tillhouse.llm.random_indexing import (
    RandomIndexing,
    WordVectors,
    learn_word_vectors,
)
from tillhouse.llm.words import text_chunks


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. Its size (about 8 MB by default) depends on its configuration, not on the corpus."""

    vectors: WordVectors
    network: Network

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the probability that ``text`` is high quality."""
        broadcast_table = spark.sparkContext.broadcast(self.vectors.table)
        indexing = self.vectors.indexing
        network = self.network

        def predict_proba(texts: pa.Array) -> pa.Array:
            vectors = WordVectors(indexing, broadcast_table.value)
            chunks = text_chunks([pa.record_batch([texts], ["text"])])
            return pa.array(
                np.concatenate(
                    [
                        network.probabilities(vectors.pool(chunk["text"]))
                        for chunk in chunks
                    ]
                )
            )

        # Marked nondeterministic only to stop the optimizer from evaluating the UDF twice when filtering on the score.
        return arrow_udf(predict_proba, "double").asNondeterministic()(
            text.cast("string")
        )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> pa.Table:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            pooled = vectors.pool(chunk["text"])
            features = to_list_array(
                pooled.ravel(), np.full(len(pooled), pooled.shape[1])
            )
            yield chunk.select(["draw", "label"]).append_column("features", features)

    parsed_labels = labels.select(
        col("doc_id").cast("long"), col("quality").try_cast("int").alias("label")
    )
    with steps(docs.sparkSession) as save:
        valid_labels = (
            parsed_labels.filter("label IN (0, 1)")
            .distinct()
            .join(select_texts(docs).select("doc_id"), "doc_id", "left_semi")
        )
        sample = save(
            valid_labels.orderBy(
                xxhash64("doc_id", lit(seed)), "doc_id", "label"
            ).limit(max_examples)
        )
        labelled = select_texts(docs).join(broadcast(sample), "doc_id")
        labelled = labelled.select(
            xxhash64("text", lit(seed)).alias("draw"), "label", "text"
        )
        examples = labelled.mapInArrow(
            extract_features, "draw long, label int, features array<float>"
        )
        return examples.orderBy("draw", "label").limit(max_examples).toArrow()


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 20_000,
    indexing: RandomIndexing = RandomIndexing(),
    hidden_units: int = 32,
    updates: int = 1500,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all (doc_id, text) rows, then train the network on (doc_id, quality) labels of 0 or 1.

    The network is fitted on a seeded sample of at most ``most_examples`` labelled documents, which bounds the
    data broadcast and collected. Labels that are null, invalid or have no matching document are ignored. A
    document with both labels is used once per label. With no valid labels, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs, indexing)
    examples = _sample_training_examples(docs, labels, vectors, most_examples, seed)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * indexing.dimensions)
    )
    return QualityClassifier(
        vectors,
        fit_network(
            features, examples["label"].to_numpy(), hidden_units, updates, seed
        ),
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted``, 1 if ``score >= threshold``.

    The full text is the only input, and null text is scored as an empty string. Every row is scored regardless of id.
    Other columns pass through unless an output column overwrites them. Empty input returns an empty result.
    """
    scored = wrap_columns(
        docs, classifier.score(docs.sparkSession, col("text")).alias("score")
    )
    return unwrap_columns(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` predicts are high quality, leaving columns unchanged."""
    return docs.filter(classifier.score(docs.sparkSession, col("text")) >= threshold)
