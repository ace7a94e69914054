"""Test the quality classifier's word vectors, calibration and held-out accuracy on synthetic prose and spam."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal
from tillhouse.llm.network import fit_network, fit_temperature, sigmoid
from tillhouse.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from tillhouse.llm.random_indexing import learn_word_vectors
from tillhouse.sources.lookups import literal_table

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def texts():
    """Return texts with spam at even indices and prose at odd indices."""
    generator = TextGenerator(3)
    spam_words = ["BUY", "NOW!!!", "$$$", "click", "here", "4.99"]

    def make_spam():
        return " ".join(
            (
                generator.choice(spam_words)
                if generator.random() < 0.5
                else generator.prose(1)
            )
            for _ in range(40)
        )

    return [generator.prose(40) if i % 2 else make_spam() for i in range(400)]


@pytest.fixture(scope="module")
def classifier(spark, texts):
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (5, 7),
        (9999, 0),
    ]
    return train_quality_classifier(
        create_docs_df(spark, texts),
        literal_table(spark, labels, LABELS_SCHEMA),
        most_examples=150,
    )


def test_classifies_held_out_documents_and_drops_only_spam(spark, texts, classifier):
    docs = create_docs_df(spark, texts[200:])
    expected = [(doc_id, doc_id % 2) for doc_id in range(200)]
    assert_rows_equal(
        score_quality(docs, classifier).select("doc_id", "predicted"), expected
    )
    assert_rows_equal(
        drop_low_quality(docs, classifier), docs.filter("doc_id % 2 = 1").collect()
    )


def test_every_row_gets_probability_based_only_on_full_text(spark, texts, classifier):
    spam_with_prose_prefix = " ".join([texts[1]] * 500 + [texts[0]] * 20_000)
    docs = with_duplicate_and_null_ids(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, spam_with_prose_prefix])
    )
    rows = score_quality(docs, classifier).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(scores[row.text])
        for row in rows
    )
    assert {row.row for row in rows} == {"mine"}
    assert scores[None] == pytest.approx(scores[""])
    assert scores[spam_with_prose_prefix] < 0.5


def test_classifier_without_training_data_returns_neutral_scores(spark):
    untrained = train_quality_classifier(
        create_docs_df(spark, []), literal_table(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(create_docs_df(spark, ["a", None]), untrained).select(
            "score", "predicted"
        ),
        [(0.5, 1)] * 2,
    )
    assert score_quality(create_docs_df(spark, []), untrained).collect() == []


def test_words_in_same_context_have_similar_vectors(spark):
    vectors = learn_word_vectors(
        create_docs_df(spark, ["the cat sleeps", "the dog sleeps", "pay tax early"] * 5)
    )
    cat, dog, tax = vectors.pool(pa.array(["cat", "dog", "tax"]))[
        :, : vectors.indexing.dimensions
    ]
    assert cat @ dog > 0.7 > 0.4 > abs(cat @ tax)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    features = np.tile(points, 8)
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(
        features[:2000], labels[:2000], hidden=16, updates=800, seed=0
    )
    assert (
        np.mean((network.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.93
    )
