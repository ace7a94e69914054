"""Test the Kneser-Ney language model against a pure-Python implementation of the textbook recursion."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    lower,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    score_texts,
    train_language_model,
)

START, END = "<start mark>", "<end mark>"


def tokenize(text):
    return [*words(lower(text)), END]


def grams(text, order):
    padded = [START] * (order - 1) + tokenize(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def discounts(counts):
    n = Counter(counts.values())
    if all(n[count] for count in (1, 2, 3, 4)):
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = [
            1 - 2 * scale * n[2] / n[1],
            2 - 3 * scale * n[3] / n[2],
            3 - 4 * scale * n[4] / n[3],
        ]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, *FALLBACK_DISCOUNTS]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in grams(text, order))
        for length in range(order, 0, -1):
            self.discounts[length] = discounts(counts)
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        counts = self.followers[ngram[:-1]]
        order_discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        backoff_mass = sum(order_discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - order_discounts[min(counts[ngram[-1]], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) / 2
        unigram_log_prob = sum(
            math.log10((count + 0.5) / (smoothed_total + 0.5)) for count in counts
        )
        log_prob = sum(
            math.log10(self.probability(ngram)) for ngram in grams(text, self.order)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    generator = TextGenerator(order, vocabulary=300)
    zipf_weights = [1 / rank**1.3 for rank in range(1, 301)]
    texts = [
        " ".join(generator.choices(generator.vocabulary, zipf_weights, k=size))
        for size in [3000, *range(60)]
    ]
    train_texts = [*texts[:50], texts[20], *EDGE_CASE_TEXTS]
    eval_texts = [*texts, *EDGE_CASE_TEXTS, "never seen before"]
    reference = ReferenceLanguageModel(train_texts, order)
    context = grams(texts[0], order)[5][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)

    train_language_model(create_docs_df(spark, train_texts), order, f"{tmp_path}/model")
    result_df = score_texts(
        create_docs_df(spark, eval_texts),
        load_language_model(spark, f"{tmp_path}/model"),
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(eval_texts)],
    )


def test_long_text_is_not_truncated_and_duplicate_and_null_ids_are_scored(spark):
    text = "to be or not " * 400_000 + "at last"
    docs = create_docs_df(spark, [text])
    model = train_language_model(docs)
    assert (model.words.total, model.words.entries) == (1_600_003, 7)
    result_df = score_texts(with_duplicate_and_null_ids(docs), model).select(
        "doc_id", "n_known"
    )
    assert_rows_equal(result_df, [(0, 1_600_003), (0, 1_600_003), (None, 1_600_003)])


def test_empty_input_yields_oov_only_model_and_no_scores(spark):
    model = train_language_model(create_docs_df(spark, []))
    assert_rows_equal(
        score_texts(create_docs_df(spark, ["a b"]), model), [(0, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(create_docs_df(spark, []), model).collect() == []


def test_training_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(ValueError, match="new or empty"):
        train_language_model(create_docs_df(spark, []), folder=str(tmp_path))


def test_models_copied_to_executors_do_not_collide(spark, monkeypatch):
    corpora = [
        create_docs_df(spark, [TextGenerator(seed).prose(300)]) for seed in (1, 2)
    ]
    models = [train_language_model(docs, order=1) for docs in corpora]
    expected = [score_texts(corpora[0], model).collect() for model in models]
    monkeypatch.setattr("tillhouse.llm.language_model.mounted_path", lambda _: None)
    assert expected[0] != expected[1]
    assert [score_texts(corpora[0], model).collect() for model in models] == expected
    assert (
        score_texts(corpora[0], train_language_model(corpora[1], order=1)).collect()
        == expected[1]
    )
