"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.substring_dedup import (
    find_duplicate_spans,
    remove_duplicate_passages,
)


def brute_force_substring_dedup(texts, window):
    seen = set()
    for tokens in map(words, texts):
        ngrams = [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        duplicate_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        yield [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]


@pytest.mark.parametrize(("window", "seed_window"), [(13, None), (4, 1)])
def test_removes_only_words_in_duplicate_windows(spark, window, seed_window):
    generator = TextGenerator(6)
    small_vocab_generator = TextGenerator(7, vocabulary=2)
    passage, span_12, span_13, repeated = (
        generator.prose(size) for size in (55, 12, 13, 20)
    )
    texts = [
        f"{generator.prose(5)}\n{shared}\t{generator.prose(3)} "
        for shared in (passage, span_12, span_13) * 3
    ]
    texts += [
        f"{repeated} {repeated}",
        passage.upper(),
        span_13,
        f"{generator.prose(100_000)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [small_vocab_generator.prose(60) for _ in range(20)]
    deduped_df = remove_duplicate_passages(
        with_duplicate_and_null_ids(create_docs_df(spark, texts)),
        window,
        seed_window=seed_window,
    )

    for row, text, expected in zip(
        sorted(deduped_df.collect()),
        texts,
        brute_force_substring_dedup(texts, window),
        strict=True,
    ):
        assert (words(row.text), row.n_words, row.n_removed) == (
            expected,
            len(words(text)),
            len(words(text)) - len(expected),
        )
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed
        assert row.n_removed or row.text == text
        assert row.spans == "mine"


def test_window_size_doubles_per_level_until_no_duplicates_are_found(spark):
    texts = ["a b c d e f g h i", "x a b c d e f g h i", "a b y d e f g z"]
    expected = [
        (1, 2, 1, 10),
        (1, 4, 1, 10),
        (1, 8, 1, 10),
        (2, 2, 0, 2),
        (2, 2, 3, 7),
        (2, 4, 3, 7),
    ]
    assert_rows_equal(find_duplicate_spans(create_docs_df(spark, texts), 2), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(create_docs_df(spark, [])).collect() == []
