"""Test that tokenization and packing round-trip exactly, and compare the genetic algorithm with best-fit packing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal
from tillhouse.llm.genetic import Island
from tillhouse.llm.packing import (
    EvolutionConfig,
    pack_sequences,
    build_training_sequences,
)
from tillhouse.llm.queries import get_tokenizer_file
from tillhouse.llm.tokenizing import CachingEncoder, tokenize_documents
from tillhouse.sources.lookups import literal_table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "The",
    "'s",
    "'",
    "12",
    "!",
    "é",
    "😀",
    "\u00a0",
    "\x00",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer.to_str())


def make_triplet_lengths(n_bins):
    """Generate triplets of lengths that exactly fill ``n_bins`` bins of size 1,000, an optimum that best fit misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    token_ids, counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


def test_sequences_contain_every_chunk_exactly_once(spark, tokenizer):
    generator, capacity = TextGenerator(8), 64
    texts = [generator.prose(size) for size in [*range(40), 3000]] + [
        " a" * (capacity - 1),
        " a" * capacity,
        *EDGE_CASE_TEXTS,
    ]
    expected = Counter()
    for i, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks = [
            tuple(token_ids[max(end - capacity, 0) : end])
            for end in range(len(token_ids), 0, -capacity)
        ]
        expected.update((doc_id, chunk) for doc_id in (i, i, None) for chunk in chunks)

    chunks = with_conflicting_columns(
        tokenize_documents(
            with_duplicate_and_null_ids(create_docs_df(spark, texts)),
            get_tokenizer_file(),
            capacity,
        )
    )
    sequences = build_training_sequences(
        pack_sequences(chunks, capacity, EvolutionConfig(pieces_per_batch=60))
    ).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) <= capacity and sequence.offsets[0] == 0
        actual.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(token_ids, sequence.offsets[1:])),
                strict=True,
            )
        )
    assert actual == expected
    assert (
        len(sequences)
        <= 1.02 * sum(len(chunk) for _, chunk in expected.elements()) / capacity
    )


def test_crossover_and_mutation_produce_valid_packings():
    island = Island(make_triplet_lengths(30), 1000, np.random.default_rng(1))
    for _ in range(30):
        child = island.crossover(island.founder(0.1), island.founder(0.3))
        for packing in (child, island.mutate(child)):
            bin_loads = island.fills(packing)
            assert (
                0 < bin_loads.min()
                and bin_loads.max() <= 1000
                and bin_loads.sum() == 30_000
            )


def test_genetic_packing_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(60)
    best_fit_count = (
        Island(lengths, 1000, np.random.default_rng(0)).founder(0).max() + 1
    )
    packed_df = pack_sequences(
        literal_table(spark, zip(lengths.tolist()), "length int"), 1000
    )
    assert 60 <= packed_df.select("sequence_id").distinct().count() < best_fit_count


def test_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_sequences(
        with_conflicting_columns(
            literal_table(spark, zip([None, -1, 0, 10, 11]), "length int")
        ),
        10,
    )
    expected = [(None, None), (-1, None), (0, 0), (10, 0), (11, None)]
    assert_rows_equal(
        packed_df.select("length", "offset", "item"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(
            tokenize_documents(create_docs_df(spark, []), get_tokenizer_file())
        ).collect()
        == []
    )
