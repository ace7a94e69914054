"""Test line deduplication against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    reference_connected_components,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.line_dedup import (
    LineSimilarity,
    jaccard_matrix,
    remove_duplicate_lines,
)


def shingles(line):
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_line_dedup(texts):
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    shingle_sets = {
        (doc_id, line_no): shingles(line)
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(doc_lines)
        if words(line)
    }
    roots = reference_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if jaccard(*map(shingle_sets.get, pair)) >= 0.8
        ],
    )
    for doc_id, lines in enumerate(lines_by_doc):
        removed_lines = [
            line_no
            for line_no in range(len(lines))
            if roots.get((doc_id, line_no), (doc_id, line_no)) != (doc_id, line_no)
        ]
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        yield doc_id, deduped_text if lines else None, len(lines), len(
            removed_lines
        ), removed_lines, "mine"


@pytest.mark.parametrize("lines_per_tile", [512, 3])
def test_keeps_one_line_per_component_regardless_of_tile_size(spark, lines_per_tile):
    generator = TextGenerator(1)
    boilerplate = generator.prose(40)
    short_line = generator.prose(12)
    long_line = generator.prose(30_000)
    edit_chain = [generator.prose(40)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    lines = [
        *edit_chain,
        *[generator.edited(boilerplate, 1) for _ in range(40)],
        *[generator.edited(short_line, 1) for _ in range(80)],
    ]
    lines += (
        ["Home"] * 30
        + [generator.prose(15) for _ in range(40)]
        + ["", " ", long_line, generator.edited(long_line, 50)]
    )
    generator.shuffle(lines)
    texts = (
        ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
        + EDGE_CASE_TEXTS
        + ["Home\nHome"]
    )

    # With this many LSH bands, the false-negative rate at the threshold is below one in a million.
    similarity = LineSimilarity(bands=60, lines_per_tile=lines_per_tile)
    deduped_df = remove_duplicate_lines(
        with_duplicate_and_null_ids(create_docs_df(spark, texts)), similarity
    )
    result_df = deduped_df.select(
        "doc_id", "text", "n_lines", "n_removed", "removed_lines", "lost"
    )
    assert_rows_equal(result_df, brute_force_line_dedup(texts))


def test_default_bands_have_high_recall_just_above_threshold():
    generator = TextGenerator(2)
    similarity = LineSimilarity()
    pairs = [
        (line, generator.edited(line, 2))
        for line in (generator.prose(28) for _ in range(1500))
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83]
    left_signatures, right_signatures = (
        similarity.signatures(pa.array(side)) for side in zip(*pairs)
    )
    hash_matches = (left_signatures == right_signatures).reshape(
        similarity.rows_per_band, similarity.bands, -1
    )
    assert len(pairs) > 300
    assert hash_matches.mean() == pytest.approx(0.815, abs=0.015)
    assert hash_matches.all(axis=0).any(axis=0).mean() >= 0.99
    assert similarity.recall_at(0.8) > 0.995


def test_jaccard_matrix_matches_exact_similarity():
    lines = [
        "abcdefgh",
        "abcdefgX",
        "aaaaaaaaaa",
        "aaaaa",
        "ab",
        "😀😀😀😀😀é",
        "😀😀😀😀😀😀",
    ]
    actual = jaccard_matrix(*LineSimilarity().shingle_sets(pa.array(lines)))
    expected = [
        jaccard(shingles(left), shingles(right))
        for left, right in combinations(lines, 2)
    ]
    assert actual[np.triu_indices(len(lines), 1)].tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(create_docs_df(spark, [])).collect() == []
