"""Tests for the production queries on the sample corpus."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import reference_connected_components, words
from tests.llm.test_jaccard_join import links, shingles
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_rows_equal
from tillhouse.llm import queries


def column(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def embeddings(sample_dir):
    vectors = column(sample_dir, "embeddings", "vec_id", "embedding")
    return np.array(list(vectors)), np.array(list(vectors.values()))


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_web_archive_round_trip_returns_all_pages(spark, sample_dir):
    pages = {
        page_id: (html or "").encode()
        for page_id, html in column(sample_dir, "pages", "page_id", "html").items()
    }
    last_ids = {payload: page_id for page_id, payload in pages.items()}
    expected = [
        (
            page_id,
            len(payload),
            *(
                ("response", None)
                if last_ids[payload] == page_id
                else ("revisit", last_ids[payload])
            ),
        )
        for page_id, payload in pages.items()
    ]
    assert_rows_equal(
        queries.web_archive_round_trip(spark, sample_dir).drop("payload_digest"),
        expected,
    )


def test_quality_scores_predict_held_out_labels(spark, samples):
    labels = column(samples / "sf0.1", "labels", "doc_id", "quality")
    rows = (
        queries.quality_scores(spark, str(samples / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    scores, y_true = np.array(
        [(row.score, labels[row.doc_id]) for row in rows if row.doc_id in labels]
    ).T
    assert np.mean((scores >= 0.5) == y_true) > max(0.9, y_true.mean())
    assert np.mean((scores - y_true) ** 2) < y_true.var() / 2


def test_near_duplicate_documents_match_brute_force(spark, sample_dir, texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        shingle_sets, [edge[:2] for edge in links(shingle_sets, 80)]
    )
    assert len(set(roots.values())) < len(roots)
    expected = [
        (doc_id, len(doc_shingles), roots[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_line_dedup_removes_duplicates_and_retains_most_distinct_lines(
    spark, sample_dir, texts
):
    line_counts = Counter()
    for row in queries.deduplicated_lines(spark, sample_dir).collect():
        lines = [
            line
            for i, line in enumerate((texts[row.doc_id] or "").split("\n"))
            if i not in row.removed_lines
        ]
        assert row.kept_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        line_counts.update(filter(words, lines))
    assert set(line_counts.values()) == {1}
    assert len(line_counts) > 0.9 * len(
        {line for text in texts.values() for line in (text or "").split("\n")}
    )


def test_deduplicated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(deduped),
            hashlib.sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for (doc_id, text), deduped in zip(
            texts.items(), brute_force_substring_dedup(texts.values(), 13)
        )
    ]
    assert_rows_equal(
        queries.deduplicated_passages(spark, sample_dir).drop("longest_copy"), expected
    )


def test_packed_sequences_are_contiguous_and_nearly_full(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_file())
    sequences = defaultdict(list)
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    rows = queries.packed_sequences(spark, sample_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert (
        sum(row.length for row in rows)
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len(sequences)
    )


def test_nearest_neighbours_meet_recall_target(spark, sample_dir, embeddings):
    ids, matrix = embeddings
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (qid, ids[i])
        for qid, row in zip(ids, scores)
        if qid % 20 == 0
        for i in np.argsort(-row)[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_near_duplicate_embeddings_match_brute_force_cosine_similarity(
    spark, sample_dir, embeddings
):
    ids, matrix = embeddings
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (node, int(row.sum()) - 1, root, node == root)
        for (node, root), row in zip(roots.items(), adjacency)
    ]
    assert_rows_equal(queries.near_duplicate_embeddings(spark, sample_dir), expected)


def test_source_mix_matches_corpus_size_and_source_targets(spark, sample_dir, texts):
    mix_df = queries.source_mix(spark, sample_dir)
    sources = mix_df.groupBy("source", "target").sum("taken").collect()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(len(words(text)) for text in texts.values())
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.02)
        for _, target, sampled_size in sources
    )
    assert mix_df.filter("taken > 3 * size").collect() == []
