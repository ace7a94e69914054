"""Test nearest-neighbour search and embedding deduplication against brute-force inner products."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    reference_connected_components,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal
from tillhouse.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
)
from tillhouse.llm.neighbours import build_index, measure_recall, search
from tillhouse.llm.stable_hashing import StableHashing
from tillhouse.sources.lookups import literal_table


def clustered(n_vectors, dimension=16, noise_std=0.3):
    rng = np.random.default_rng(n_vectors)
    centres = rng.normal(size=(30, dimension))[rng.integers(30, size=n_vectors)]
    return (centres + rng.normal(0, noise_std, centres.shape)) * rng.uniform(
        0.8, 1.2, (n_vectors, 1)
    )


def make_edge_case_vectors(dimension):
    ones = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *ones],
        [float("nan"), *ones],
        [-float("inf"), *ones],
        ones,
    ]


def create_vectors_df(spark, vectors):
    return with_conflicting_columns(
        literal_table(spark, enumerate(vectors), "vec_id long, embedding array<double>")
    )


def test_search_reaches_90_percent_recall_with_exact_scores(spark):
    matrix = clustered(3000)
    matrix[2000:] = matrix[0]
    vectors_df = create_vectors_df(
        spark, [*matrix.tolist(), *make_edge_case_vectors(16)]
    )
    index = build_index(vectors_df, k=10, rows_per_cell=400)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    result_df = search(index, queries_df, k=10)
    oversized_cells_df = (
        index.entries.filter("equals_before <= 10")
        .groupBy("cell")
        .count()
        .filter("count > 400")
    )
    assert index.hashing.projections > 0 and oversized_cells_df.count() > 0

    inner_products = np.round(matrix @ matrix.T, 10)
    expected_query_ids = np.arange(0, 3000, 7)
    np.fill_diagonal(inner_products, -np.inf)
    query_id, rank, vec_id, score = (
        np.array(column).reshape(-1, 10) for column in zip(*sorted(result_df.collect()))
    )
    assert (
        (query_id.T == expected_query_ids).all()
        and (rank == np.arange(1, 11)).all()
        and (np.diff(score) <= 0).all()
    )
    assert score == pytest.approx(inner_products[query_id, vec_id])
    true_neighbours = np.argsort(
        -inner_products[expected_query_ids], axis=1, kind="stable"
    )[:, :10]
    recall = np.mean(
        [np.isin(expected, actual) for expected, actual in zip(true_neighbours, vec_id)]
    )
    assert recall >= 0.9
    assert measure_recall(index, queries_df, result_df, k=10) == pytest.approx(recall)


def test_skipping_duplicate_vectors_does_not_change_results(spark):
    matrix = clustered(900)
    matrix[::3] = 2 * matrix[1]
    vectors_df = create_vectors_df(spark, matrix.tolist())
    index = build_index(vectors_df, k=5)
    queries_df = vectors_df.filter("vec_id < 40")
    assert index.entries.count() == 900 * index.hashing.tables
    duplicates_df = index.rows.filter("equals_before > 0").select(
        "vec_id", "equals_before"
    )
    assert_rows_equal(duplicates_df, [(3 * i, i) for i in range(1, 300)])

    unmarked_dfs = {
        name: getattr(index, name).withColumn("equals_before", lit(0))
        for name in ("rows", "entries")
    }
    for k, exclude_own in ((5, True), (12, False)):
        expected = search(
            replace(index, **unmarked_dfs), queries_df, k, exclude_own=exclude_own
        ).collect()
        assert_rows_equal(
            search(index, queries_df, k, exclude_own=exclude_own), expected
        )


def test_small_index_returns_all_candidates_and_breaks_ties_by_smallest_id(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [-3.0, 0.0],
        [2.0, -1.0],
        *make_edge_case_vectors(2),
    ]
    vectors_df = with_duplicate_and_null_ids(
        create_vectors_df(spark, vectors), "vec_id"
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"),
    )
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, 2, -3.0)])


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    hashing = StableHashing(longest=1.0, tables=1, projections=5, width=0.7, probes=25)
    point = hashing.lift_queries(clustered(1))
    (bucket,), (offsets,), strides = hashing._positions(point, 0)
    steps = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = ((steps == -1) * offsets**2 + (steps == 1) * (1 - offsets) ** 2).sum(axis=1)
    assert (
        hashing.probe_sequences(point, 0)[0].tolist()
        == (bucket + steps[np.argsort(costs)[:25]] @ strides).tolist()
    )


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.9, 64), (0.97, 25), (-0.2, 2048)]
)
def test_near_duplicates_match_brute_force_cosine_similarity(
    spark, threshold, tile_rows
):
    matrix = clustered(450) * np.geomspace(4, 0.5, 16)
    matrix[300:], matrix[5] = matrix[7], 3 * matrix[6]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    matrix[8] *= 1e200
    matrix[9] *= 1e-200
    vectors = [
        *matrix.tolist(),
        *make_edge_case_vectors(16),
        *make_edge_case_vectors(16),
    ]
    roots, degrees = (
        reference_connected_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        ),
        adjacency.sum(axis=1).tolist(),
    )

    vectors_df = with_duplicate_and_null_ids(
        create_vectors_df(spark, vectors), "vec_id"
    )
    result_df = find_near_duplicate_vectors(vectors_df, threshold, tile_rows=tile_rows)
    degrees += [0] * (len(vectors) - len(degrees))
    assert_rows_equal(
        result_df,
        [
            (vec_id, degrees[vec_id], root, root == vec_id)
            for vec_id, root in roots.items()
        ],
    )


def test_suffix_bound_prunes_most_pairs_without_false_negatives():
    matrix = clustered(2300, dimension=32)
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float32
    )
    candidates = {
        pair
        for rows, columns in find_candidate_pairs(unit_vectors, unit_vectors, 0.9)
        for pair in zip(rows, columns)
    }
    assert set(zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.9))) <= candidates
    assert len(candidates) < 0.05 * len(unit_vectors) ** 2


@pytest.mark.parametrize(
    "vectors", [[], [None, [0.0]]], ids=["no rows", "no usable rows"]
)
def test_returns_no_matches_without_valid_vectors(spark, vectors):
    vectors_df = create_vectors_df(spark, vectors)
    assert search(build_index(vectors_df), vectors_df).collect() == []
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df),
        [(vec_id, 0, vec_id, True) for vec_id in range(len(vectors))],
    )
