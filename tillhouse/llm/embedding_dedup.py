"""Exact near-duplicate search over embeddings by tiled comparison in principal-component order.

Unit vectors are rotated so that the leading dimensions hold most of their norm, sorted by the first, and
split into tiles. Each task compares two tiles a few dimensions at a time. The remaining dimensions contribute
at most the product of the two suffix norms, so a pair is pruned as soon as its cosine similarity cannot reach
the threshold. Tiles too far apart along the first dimension are never paired. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillhouse.llm.frames import Save, keep, get_shuffle_partitions, steps
from tillhouse.llm.union_find import connected_components, union_links, with_roots
from tillhouse.llm.vectors import (
    filter_valid_vectors,
    row_norms,
    to_matrix,
    paired_dot_products,
    most_common_dimension,
    select_vectors,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.running import running_totals

# A tile is shuffled once per tile it is paired with, so tiles are as large as memory and parallelism allow.
MIN_TILE_ROWS = 2048
MAX_TILE_ELEMENTS = 1 << 21
_TILE_PAIRS_PER_TASK = 4
# Fractions of the dimensions after which the upper bound is checked.
_PRUNING_STAGES = (0.25, 0.5, 0.75, 1.0)
# Once at most this fraction of pairs remains, per-pair dot products are cheaper than a matrix product.
_SPARSE_THRESHOLD = 0.005
# Tolerance for rounding error in the single-precision bounds.
_MARGIN = 1e-3
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 256, 2048


def compute_principal_axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Return a rotation matrix whose columns are the unit vectors' principal axes, by descending second moment."""

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            matrix = to_matrix(batch["embedding"])
            unit_vectors = matrix / row_norms(matrix)
            gram += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            [flat_indices, gram.ravel()[flat_indices]], ["cell", "moment"]
        )

    moment_sums = (
        vectors.mapInArrow(compute_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    second_moments = np.zeros((dimension, dimension))
    second_moments.flat[moment_sums[0].to_numpy()] = moment_sums[1].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(second_moments).eigenvectors[:, ::-1])


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the rotated unit vector pairs that survive pruning, one block at a time."""
    splits = sorted(
        {0, *(math.ceil(fraction * left.shape[1]) for fraction in _PRUNING_STAGES)}
    )
    left_suffix_norms, right_suffix_norms = (
        {split: np.linalg.norm(side[:, split:], axis=1) for split in splits}
        for side in (left, right)
    )
    min_similarity = threshold - _MARGIN
    for row_start, col_start in product(
        range(0, len(left), _ROWS_AT_ONCE), range(0, len(right), _COLUMNS_AT_ONCE)
    ):
        row_slice = slice(row_start, row_start + _ROWS_AT_ONCE)
        col_slice = slice(col_start, col_start + _COLUMNS_AT_ONCE)
        stages, dots = pairwise(splits), 0
        for start, end in stages:
            dots += left[row_slice, start:end] @ right[col_slice, start:end].T
            is_candidate = (
                dots
                + np.outer(
                    left_suffix_norms[end][row_slice],
                    right_suffix_norms[end][col_slice],
                )
                >= min_similarity
            )
            if np.count_nonzero(is_candidate) <= _SPARSE_THRESHOLD * is_candidate.size:
                break
        flat_indices = np.flatnonzero(is_candidate)
        rows = row_start + flat_indices // dots.shape[1]
        columns = col_start + flat_indices % dots.shape[1]
        dots = dots.ravel()[flat_indices]
        for start, end in stages:
            dots += paired_dot_products(
                left[:, start:end], rows, right[:, start:end], columns
            )
            is_candidate = (
                dots + left_suffix_norms[end][rows] * right_suffix_norms[end][columns]
                >= min_similarity
            )
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            dots = dots[is_candidate]
        yield rows, columns


class _Tile:
    def __init__(self, members: pa.StructArray, axes: np.ndarray):
        self.ids, self.copies = (
            members.field(name).to_numpy() for name in ("node", "copies")
        )
        matrix = to_matrix(members.field("embedding"))
        # Scaling by a power of two does not affect rounding, and keeps the products from overflowing or underflowing.
        self.scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.scaled, axis=1)
        self.rotated = (self.scaled / self.norms[:, None] @ axes).astype(np.float32)


def _compare_tiles(left: _Tile, right: _Tile, threshold: float) -> pa.RecordBatch:
    """Return each linked vector's link count and local root: at most two rows per vector, rather than one per pair."""
    ids = np.concatenate([left.ids, right.ids])
    is_diagonal = left.ids[0] == right.ids[0]
    link_counts = np.zeros(len(ids), np.int64)
    forest = np.empty((2, 0), np.int64)
    for rows, columns in find_candidate_pairs(left.rotated, right.rotated, threshold):
        if is_diagonal:
            rows, columns = rows[rows < columns], columns[rows < columns]
        cosines = paired_dot_products(left.scaled, rows, right.scaled, columns) / (
            left.norms[rows] * right.norms[columns]
        )
        rows = rows[cosines >= threshold]
        columns = columns[cosines >= threshold]
        if len(rows):
            np.add.at(link_counts, rows, right.copies[columns])
            np.add.at(link_counts, len(left.ids) + columns, left.copies[rows])
            forest = union_links(*np.hstack([forest, [rows, len(left.ids) + columns]]))
    roots = ids.copy()
    linked = np.flatnonzero(link_counts)
    roots[forest[0]] = ids[forest[1]]
    return pa.record_batch(
        [ids[linked], roots[linked], link_counts[linked]], ["node", "parent", "links"]
    )


def _choose_tile_rows(vectors: DataFrame, dimension: int) -> int:
    num_tiles = math.sqrt(
        2 * _TILE_PAIRS_PER_TASK * get_shuffle_partitions(vectors.sparkSession)
    )
    return math.ceil(
        min(
            max(vectors.count() / num_tiles, MIN_TILE_ROWS),
            MAX_TILE_ELEMENTS / dimension,
        )
    )


def _compare_all_tiles(
    distinct_vectors: DataFrame,
    dimension: int,
    threshold: float,
    tile_rows: int,
    save: Save,
) -> DataFrame:
    axes = compute_principal_axes(distinct_vectors, dimension)

    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings)
        return pa.array(matrix / row_norms(matrix) @ axes[:, 0])

    def compare_tile_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["lefts"], batch["rights"]):
                yield _compare_tiles(
                    _Tile(left.values, axes), _Tile(right.values, axes), threshold
                )

    projected = save(
        distinct_vectors.withColumn(
            "lead", arrow_udf(project_onto_first_axis, "double")("embedding")
        )
    )
    ranked = running_totals(projected, ["lead", "node"], {"rank": lit(1)})
    tiles = ranked.groupBy(expr(f"(rank - 1) div {tile_rows}").alias("tile")).agg(
        F.min("lead").alias("low"),
        F.max("lead").alias("high"),
        sort_array(collect_list(struct("node", "copies", "embedding"))).alias(
            "members"
        ),
    )
    tiles = save(tiles)

    # Bounds the distance between linked unit vectors, along any axis too. The global window has only two rows per tile.
    max_distance = math.sqrt(2 - 2 * threshold) + _MARGIN
    starts = tiles.select("tile", col("low").alias("at"), col("tile").alias("opened"))
    ends = tiles.select(
        "tile", (col("high") + max_distance).alias("at"), lit(None).alias("opened")
    )
    tile_ranges = (
        starts.union(ends)
        .withColumn("last", F.max("opened").over(Window.orderBy("at")))
        .filter("opened IS NULL")
    )
    num_partitions = get_shuffle_partitions(distinct_vectors.sparkSession)
    pairs = (
        tile_ranges.repartition(num_partitions, "tile")
        .select("tile", explode(sequence("tile", "last")))
        .toDF("left", "right")
    )
    for side in ("left", "right"):
        pairs = pairs.repartition(num_partitions, side).join(
            tiles.select("tile", "members").toDF(side, f"{side}s"), side
        )
    return save(
        pairs.select("lefts", "rights").mapInArrow(
            compare_tile_pairs, "node long, parent long, links long"
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, *, tile_rows: int | None = None
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (smallest connected id) and ``kept`` (true for that id) per ``vec_id``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    Identical vectors are always linked and are compared once. Vectors that are null, zero, not of the most common
    dimension or contain a null or non-finite element get no links. Null ids are dropped and rows are deduplicated
    by id (see ``deduplicate_by_id``). Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1 or (tile_rows is not None and tile_rows < 1):
        raise ValueError("The threshold must be a cosine, and tiles must hold a row")
    vectors = select_vectors(embeddings)
    dimension = most_common_dimension(vectors) or 1
    with steps(embeddings.sparkSession) as save:
        valid_vectors = save(filter_valid_vectors(vectors, dimension))
        distinct_vectors = save(
            valid_vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            )
        )
        tile_rows = tile_rows or _choose_tile_rows(distinct_vectors, dimension)
        matches = _compare_all_tiles(
            distinct_vectors, dimension, threshold, tile_rows, save
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_roots(
            distinct_vectors.join(link_counts, "node", "left"),
            "node",
            connected_components(matches.drop("links"), save),
        )
        components = components.select(
            "embedding", expr("coalesce(links, 0) + copies - 1 AS n_links"), "root"
        )
        linked = keep(
            skew_safe_join(
                valid_vectors, components.filter("n_links > 0"), ["embedding"]
            ).drop("embedding")
        )
    component_id = coalesce("root", "vec_id")
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )
