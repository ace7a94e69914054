"""Helpers for validating (vec_id, embedding) tables and processing them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, size, struct

from tillhouse.llm.frames import deduplicate_by_id


def select_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, deduplicated by id."""
    projected = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )
    return deduplicate_by_id(projected, "vec_id", "embedding")


def _is_finite_nonzero() -> Column:
    all_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return all_finite & exists("embedding", lambda value: value != 0)


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common dimension of the finite, nonzero vectors (the larger on a tie), or 0 if there are none."""
    dimension_counts = (
        vectors.filter(_is_finite_nonzero())
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    return (
        dimension_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )


def filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Keep rows whose vector has the given dimension, is nonzero and has no null or non-finite component."""
    return vectors.filter((size("embedding") == dimension) & _is_finite_nonzero())


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a float64 matrix with one row per vector."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each nonzero row as a column vector. Rows are scaled first to avoid overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    return max_abs * np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of the given row pairs. Unlike in a matrix product, identical pairs round identically."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max((1 << 18) // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products
