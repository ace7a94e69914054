"""Deterministic, hash-based sampling of whole groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic number uniformly distributed over [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _DOUBLE_BITS) / float(
        1 << _DOUBLE_BITS
    )


def sample_groups(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for about ``fraction`` of the non-null keys. This is a filter, so it needs no shuffle."""
    return df.filter(col(key).isNotNull() & (draw(seed, key) < fraction))
