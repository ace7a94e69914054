"""Aggregates and ratios with consistent null handling across all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 for an empty or all-null group."""
    return coalesce(F.sum(value), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; return null if ``denominator`` is null or 0."""
    return try_divide(numerator, denominator)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, counting null as one. Cheaper than a distinct count."""
    non_null_count = count(value)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(value) != F.max(value))
    )
