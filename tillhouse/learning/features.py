"""Feature preprocessing shared by the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)


def log_scale(amount: Column | str) -> Column:
    """Apply ln(1 + amount) to compress long tails. Negative and null amounts are treated as 0."""
    return log1p(greatest(amount, lit(0)))


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Nulls and constant features become 0."""
    stats = df.agg(
        *[
            struct(avg(value), stddev_pop(value), F.min(value) < F.max(value)).alias(
                name
            )
            for name, value in features.items()
        ]
    ).first()
    scaled = {}
    for (name, value), (mean, stddev, has_variance) in zip(
        features.items(), stats, strict=True
    ):
        scaled[name] = (
            coalesce((value - mean) / stddev, lit(0.0))
            if has_variance and stddev
            else lit(0.0)
        )
    return scaled
