"""Equi-joins that tolerate heavily skewed join keys.

These joins use no broadcast hints. Spark broadcasts a side that it knows to be under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.measures import total
from tillhouse.operators.sizing import stored_bytes

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

COPIES_COLUMN = "copies"
# Maximum on-disk dimension size per task for a shuffled hash join, whose hash table cannot spill.
HASHED_BYTES_PER_TASK = 16 * 2**20


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns so that adaptive query execution (AQE) can always split a hot key in ``left``.

    AQE only splits a skewed join that has its own shuffles. It skips the optimization when one side is
    aggregated on the join key, or when the next step groups by that key, because the shuffle is then
    shared. Adding the hash of the keys to the join condition prevents this without changing the result.

    Returns the columns of ``left`` followed by the non-key columns of ``right``. Null keys match each
    other only if ``null_safe`` is set.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [xxhash64(*keys) == xxhash64(*right_keys.values())]
    for key, right_key in right_keys.items():
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key} must have the same type on both sides")
        conditions.append(
            col(key).eqNullSafe(col(right_key))
            if null_safe
            else col(key) == col(right_key)
        )
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a left join that also tolerates skewed keys in ``right``.

    Spark can split the right side only in an inner join, so ``right`` is padded with a null row for each missing
    key and then inner-joined without losing rows. ``keys_from`` is a cheaper DataFrame with all keys of ``left``.
    """
    right = right.dropna(subset=list(keys))
    left_keys = (left if keys_from is None else keys_from).select(*keys).distinct()
    missing_keys = left_keys.join(
        right.select(*keys).distinct(), list(keys), "left_anti"
    )
    return skew_safe_join(
        left,
        right.unionByName(missing_keys, allowMissingColumns=True),
        keys,
        null_safe=True,
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], day: str, name: str
) -> DataFrame:
    """Add the latest matching ``right`` row on or before each ``left`` row's ``day``, as the struct ``name``.

    ``right`` must be unique per key and day. Only the distinct keys and days of ``left`` enter the window, so its
    size depends on the number of days rather than a key's row count. Null keys and days never match.
    """
    join_keys = [*keys, day]
    versions = right.dropna(subset=join_keys).select(
        *join_keys, struct(*right.columns).alias(name)
    )
    timeline = versions.unionByName(
        left.select(*join_keys).distinct(), allowMissingColumns=True
    )
    latest = last(name, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(day))
    lookup_df = timeline.withColumns(
        {"_is_asked": col(name).isNull(), "_latest": latest}
    ).filter("_is_asked")
    return skew_safe_join(
        left,
        lookup_df.select(*join_keys, col("_latest").alias(name)),
        join_keys,
        "left",
    )


def enrich(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Left-join a lookup table. ``defaults`` apply to both unmatched rows and null values."""
    joined_df = skew_safe_join(rows, lookup_df, keys, "left")
    return joined_df.fillna(dict(defaults)) if defaults else joined_df


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension: its table, its join key to the fact table, and the attributes to select.

    ``unique`` declares that the key has no duplicates, which skips dimension-side skew handling. Results are the same.
    """

    name: str
    rows: DataFrame
    key: str
    attributes: Sequence[str] = ()
    unique: bool = False


def star_join(
    fact: DataFrame, dimensions: Sequence[Dimension], *, keep_orphans: bool = False
) -> DataFrame:
    """Join dimension attributes onto the fact rows. Duplicate dimension keys cause fan-out.

    Rows with no match in a dimension are dropped unless ``keep_orphans`` is set, in which case a
    ``has_<name>`` column per dimension indicates whether the row matched.
    """
    joined_df = fact
    # Each shuffle includes all previously joined attributes, so join narrow dimensions first and unique ones last.
    for dimension in sorted(
        dimensions, key=lambda dim: (dim.unique, len(dim.attributes))
    ):
        dim_df = dimension.rows.select(
            dimension.key,
            *dimension.attributes,
            lit(True).alias(f"has_{dimension.name}"),
        )
        keys = [dimension.key]
        if keep_orphans and not dimension.unique:
            joined_df = skew_safe_left_join(joined_df, dim_df, keys, fact)
        else:
            joined_df = skew_safe_join(
                joined_df, dim_df, keys, "left" if keep_orphans else "inner"
            )
    attributes = [name for dimension in dimensions for name in dimension.attributes]
    flags = (
        [f"has_{dimension.name}" for dimension in dimensions] if keep_orphans else []
    )
    return joined_df.select(
        *fact.columns,
        *attributes,
        *[col(name).isNotNull().alias(name) for name in flags],
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def with_hash_join_hint(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Hint a shuffled hash join for a dimension too large to broadcast but smaller than the fact, if it fits in memory.

    The fact rows are then streamed. A sort-merge join would sort them, with all rows for a hot key in one task.
    """
    size = stored_bytes(dimension)
    num_partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max(
        _broadcast_threshold(fact), 0
    ) < size <= num_partitions * HASHED_BYTES_PER_TASK and size < stored_bytes(fact):
        return dimension.hint("shuffle_hash")
    return dimension


def weighted_star_join(
    fact: DataFrame, dimensions: Sequence[Dimension], *, keep_orphans: bool = False
) -> DataFrame:
    """Like ``star_join``, but emit each row the join would duplicate once, with its multiplicity in ``copies``.

    Each dimension is pre-aggregated by its key and selected attributes. Weighting by ``copies`` gives
    the same totals as the plain join, without the row explosion from keys duplicated on both sides.
    Orphans, if kept, have 0 copies.
    """
    joined_df = fact.withColumn(COPIES_COLUMN, lit(1).cast("bigint"))
    for dimension in dimensions:
        dim_df = dimension.rows.groupBy(dimension.key, *dimension.attributes).agg(
            count("*").alias("_repeats")
        )
        dim_df = with_hash_join_hint(dim_df, fact)
        joined_df = (
            skew_safe_join(
                joined_df, dim_df, [dimension.key], "left" if keep_orphans else "inner"
            )
            .withColumn(
                COPIES_COLUMN, col(COPIES_COLUMN) * coalesce("_repeats", lit(0))
            )
            .drop("_repeats")
        )
    return joined_df


def weighted_sum(column: str, where: Column | None = None) -> Column:
    """Sum a column of ``weighted_star_join`` output, weighted to match the plain join. Nulls count as 0."""
    weighted = col(column) * col(COPIES_COLUMN)
    return total(weighted if where is None else when(where, weighted))
