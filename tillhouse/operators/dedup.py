"""Deterministic deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from tillhouse.operators.sizing import repartition_by_size


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column. Strings sort by code point."""
    return [col(name).asc_nulls_last() for name in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1 in ``rank_column``. Null keys are treated as equal.

    When ``n`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so even a heavily skewed key shuffles only ``n`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def dedup(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] | None = None,
    *,
    few_repeats: bool = False,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, which defaults to the non-key columns in ascending order.

    ``dropDuplicates`` is nondeterministic: the row it keeps depends on partitioning and retries.

    Removing duplicates before the shuffle makes each task sort its entire input, which is many times its size on
    disk. Set ``few_repeats`` when duplicates are too rare to justify that cost: rows are then shuffled unsorted
    and sorted only once, with a partition count that scales with the input file size.
    """
    if few_repeats:
        df = repartition_by_size(df, keys)
    if order_by is None:
        order_by = ascending_nulls_last(
            [name for name in df.columns if name not in keys] or keys
        )
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
