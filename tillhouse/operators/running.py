"""Running totals and exact medians for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be unique within a group, and measures must be non-null. A plain window would sort
    each group, or the whole table, in one task. Instead, the rows are range-partitioned, each partition
    is summed independently, and only the partition totals are combined in a single task.
    """
    # Materialize because range boundaries are sampled and both passes must see the same partitioning.
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by)
    offsets = ranged_df.groupBy(*partition_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets = offsets.select(
        *partition_keys,
        *[
            (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                f"_before_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = ranged_df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
    )
    return (
        skew_safe_join(partial_sums, offsets, partition_keys, null_safe=True)
        .withColumns({name: col(name) + col(f"_before_{name}") for name in measures})
        .drop("_range", *[f"_before_{name}" for name in measures])
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each key's non-null ``row_count`` n and exact ``median``, the value at sorted position ceil(n / 2)."""
    histogram = (
        df.dropna(subset=[value_column])
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_rows"))
    )
    cumulative_df = running_totals(
        histogram, [value_column], {"_seen": col("_rows")}, keys
    )
    running_count = col("_seen")
    row_count = col("_seen_total")
    medians = cumulative_df.filter(
        (running_count * 2 >= row_count)
        & ((running_count - col("_rows")) * 2 < row_count)
    )
    return medians.select(
        *keys, col(value_column).alias("median"), row_count.alias("row_count")
    )
