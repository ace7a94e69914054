"""Data profiling and key checks that return DataFrames instead of printing results."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.operators.stacking import stack
from tillhouse.sources.catalog import quoted
from tillhouse.sources.lookups import literal_table


def row_counts(
    dataframes: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each named DataFrame."""
    return stack(
        {
            name: df.agg(count("*").alias("row_count"))
            for name, df in dataframes.items()
        },
        label_column,
    )


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which any of ``columns`` is null."""
    return df.filter(reduce(operator.or_, [col(name).isNull() for name in columns]))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``null_count``, computed in a single pass."""
    counts_df = df.agg(*[count_if(col(name).isNull()).alias(name) for name in columns])
    return counts_df.unpivot([], list(columns), "column_name", "null_count")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct value (``label``) in the given string columns, including null."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "label")
    return unpivoted_df.groupBy("column_name", "label").agg(
        count("*").alias("row_count")
    )


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return key_counts(df, keys).filter(col("row_count") > 1)


def summarize_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether ``keys`` are unique, with duplicate key and row counts."""
    is_duplicate = col("row_count") > 1
    return key_counts(df, keys).agg(
        lit(" + ".join(keys)).alias("key_columns"),
        total("row_count").alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(is_duplicate).alias("duplicate_keys"),
        total(when(is_duplicate, col("row_count"))).alias("duplicate_rows"),
        (count_if(is_duplicate) == 0).alias("is_unique"),
    )


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = col(quoted(name))
    if dtype in ("float", "double"):
        value = when(value == 0, 0.0).otherwise(value)
    elif dtype == "timestamp":
        value = unix_micros(value)
    return value.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count, null count, exact distinct count and maximum string length.

    All columns share one scan and one shuffle of (position, value) pairs. A ``count_distinct`` per
    column would instead shuffle a full-width row for every cell.
    """
    columns = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    cells = [
        struct(
            lit(position).alias("position"),
            _to_canonical_string(name, dtype).alias("value"),
        )
        for name, position, dtype in columns
    ]
    stats_df = (
        key_counts(df.select(inline(array(*cells))), ["position", "value"])
        .groupBy("position")
        .agg(
            F.sum("row_count").alias("row_count"),
            total(when(col("value").isNull(), col("row_count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    schema_df = literal_table(
        df.sparkSession, columns, "column_name string, position int, data_type string"
    )
    return schema_df.join(stats_df, "position", "left").select(
        *schema_df.columns,
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(col("data_type") == "string", col("max_length")).alias("max_length"),
    )
