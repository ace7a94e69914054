"""Lookup DataFrames built from in-memory values, such as a region list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local relation from ``rows``. Using Arrow avoids Python workers and gives Spark a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _flatten(mapping: Mapping[Any, Any]) -> Iterator[tuple[Any, ...]]:
    for key, value in mapping.items():
        child_rows = _flatten(value) if isinstance(value, Mapping) else [(value,)]
        yield from ((key, *child_row) for child_row in child_rows)


def lookup_table(
    spark: SparkSession, mapping: Mapping[Any, Any], schema: str
) -> DataFrame:
    """Convert a flat or nested mapping to a lookup DataFrame with one column per key level, then the value."""
    return literal_table(spark, _flatten(mapping), schema)
