"""Lineage columns that record each row's source file and ingestion time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

SOURCE_FILE = "_source_file"
INGESTED_AT = "ingested_at"


def with_source_file(df: DataFrame, col_name: str) -> DataFrame:
    """Add the full path of each row's source file. ``df`` must come directly from a file scan."""
    return df.withColumn(col_name, col("_metadata.file_path"))


def with_timestamp(
    df: DataFrame, col_name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a constant column set to ``timestamp``, defaulting to the query start time."""
    return df.withColumn(
        col_name, current_timestamp() if timestamp is None else lit(timestamp)
    )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``_source_file`` and ``ingested_at`` to a file scan."""
    return with_timestamp(with_source_file(df, SOURCE_FILE), INGESTED_AT)


def with_row_id(df: DataFrame, col_name: str) -> DataFrame:
    """Add a random UUID to each row. The ids are only stable once the DataFrame is written to storage."""
    return df.withColumn(col_name, expr("uuid()"))
