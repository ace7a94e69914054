"""DataFrame helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, to_json

from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize, workspace

Save = Callable[[DataFrame], DataFrame]

BYTES_PER_WORD = 6
_STEP_SETTINGS = {
    # A materialized step no longer needs its shuffle files. By default they remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Executors and Python workers both hold a batch off-heap, and tasks only process a few megabytes at a time anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _with_cleanup(save: Save) -> Save:
    def save_with_cleanup(rows: DataFrame) -> DataFrame:
        with overridden(rows.sparkSession, _STEP_SETTINGS):
            return save(rows)

    return save_with_cleanup


@contextmanager
def steps(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that materializes intermediate results in shared scratch storage until the context exits."""
    with workspace(spark) as save:
        yield _with_cleanup(save)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a result in shared scratch storage for the lifetime of the Spark application."""
    return _with_cleanup(materialize)(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with an operator's own."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def estimate_word_count(docs: DataFrame) -> float:
    """Estimate the total word count. Used only to size buckets, so it does not affect results."""
    total_bytes, num_docs = docs.agg(F.sum(octet_length("text")), count("*")).first()
    return (total_bytes or 0) / BYTES_PER_WORD + num_docs


def deduplicate_by_id(rows: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by ``order_col`` with nulls last.

    Checks for duplicates first, to avoid shuffling the full table when its ids are already unique.
    """
    rows = rows.filter(col(id_col).isNotNull())
    if rows.groupBy(id_col).count().filter("count > 1").count() == 0:
        return rows
    order_by = [col("row")[order_col].asc_nulls_last(), to_json("row")]
    row_number = F.row_number().over(
        Window.partitionBy(col("row")[id_col]).orderBy(*order_by)
    )
    return (
        wrap_columns(rows)
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def wrap_columns(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(struct("*").alias("row"), *extra_cols)


def unwrap_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``wrap_columns`` and add result columns, replacing any existing columns of the same name."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
