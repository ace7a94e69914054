"""Replay historical data through a streaming job to backfill its table or test a change."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_date

from tillhouse.sources.scratch import scratch_folder

NUM_DELIVERIES = 3


def split_by_arrival(
    df: DataFrame, arrival: Column, num_batches: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Split ``df`` into batches covering equal ranges of ``arrival``, a non-null integer column, oldest first."""
    first, last = df.agg(
        coalesce(F.min(arrival), lit(0)), coalesce(F.max(arrival), lit(0))
    ).first()
    bounds = [
        first + (last + 1 - first) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return (
        df.filter((arrival >= lower) & (arrival < upper))
        for lower, upper in zip(bounds, bounds[1:])
    )


def landing_order() -> Column:
    """Return the landing date in epoch days, which orders raw order lines by arrival."""
    return unix_date("landed_on")


def replay(
    df: DataFrame, arrival: Column, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write ``df`` to a file stream source in batches, run ``job`` after each, and return its last result.

    The job stops when it has caught up and resumes from its checkpoint, as it would on a schedule.
    """
    spark = df.sparkSession
    source_dir = scratch_folder(spark, "inbox")
    for index, batch_df in enumerate(split_by_arrival(df, arrival)):
        batch_df.write.parquet(f"{source_dir}/{index}")
        result_df = job(
            spark.readStream.schema(df.schema).parquet(
                source_dir, recursiveFileLookup=True
            )
        )
    return result_df
