"""Materialization of intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.sources.storage import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise TillhouseError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return Folder(spark, sc.getCheckpointDir())


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory scoped to the Spark application's lifetime, and return its URI."""
    return _shared_folder(spark).new_session_folder(f"tillhouse-{purpose}").uri


def _write_and_read_back(
    spark: SparkSession, folder: str, rows: DataFrame
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet and reading them back.

    This truncates the lineage, survives executor loss, enables downstream column pruning, and
    gives Spark accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    return _write_and_read_back(
        rows.sparkSession, scratch_folder(rows.sparkSession, "step"), rows
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose output files are deleted when the context exits."""
    with _shared_folder(spark).temporary_folder("tillhouse-work") as folder:
        yield partial(_write_and_read_back, spark, folder.uri)
