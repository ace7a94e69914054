"""Scale shuffle partition counts with input size to bound the data per task. Query results are unaffected."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import Folder

# Half a million order lines take about 8 MB as Parquet, and twenty times that in a sort.
ROWS_PER_TASK = 500_000
STORED_BYTES_PER_TASK = 8 * 2**20
# The targets above define one size unit. A task may take up to this many units if that avoids a shuffle sort.
MAX_SIZE_UNITS = 4

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def _file_sizes(rows: DataFrame) -> dict[tuple[Folder, str], int]:
    names_by_folder = defaultdict(set)
    for uri in rows.inputFiles():
        folder, _, name = unquote(uri).rpartition("/")
        names_by_folder[folder].add(name)
    input_files = {
        Folder(rows.sparkSession, f"{folder}/"): names
        for folder, names in names_by_folder.items()
    }
    return {
        (folder, name): size
        for folder, names in input_files.items()
        for name, size in folder.sizes_of(names).items()
    }


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Lists their folders without triggering a Spark job."""
    return sum(_file_sizes(rows).values())


def estimate_tasks_from_files(rows: DataFrame) -> int:
    """Estimate from the input files how many tasks are needed to sort ``rows`` in memory.

    Highly compressible rows need just as much memory to sort, so the row count is also estimated,
    using the rows per byte of the largest Parquet file.
    """
    sizes = _file_sizes(rows)
    size_units = sum(sizes.values()) / STORED_BYTES_PER_TASK
    if parquet_sizes := {
        (folder, name): size
        for (folder, name), size in sizes.items()
        if size and name.endswith(".parquet")
    }:
        folder, name = max(parquet_sizes, key=parquet_sizes.get)
        size_units = max(
            size_units,
            folder.parquet_rows(name)
            * sum(parquet_sizes.values())
            / parquet_sizes[folder, name]
            / ROWS_PER_TASK,
        )
    return math.ceil(size_units)


def estimate_tasks_from_count(rows: DataFrame) -> int:
    """Estimate the task count by counting rows, for micro-batches or other inputs where file size is a poor guide."""
    return math.ceil(rows.count() / ROWS_PER_TASK)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def _choose_partition_count(spark: SparkSession, shares: int) -> int:
    # Above this partition count, map tasks buffer and sort rows instead of streaming them to shuffle files.
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    num_partitions = max(
        _get_shuffle_partitions(spark),
        min(shares, bypass_threshold),
        math.ceil(shares / MAX_SIZE_UNITS),
    )
    # Cap the session's setting at the threshold, unless the input is small enough to buffer or needs more partitions.
    return (
        min(num_partitions, bypass_threshold)
        if MAX_SIZE_UNITS < shares <= MAX_SIZE_UNITS * bypass_threshold
        else num_partitions
    )


def shuffle_settings_for(rows: DataFrame) -> dict[str, str]:
    """Return Spark settings that size every shuffle for ``rows``, for SQL that cannot use ``repartition_by_size``.

    AQE coalesces partitions and splits skewed join partitions by compressed size, and its defaults let a task sort
    many millions of narrow rows. These settings coalesce up to one size unit, and split partitions that exceed
    both one size unit and twice the median.
    """
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            _choose_partition_count(rows.sparkSession, estimate_tasks_from_files(rows))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(STORED_BYTES_PER_TASK),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            STORED_BYTES_PER_TASK
        ),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }


def repartition_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    shares: int | None = None,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Hash-partition by ``keys`` (range-partition if ``in_order``) into enough partitions for ``shares`` size units.

    ``shares`` defaults to ``estimate_tasks_from_files``. If the chosen partition count equals the session's
    setting, AQE may coalesce partitions.
    """
    num_partitions = _choose_partition_count(
        rows.sparkSession, estimate_tasks_from_files(rows) if shares is None else shares
    )
    repartition = rows.repartitionByRange if in_order else rows.repartition
    return (
        repartition(num_partitions, *keys)
        if num_partitions != _get_shuffle_partitions(rows.sparkSession)
        else repartition(*keys)
    )
