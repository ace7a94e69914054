"""Ingest CSV feeds into bronze tables without cleaning, with lineage on every row."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.model.feeds import DIMENSION_FEEDS, ORDER_ITEMS, Feed, FeedSource
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import BRONZE, bronze_name
from tillhouse.model.shop import Extract
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.stacking import stack
from tillhouse.plans.upkeep import refresh_distinct_values
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Table, Warehouse

_ORDER_PARTITION = "landed_on"


def load_bronze(
    source: FeedSource,
    warehouse: Warehouse,
    feed: Feed,
    properties: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite a feed's bronze table with its full export and return the stored rows."""
    return warehouse.table(BRONZE, bronze_name(feed)).replace(
        feed.as_bronze(source.export(feed)),
        partition_by=_ORDER_PARTITION if feed is ORDER_ITEMS else None,
        # All rows in a landed file have the same landing date, so they are already clustered by partition.
        clustered=isinstance(source, Landing),
        merge_schema=True,
        properties=properties,
    )


def bronze_orders_table(warehouse: Warehouse) -> Table:
    """Return the bronze table of raw order lines."""
    return warehouse.table(BRONZE, bronze_name(ORDER_ITEMS))


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return (file_name, loaded_at) for every order file ingested into bronze by any job."""
    columns = ["file_name", col("ingest_timestamp").alias("loaded_at")]
    return refresh_distinct_values(bronze_orders_table(warehouse), "files", columns)


def append_orders(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append order lines with lineage to bronze, skipping files that were already ingested."""
    table = bronze_orders_table(warehouse)
    bronze_df = ORDER_ITEMS.as_bronze(lines)
    if table.exists():
        new_df = skew_safe_join(
            bronze_df,
            loaded_files(warehouse).select("file_name"),
            ["file_name"],
            "left_anti",
        )
        # All rows in a landed file have the same landing date, so they are already clustered by partition.
        table.append(new_df, clustered=True)
    else:
        table.replace(bronze_df, partition_by=_ORDER_PARTITION)


def bronze_dimensions_load(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load the five dimension feeds from CSV files and return all stored rows, labeled by feed."""
    landing = unpack(
        Extract(spark, extract_dir), Landing.temporary(spark), DIMENSION_FEEDS
    )
    warehouse = Warehouse.temporary(spark)

    def load_dimension(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, load_bronze(landing, warehouse, feed).select(*feed.fields)

    return stack(dict(run_concurrently(spark, load_dimension, DIMENSION_FEEDS)), "feed")


def bronze_order_items_load(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load order lines from one CSV folder per landing date, keeping all fields as strings and adding lineage."""
    landing = unpack(
        Extract(spark, extract_dir),
        Landing.temporary(spark),
        [ORDER_ITEMS],
        by_day=True,
    )
    return load_bronze(landing, Warehouse.temporary(spark), ORDER_ITEMS)
