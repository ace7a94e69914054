"""SCD Type 2 customer history, which the bronze upsert does not retain, and point-in-time joins to sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillhouse.model.feeds import CUSTOMERS, EXPORT_BATCH, Feed
from tillhouse.model.gold import dim_customers
from tillhouse.model.layers import SILVER
from tillhouse.model.shop import Extract
from tillhouse.operators.dedup import dedup
from tillhouse.operators.joins import enrich
from tillhouse.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_history"
# Arrival dates of the customer batches, starting with batch 1.
BATCH_DAYS = (date(2024, 12, 16), date(2025, 3, 3), date(2025, 5, 19), date(2025, 9, 1))


def versions(export: DataFrame, updates: DataFrame, feed: Feed) -> DataFrame:
    """Build the SCD Type 2 history of a dimension feed, collapsing consecutive batches with unchanged values.

    Rows with a null key are ignored. The input is first deduplicated by key and batch, so a window partition
    never has more rows than there are batches.
    """
    batches = export.withColumn("batch_no", lit(EXPORT_BATCH)).unionByName(updates)
    deduplicated = dedup(
        batches.dropna(subset=list(feed.keys)), [*feed.keys, "batch_no"]
    )
    window = Window.partitionBy(*feed.keys).orderBy("batch_no")
    payload = struct(*feed.payload)
    changes = deduplicated.withColumn(
        "_opens", ~payload.eqNullSafe(lag(payload).over(window))
    ).filter("_opens")
    next_batch = lead("batch_no").over(window)
    return changes.select(
        *feed.keys,
        row_number().over(window).alias("version"),
        *feed.payload,
        col("batch_no").alias("valid_from_batch"),
        next_batch.alias("valid_to_batch"),
        next_batch.isNull().alias("is_current"),
    )


def customer_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Store and return each customer's versions, with the batch range in which each was valid."""
    extract = Extract(spark, extract_dir)
    history = versions(extract.raw(CUSTOMERS), extract.updates(CUSTOMERS), CUSTOMERS)
    return Warehouse.temporary(spark).table(SILVER, HISTORY_TABLE).replace(history)


def with_customer_versions(
    lines: DataFrame, history: DataFrame, batch_days: Sequence[date]
) -> DataFrame:
    """Add the customer's version, country, state and region as of the order date, plus ``current_region``, to fact rows.

    A customer has at most one version per batch, so all versions fit in one array and the join neither drops
    nor duplicates lines.
    """
    sorted_versions = sort_array(
        collect_list(
            struct("valid_from_batch", "version", "country", "state", "region")
        )
    )
    customer_versions = (
        dim_customers(history)
        .groupBy("customer_id")
        .agg(sorted_versions.alias("versions"))
    )
    order_date = col("transaction_date")
    as_of_batch = sum(
        ((order_date >= batch_day).cast("int") for batch_day in batch_days),
        when(order_date.isNotNull(), EXPORT_BATCH),
    )
    as_of_version = try_element_at(
        F.filter(
            "versions", lambda version: version["valid_from_batch"] <= as_of_batch
        ),
        lit(-1),
    )
    return (
        enrich(lines, customer_versions, ["customer_id"])
        .withColumn("valid", as_of_version)
        .select(
            *lines.columns,
            *[f"valid.{name}" for name in ("version", "country", "state", "region")],
            try_element_at("versions", lit(-1))["region"].alias("current_region"),
        )
    )


def fact_customer_as_of(
    spark: SparkSession, extract_dir: str, batch_days: Sequence[date] = BATCH_DAYS
) -> DataFrame:
    """Join each order line to the customer's location as of the order date, so later moves do not affect past sales."""
    extract = Extract(spark, extract_dir)
    lines = extract.fact().select(
        "transaction_id", "seq_no", "transaction_date", "customer_id", "net_amount_sgd"
    )
    history = versions(extract.raw(CUSTOMERS), extract.updates(CUSTOMERS), CUSTOMERS)
    return with_customer_versions(lines, history, batch_days)
