"""Streaming upserts into a customer dimension with exactly one current row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillhouse.model.feeds import CUSTOMERS, EXPORT_BATCH
from tillhouse.model.gold import dim_customers
from tillhouse.model.layers import GOLD
from tillhouse.model.shop import Extract
from tillhouse.model.silver import clean_customers
from tillhouse.operators.dedup import ascending_nulls_last
from tillhouse.plans.upkeep import MergeRule, upsert_by_rule
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import run

# Each batch rewrites only the buckets that contain changed customers. Aim for about 100 MB per bucket.
BUCKETS = 64


def merge_customers(table: Table, batch_df: DataFrame, buckets: int = BUCKETS) -> None:
    """Upsert raw customers, keeping the entire row with the highest ``batch_no`` for each customer.

    Ties are broken by the smallest raw values. The first merge fixes the table's number of hash ``buckets``.
    """
    # Cleaning fills in missing phone numbers, so break ties on a stored copy of the raw value.
    precedence = [
        desc("batch_no"),
        *ascending_nulls_last(["raw_phone", "country_code", "country", "state"]),
    ]
    cleaned_df = clean_customers(
        batch_df.select(*CUSTOMERS.fields, "batch_no", col("phone").alias("raw_phone"))
    )
    bucket = f"pmod(xxhash64(customer_id), {buckets})"
    rule = MergeRule(
        "latest customer batch",
        CUSTOMERS.keys,
        precedence,
        dim_customers,
        bucket,
        hidden=["raw_phone"],
    )
    upsert_by_rule(table, cleaned_df, rule)


def maintain_customers(
    export_df: DataFrame,
    updates_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Initialize the dimension from ``export_df`` if missing, upsert the ``updates_df`` stream, and return it."""
    table = warehouse.table(GOLD, "current_customers")
    if not table.exists():
        merge_customers(
            table, export_df.withColumn("batch_no", lit(EXPORT_BATCH)), buckets
        )
    run(
        updates_df.writeStream.foreachBatch(
            lambda batch_df, _: merge_customers(table, batch_df)
        ),
        table,
        every,
    )
    return table.read().select(*CUSTOMERS.fields, "region", "batch_no")


def stream_customer_upsert(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Replay the customer update batches through ``maintain_customers``."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.temporary(spark)
    return replay(
        extract.updates(CUSTOMERS),
        col("batch_no"),
        lambda updates_df: maintain_customers(
            extract.raw(CUSTOMERS), updates_df, warehouse
        ),
    )
