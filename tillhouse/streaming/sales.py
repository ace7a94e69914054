"""Streaming sales aggregates. Each micro-batch updates only the affected date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.dates import hour_start, utc_date_sql
from tillhouse.functions.measures import total
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.gold import price_raw_lines
from tillhouse.model.layers import DIM_CUSTOMERS, DIM_PRODUCTS, GOLD, OPS_LAYER
from tillhouse.model.shop import open_shop
from tillhouse.model.silver import order_item_rules
from tillhouse.operators.joins import (
    COPIES_COLUMN,
    Dimension,
    weighted_star_join,
    weighted_sum,
)
from tillhouse.plans.fact_loads import merge_lines
from tillhouse.plans.tables import build_table
from tillhouse.plans.upkeep import (
    sync_derived_partitions,
    intersect_keys,
    split_by_keys,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import workspace
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.replay import landing_order, replay
from tillhouse.streaming.runner import run


def append_new_lines(table: Table, lines: DataFrame) -> None:
    """Append distinct raw lines that have an order timestamp and are not already in the table.

    Exact duplicates share a timestamp, so only the batch's date partitions are checked. A single range
    repartition on that timestamp both co-locates duplicates and clusters the lines by date.
    """
    ordered_at = order_item_rules()["order_ts"].alias("ordered_at")
    incoming_df = lines.select(*ORDER_ITEMS.fields, ordered_at)

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset=["ordered_at"])
            .repartitionByRange("ordered_at", "order_id")
            .distinct()
        )

    if not table.exists():
        table.replace(
            deduplicate(incoming_df),
            partition_by=utc_date_sql("ordered_at"),
            clustered=True,
        )
        return
    with workspace(table.spark) as materialize:
        existing_df = table.read(table.partitions_of(incoming_df)).select(
            *ORDER_ITEMS.fields
        )
        matched_keys_df = materialize(
            intersect_keys(existing_df, lines, ORDER_ITEMS.keys)
        )
        _, new_df = split_by_keys(
            incoming_df, materialize(split_by_keys(existing_df, matched_keys_df)[0])
        )
        table.append(deduplicate(new_df), clustered=True)


def hourly_sales(raw_lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and net sales by UTC order hour and channel."""
    return (
        price_raw_lines(raw_lines)
        .groupBy(hour_start("transaction_ts").alias("hour_start"), "channel")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("net_amount_sgd").alias("net_sgd"),
        )
    )


def maintain_hourly_sales(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Update and return ``hourly_sales``, counting exact duplicates once. The streaming query is stateless."""
    sales_table = warehouse.table(GOLD, "hourly_sales")
    lines_table = warehouse.table(OPS_LAYER, "hourly_sales_lines")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_lines(lines_table, batch_df)
        sync_derived_partitions(
            sales_table, lines_table, hourly_sales, utc_date_sql("hour_start")
        )

    run(lines.writeStream.foreachBatch(process_batch), sales_table, every)
    return sales_table.read()


def category_region_sales(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate line count and net sales by date, category and region.

    Lines with no date, or with no matching product or customer, are excluded.
    """
    dimensions = [
        Dimension("product", products, "product_id", ["category_name"]),
        Dimension("customer", customers, "customer_id", ["region"]),
    ]
    return (
        weighted_star_join(fact.dropna(subset=["transaction_date"]), dimensions)
        .groupBy("transaction_date", "category_name", "region")
        .agg(
            F.sum(COPIES_COLUMN).alias("line_count"),
            weighted_sum("net_amount_sgd").alias("net_sgd"),
        )
    )


def maintain_category_region_sales(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Update ``category_region_sales`` from raw order lines and the stored dimensions, and return it.

    The job stores each deduplicated line with its date and amount. When a resent line supersedes a stored one,
    the dates of both are re-aggregated, which retracts the old amount even if the line moved to another group.
    """
    sales_table = warehouse.table(GOLD, "category_region_sales")
    lines_table = warehouse.table(OPS_LAYER, "category_region_lines")
    dimensions = [
        warehouse.table(GOLD, DIM_PRODUCTS),
        warehouse.table(GOLD, DIM_CUSTOMERS),
    ]
    partition_expr = "int(replace(string(transaction_date), '-'))"

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_lines(
            lines_table,
            batch_df,
            latest_wins=False,
            columns=["transaction_date", "net_amount_sgd"],
        )
        sync_derived_partitions(
            sales_table, lines_table, category_region_sales, partition_expr, dimensions
        )

    run(
        lines.select(*ORDER_ITEMS.fields).writeStream.foreachBatch(process_batch),
        sales_table,
        every,
    )
    return sales_table.read()


def stream_hourly_sales(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the order feed through ``maintain_hourly_sales``."""
    warehouse = Warehouse.temporary(spark)
    history_df = open_shop(spark, shop_dir).raw(ORDER_ITEMS)
    return replay(
        history_df,
        landing_order(),
        lambda lines: maintain_hourly_sales(lines, warehouse),
    )


def stream_category_region_sales(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Build both dimension tables, then replay the order feed through ``maintain_category_region_sales``."""
    shop = open_shop(spark, shop_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda name: build_table(shop, warehouse, name),
        [DIM_PRODUCTS, DIM_CUSTOMERS],
    )
    history_df = shop.raw(ORDER_ITEMS)
    return replay(
        history_df,
        landing_order(),
        lambda lines: maintain_category_region_sales(lines, warehouse),
    )
