"""Streaming ingestion of order lines: append to bronze and merge into the gold fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.gold import FACT_COLUMNS
from tillhouse.model.landing import Landing
from tillhouse.model.layers import FACT, GOLD
from tillhouse.model.shop import open_shop
from tillhouse.plans.bronze import append_orders, bronze_orders_table
from tillhouse.plans.fact_loads import merge_lines
from tillhouse.plans.orders import propagate_orders, check_fact_derived_from_silver
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.replay import landing_order, replay, split_by_arrival
from tillhouse.streaming.runner import run


def append_to_bronze(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Append a stream of order lines with lineage to bronze, and return the table.

    Existing rows are kept. Each file is ingested once, even if a batch is replayed or a full load already included it.
    """
    table = bronze_orders_table(warehouse)
    run(
        lines.writeStream.foreachBatch(
            lambda batch_df, _: append_orders(batch_df, warehouse)
        ),
        table,
        every,
    )
    return table.read()


def maintain_orders(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Like ``append_to_bronze``, but also propagate each batch through silver to gold, and return the fact table."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_orders(batch_df, warehouse)
        propagate_orders(warehouse)

    check_fact_derived_from_silver(warehouse)
    run(
        lines.writeStream.foreachBatch(process_batch),
        bronze_orders_table(warehouse),
        every,
    )
    propagate_orders(warehouse)
    return warehouse.table(GOLD, FACT).read()


def maintain_fact(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Merge a stream of raw order lines into a standalone fact table, and return the table.

    Lines are deduplicated with the same precedence as the batch build, so the merge is idempotent and
    independent of arrival order, and the query needs no streaming state.
    """
    table = warehouse.table(GOLD, FACT)
    writer = lines.select(*ORDER_ITEMS.fields).writeStream
    run(
        writer.foreachBatch(
            lambda batch_df, _: merge_lines(table, batch_df, latest_wins=False)
        ),
        table,
        every,
    )
    return table.read().select(*FACT_COLUMNS)


def stream_bronze_order_items(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the order feed into bronze as CSV batches, stopping and resuming the stream between them."""
    landing = Landing.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    for index, batch_df in enumerate(
        split_by_arrival(open_shop(spark, shop_dir).raw(ORDER_ITEMS), landing_order())
    ):
        landing.deliver(
            ORDER_ITEMS,
            batch_df.drop("landed_on"),
            f"{landing.export_path(ORDER_ITEMS)}/{index}",
        )
        bronze_df = append_to_bronze(landing.order_stream(), warehouse)
    return bronze_df.drop("landed_on")


def stream_gold_fact(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the order feed through ``maintain_fact``; the result equals the batch-built fact table."""
    warehouse = Warehouse.temporary(spark)
    history_df = open_shop(spark, shop_dir).raw(ORDER_ITEMS)
    return replay(
        history_df, landing_order(), lambda lines: maintain_fact(lines, warehouse)
    )
