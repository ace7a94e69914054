"""Incrementally load new order files into bronze, silver and the fact table, matching a full refresh.

Each step processes the upstream changes since its last commit, so the next run completes an interrupted one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.errors import TableError
from tillhouse.functions.measures import total
from tillhouse.model.feeds import DIMENSION_FEEDS, ORDER_ITEMS
from tillhouse.model.gold import FACT_PARTITION, fact_order_items
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import FACT, GOLD, SILVER, SILVER_LINES
from tillhouse.model.shop import Extract, StoredShop
from tillhouse.model.silver import clean_order_items, order_item_rules
from tillhouse.model.view import VIEW_NAME
from tillhouse.plans.bronze import append_orders, bronze_orders_table, loaded_files
from tillhouse.plans.fact_loads import apply_restated_rates, quarterly_deliveries
from tillhouse.plans.refresh import refresh
from tillhouse.plans.tables import build_table
from tillhouse.plans.upkeep import (
    sync_derived_partitions,
    find_candidate_partitions,
    intersect_keys,
    split_by_keys,
    replace_rows,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lookups import literal_table
from tillhouse.sources.scratch import workspace
from tillhouse.sources.warehouse import Table, Warehouse

METRICS_SCHEMA = (
    "bronze_rows bigint, silver_rows bigint, fact_rows bigint, view_rows bigint,"
    " silver_units bigint, fact_sgd bigint, view_sgd bigint"
)


def check_fact_derived_from_silver(warehouse: Warehouse) -> None:
    """Raise if the fact table was loaded directly, since it may contain rows that are missing from bronze."""
    if "rule" in warehouse.table(GOLD, FACT).properties:
        raise TableError(
            f"{FACT} was loaded without bronze and silver, and must be rebuilt by a refresh"
        )


def _update_silver(warehouse: Warehouse) -> None:
    """Reprocess each order that has new bronze rows since the last run, using all of its bronze rows."""
    bronze = bronze_orders_table(warehouse)
    silver = warehouse.table(SILVER, SILVER_LINES)
    current = bronze.version()
    last_processed = silver.properties.get("inputs", {}).get(bronze.name, 0)
    checkpoint = {"inputs": {bronze.name: current.number}}
    if last_processed < current.replaced_in:
        build_table(StoredShop(warehouse), warehouse, SILVER_LINES, checkpoint)
    elif last_processed < current.number:
        with workspace(warehouse.spark) as save:
            incoming = bronze.written_since(last_processed)
            silver_partitions, bronze_partitions = run_concurrently(
                warehouse.spark,
                lambda table: find_candidate_partitions(table, "order_id", incoming),
                [silver, bronze],
            )
            silver_df = silver.read(silver_partitions)
            bronze_df = bronze.kept_since(last_processed, bronze_partitions)
            # After an erasure, either table may contain an order that is missing from the other.
            existing_keys = silver_df.select("order_id").union(
                bronze_df.select("order_id")
            )
            matched_keys = save(intersect_keys(existing_keys, incoming, ["order_id"]))
            updates, inserts = split_by_keys(incoming, matched_keys)
            history = updates.unionByName(split_by_keys(bronze_df, matched_keys)[0])
            matched_silver = split_by_keys(silver_df, matched_keys)[0]
            old_df, new_df = run_concurrently(
                warehouse.spark, save, [matched_silver, clean_order_items(history)]
            )
            added = clean_order_items(inserts), silver.partitions_of(
                inserts.withColumns(order_item_rules())
            )
            audit_columns = [*ORDER_ITEMS.lineage, "processed_time"]
            replace_rows(
                silver,
                ["order_id"],
                old_df,
                new_df,
                added=added,
                stamps=audit_columns,
                properties=checkpoint,
            )


def propagate_orders(warehouse: Warehouse) -> None:
    """Update silver from bronze, then recompute the fact partitions for the days that changed in silver."""
    _update_silver(warehouse)
    fact = warehouse.table(GOLD, FACT)
    silver = warehouse.table(SILVER, SILVER_LINES)
    needs_rebuild = (
        fact.properties.get("inputs", {}).get(SILVER_LINES, 0)
        < silver.version().replaced_in
    )
    restated_rates = {} if needs_rebuild else fact.properties.get("restated", {})
    sync_derived_partitions(
        fact,
        silver,
        lambda df: apply_restated_rates(fact_order_items(df), restated_rates),
        FACT_PARTITION,
        relabel=lambda day: day.replace("-", "").lstrip("0"),
        clustered=True,
    )


def update_orders(landing: Landing, warehouse: Warehouse) -> None:
    """Ingest only the order files not yet in bronze, and propagate them to silver and the fact table."""
    check_fact_derived_from_silver(warehouse)
    is_first_load = not bronze_orders_table(warehouse).exists()
    order_items = (
        landing.export(ORDER_ITEMS)
        if is_first_load
        else landing.new_orders(loaded_files(warehouse))
    )
    if order_items is not None:
        append_orders(order_items, warehouse)
    propagate_orders(warehouse)


def _collect_order_metrics(warehouse: Warehouse) -> tuple[int, ...]:
    shop = StoredShop(warehouse)
    view = warehouse.spark.table(f"{warehouse.database(GOLD)}.{VIEW_NAME}")
    measures = [
        (shop.table(SILVER_LINES), "quantity"),
        (shop.fact(), "net_amount_sgd"),
        (view, "net_amount_sgd"),
    ]
    totals = [df.agg(count("*"), total(column)) for df, column in measures]
    counts, sums = zip(
        *run_concurrently(warehouse.spark, lambda df: df.first(), totals)
    )
    return bronze_orders_table(warehouse).read().count(), *counts, *sums


def warehouse_order_deliveries(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run a full refresh on the first quarter, load later quarters incrementally, and return layer metrics per load."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.temporary(spark)
    landing = unpack(extract, Landing.temporary(spark), DIMENSION_FEEDS)
    metrics: list[tuple[date | int, ...]] = []
    for quarter_start, batch in quarterly_deliveries(extract.raw(ORDER_ITEMS)).items():
        landing.deliver(
            ORDER_ITEMS,
            batch.drop("landed_on"),
            f"{landing.export_path(ORDER_ITEMS)}/{quarter_start}",
        )
        (update_orders if metrics else refresh)(landing, warehouse)
        metrics.append((quarter_start, *_collect_order_metrics(warehouse)))
    return literal_table(spark, metrics, f"quarter_start date, {METRICS_SCHEMA}")
