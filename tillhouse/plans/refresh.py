"""Full warehouse refresh from the feeds, and incremental dimension refresh after new deliveries."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.measures import total
from tillhouse.model.feeds import CATEGORY, DIMENSION_FEEDS, FEEDS, FeedSource
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import (
    BRONZE,
    BUILDS,
    FACT,
    FEEDS_BY_BRONZE_NAME,
    GOLD,
    SILVER,
    bronze_name,
    downstream_of,
    layer_of,
    tables_in,
)
from tillhouse.model.shop import Extract, StoredShop
from tillhouse.model.view import VIEW_NAME, publish_view
from tillhouse.operators.quality import stack
from tillhouse.operators.sizing import shuffle_settings_for
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.deliveries import load_deliveries
from tillhouse.plans.inferred import restore_inferred
from tillhouse.plans.tables import build_table
from tillhouse.session import overridden, run_concurrently, run_with_dependencies
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Journal
from tillhouse.sources.warehouse import CONCURRENT_WRITER_SETTINGS, Table, Warehouse

logger = logging.getLogger(__name__)


def _get_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(layer_of(name), name)


def _refresh_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.root}/_refreshes")


def _input_versions(warehouse: Warehouse, name: str) -> dict[str, int]:
    return {
        input_name: _get_table(warehouse, input_name).version().number
        for input_name in BUILDS[name].inputs
    }


def refresh(source: FeedSource, warehouse: Warehouse, *, resume: bool = False) -> None:
    """Rebuild bronze from the feeds, silver from stored bronze, gold from stored silver, and the view.

    Each table records the run and attempt that built it. With ``resume``, a failed run
    continues as a new attempt and skips the tables it has already built.
    """
    journal = _refresh_journal(warehouse)
    last_entry_number = journal.last_number()
    last_attempt = (
        journal.read(last_entry_number)
        if last_entry_number
        else {"run": 0, "finished": True}
    )
    if resume and not last_attempt["finished"]:
        run_info = {"run": last_attempt["run"], "attempt": last_attempt["attempt"] + 1}
    else:
        run_info = {"run": last_attempt["run"] + 1, "attempt": 1}
    journal.write(last_entry_number + 1, {**run_info, "finished": False})

    def build(name: str) -> None:
        table = _get_table(warehouse, name)
        if table.properties.get("run") == run_info["run"]:
            logger.info("Keeping %s from attempt %d", name, table.properties["attempt"])
        elif table.layer == BRONZE:
            load_bronze(source, warehouse, FEEDS_BY_BRONZE_NAME[name], run_info)
        else:
            build_table(
                StoredShop(warehouse),
                warehouse,
                name,
                {**run_info, "inputs": _input_versions(warehouse, name)},
            )

    dependencies = dict.fromkeys(FEEDS_BY_BRONZE_NAME, ()) | {
        name: spec.inputs for name, spec in BUILDS.items()
    }
    with overridden(warehouse.spark, CONCURRENT_WRITER_SETTINGS):
        run_with_dependencies(warehouse.spark, build, dependencies)
    register_warehouse(warehouse)
    journal.write(last_entry_number + 2, {**run_info, "finished": True})


def rebuild_stale(warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Rebuild each of the given silver and gold tables if its inputs have changed since its last build."""

    def rebuild_if_stale(name: str) -> None:
        input_versions = _input_versions(warehouse, name)
        if _get_table(warehouse, name).properties.get("inputs") != input_versions:
            build_table(
                StoredShop(warehouse), warehouse, name, {"inputs": input_versions}
            )

    for layer in (SILVER, GOLD):
        run_concurrently(
            warehouse.spark,
            rebuild_if_stale,
            [name for name in tables_in(layer) if name in table_names],
        )


def refresh_dimensions(source: FeedSource, warehouse: Warehouse) -> DataFrame:
    """Merge changed exports and new deliveries into bronze, update silver and gold, and return the load log.

    Missing dimensions are created from the full exports. The fact table is not written: the view joins
    it to the new dimensions at query time.
    """
    if not _get_table(warehouse, bronze_name(CATEGORY)).exists():
        load_bronze(source, warehouse, CATEGORY)
    load_log = load_deliveries(source, warehouse)
    rebuild_stale(warehouse, downstream_of(map(bronze_name, DIMENSION_FEEDS)))
    return load_log


def register_warehouse(warehouse: Warehouse) -> None:
    """Register all tables in the session catalog, and publish the view if all gold tables exist."""
    tables = warehouse.tables()
    if set(tables_in(GOLD)) <= {table.name for table in tables}:
        publish_view(warehouse)
        tables = [table for table in tables if table.name not in tables_in(GOLD)]
    run_concurrently(warehouse.spark, Table.register, tables)
    restore_inferred(warehouse)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count, net sales and build attempt of each table in a refreshed warehouse."""

    def summarize(
        df: DataFrame, name: str, layer: str, attempt: int | None
    ) -> DataFrame:
        sales = (
            total("net_amount_sgd")
            if name in (FACT, VIEW_NAME)
            else lit(None).cast("bigint")
        )
        return df.agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            sales.alias("net_sgd"),
            lit(attempt).cast("int").alias("built_in"),
        )

    metrics = {}
    for name in (*FEEDS_BY_BRONZE_NAME, *BUILDS):
        table = _get_table(warehouse, name)
        metrics[name] = summarize(
            table.read(), name, table.layer, table.properties.get("attempt")
        )
    journal = _refresh_journal(warehouse)
    view = warehouse.spark.table(f"{warehouse.database(GOLD)}.{VIEW_NAME}")
    with overridden(
        warehouse.spark, shuffle_settings_for(_get_table(warehouse, FACT).read())
    ):
        metrics[VIEW_NAME] = materialize(
            summarize(
                view, VIEW_NAME, GOLD, journal.read(journal.last_number())["attempt"]
            )
        )
    return stack(metrics, "table_name")


def warehouse_full_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Replay an extract as CSV files through a full refresh, and return metrics for the sixteen tables and the view."""
    warehouse = Warehouse.temporary(spark)
    refresh(
        unpack(Extract(spark, extract_dir), Landing.temporary(spark), FEEDS), warehouse
    )
    return summarize_warehouse(warehouse).drop("built_in")


def warehouse_incremental_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the warehouse, apply the dimension deliveries, and compare reported sales before and after."""
    group_keys = ["quarter", "category_name", "country"]
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.temporary(spark)

    def aggregate_sales() -> DataFrame:
        view = spark.table(f"{warehouse.database(GOLD)}.{VIEW_NAME}")
        return view.groupBy(*group_keys).agg(
            count("*").alias("lines"), total("net_amount_sgd").alias("net_sgd")
        )

    refresh(extract, warehouse)
    snapshots = {"before": materialize(aggregate_sales())}
    refresh_dimensions(extract, warehouse)
    snapshots["after"] = aggregate_sales()
    pivot_columns = [
        total(when(col("moment") == label, col(measure))).alias(f"{measure}_{label}")
        for measure in ("lines", "net_sgd")
        for label in snapshots
    ]
    return stack(snapshots, "moment").groupBy(*group_keys).agg(*pivot_columns)
