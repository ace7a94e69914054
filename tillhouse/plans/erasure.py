"""Delete customers from every stored table that contains customer ids.

Source feeds are not modified, so a later refresh restores the customers unless they are also erased at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.errors import DataCheckError
from tillhouse.functions.measures import total
from tillhouse.model.feeds import CUSTOMERS, FEEDS
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import FACT, GOLD, SILVER, bronze_name
from tillhouse.model.shop import Extract
from tillhouse.model.view import VIEW_NAME
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.stacking import stack
from tillhouse.plans.bronze import bronze_orders_table, loaded_files
from tillhouse.plans.deliveries import last_export_digest
from tillhouse.plans.history import HISTORY_TABLE, versions
from tillhouse.plans.refresh import refresh
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, workspace
from tillhouse.sources.warehouse import Table, Warehouse

_KEY = ["customer_id"]


def _requested_customer_ids(requests: DataFrame) -> DataFrame:
    return requests.filter("customer_id != ''").select(_KEY).distinct()


def _tables_with_customer_id(warehouse: Warehouse) -> list[Table]:
    tables = warehouse.tables()
    return [
        table
        for table in tables
        if any(column["name"] in _KEY for column in table.version().schema["fields"])
    ]


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete the requested customers' rows by rewriting the affected partitions, and verify that none remain.

    Ids are matched exactly, and null or empty ids are ignored. Superseded folders of these tables are deleted if this
    run wrote them. Those from earlier runs are returned: the erasure is complete only once they are deleted too.
    """
    if bronze_orders_table(warehouse).exists():
        # Record the ingested files first, so a file still counts as loaded if all its rows are deleted.
        loaded_files(warehouse)
    tables = warehouse.tables()
    customer_tables = _tables_with_customer_id(warehouse)
    old_versions = {table.name: table.version().number for table in tables}
    with workspace(warehouse.spark) as save:
        requested_ids = save(_requested_customer_ids(requests))

        def erase_from_table(table: Table) -> list[str]:
            if affected_partitions := table.partitions_of(
                skew_safe_join(table.read(), requested_ids, _KEY, "left_semi")
            ):
                # Record the pre-erasure digest, or the unchanged export would differ from the table and be merged again.
                properties = (
                    {"export": last_export_digest(table, CUSTOMERS)}
                    if table.name == bronze_name(CUSTOMERS)
                    else {}
                )
                # The rows are read from their partitions' own files, so writing them back needs no shuffle.
                retained_df = skew_safe_join(
                    table.read(affected_partitions), requested_ids, _KEY, "left_anti"
                )
                table.replace_partitions(
                    retained_df,
                    affected_partitions,
                    clustered=True,
                    properties=properties,
                )
                if skew_safe_join(
                    table.read(affected_partitions), requested_ids, _KEY, "left_semi"
                ).count():
                    raise DataCheckError(
                        f"{table.name} still holds rows of erased customers"
                    )
            return warehouse.own_folders.discard(table.unused_folders(keep_versions=1))

        undeleted_folders = run_concurrently(
            warehouse.spark, erase_from_table, customer_tables
        )

    # Advance the recorded input versions so that up-to-date tables are not considered stale.
    # Rebuilding one could restore a duplicate that it had dropped.
    new_versions = {
        (table.name, old_versions[table.name]): table.version().number
        for table in customer_tables
    }
    for table in sorted(tables, key=lambda table: table.layer == GOLD):
        inputs = table.properties.get("inputs", {})
        if (
            updated_inputs := {
                name: new_versions.get((name, version), version)
                for name, version in inputs.items()
            }
        ) != inputs:
            table.set_properties({"inputs": updated_inputs})
            new_versions[table.name, old_versions[table.name]] = table.version().number
    return [folder for folders in undeleted_folders for folder in folders]


def _collect_erasure_metrics(
    warehouse: Warehouse, requested_ids: DataFrame
) -> DataFrame:
    table_dfs = {
        table.name: table.read() for table in _tables_with_customer_id(warehouse)
    }
    table_dfs[VIEW_NAME] = warehouse.spark.table(
        f"{warehouse.database(GOLD)}.{VIEW_NAME}"
    )
    id_lookup = requested_ids.withColumn("listed_id", col("customer_id"))
    metrics = {}
    for name, df in table_dfs.items():
        net_sales = (
            total("net_amount_sgd")
            if name in (FACT, VIEW_NAME)
            else lit(None).cast("bigint")
        )
        metrics[name] = skew_safe_join(df, id_lookup, _KEY, "left").agg(
            count("*").alias("rows"),
            count("listed_id").alias("listed_rows"),
            count_distinct("listed_id").alias("listed_customers"),
            net_sales.alias("net_sgd"),
        )
    return materialize(stack(metrics, "table_name"))


def customer_erasure(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build the warehouse and customer history, erase the requested customers, and return before/after metrics."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.temporary(spark)
    refresh(unpack(extract, Landing.temporary(spark), FEEDS), warehouse)
    warehouse.table(SILVER, HISTORY_TABLE).replace(
        versions(extract.raw(CUSTOMERS), extract.updates(CUSTOMERS), CUSTOMERS)
    )
    requested_ids = _requested_customer_ids(extract.read("erasure_requests"))
    metrics_before = _collect_erasure_metrics(warehouse, requested_ids).drop("net_sgd")
    erase_customers(warehouse, requested_ids)
    return metrics_before.join(
        _collect_erasure_metrics(warehouse, requested_ids).drop("listed_customers"),
        "table_name",
    ).toDF(
        "table_name",
        "rows_before",
        "erased_rows",
        "erased_customers",
        "rows_after",
        "rows_left",
        "net_sgd_after",
    )
