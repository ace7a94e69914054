"""Build and write individual silver and gold tables, and create tables from user-supplied SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.layers import (
    BUILDS,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT,
    GOLD,
)
from tillhouse.model.shop import Shop, StoredShop, open_shop
from tillhouse.model.view import publish_view
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import run_sql
from tillhouse.sources.warehouse import Table, Warehouse

BRANDS_WITH_PRODUCT_COUNTS_SQL = """
    SELECT brands.brand_code, brands.brand_name, category.category_code, category.category_name,
           coalesce(assortment.product_count, 0) AS product_count
    FROM brands
    JOIN category ON category.category_code = brands.category_code
    LEFT JOIN (SELECT brand_code, count(*) AS product_count FROM products GROUP BY brand_code) AS assortment
           ON assortment.brand_code = brands.brand_code
"""


def build_table(
    shop: Shop,
    warehouse: Warehouse,
    name: str,
    properties: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute a silver or gold table from its inputs in ``shop``, validate it, and publish it."""
    spec = BUILDS[name]
    inputs = [shop.table(input_name) for input_name in spec.inputs]
    return warehouse.table(spec.layer, name).replace(
        spec.transform(*inputs),
        partition_by=spec.partition_by,
        # The stored silver table already has the same daily partitioning as the fact table.
        clustered=name == FACT and isinstance(shop, StoredShop),
        merge_schema=True,
        check=spec.check
        and (lambda written_df: spec.check(written_df, shop.count_rows)),
        properties=properties,
    )


def create_table_as(table: Table, query: str, /, **inputs: DataFrame) -> DataFrame:
    """Create or replace ``table`` from a SQL query over named DataFrames, and read it back from the catalog."""
    table.replace(run_sql(table.spark, query, **inputs))
    return table.spark.table(table.register())


def _build_in_temp_warehouse(
    spark: SparkSession, shop_dir: str, name: str
) -> DataFrame:
    return build_table(open_shop(spark, shop_dir), Warehouse.temporary(spark), name)


def silver_brands(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the brands with normalized codes, names and category spellings."""
    return _build_in_temp_warehouse(spark, shop_dir, "slv_brands")


def silver_category(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the categories, deduplicated by raw code, with codes in upper case."""
    return _build_in_temp_warehouse(spark, shop_dir, "slv_category")


def silver_products(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the products with parsed measurements and cleaned codes and ratings."""
    return _build_in_temp_warehouse(spark, shop_dir, "slv_products")


def silver_customers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the customers that have an id, validating that no id or phone is null."""
    return _build_in_temp_warehouse(spark, shop_dir, "slv_customers")


def silver_calendar(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return one calendar row per date, with day, quarter and week labels."""
    return _build_in_temp_warehouse(spark, shop_dir, "slv_calendar")


def silver_order_items(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return one typed row per order item."""
    return _build_in_temp_warehouse(spark, shop_dir, "slv_order_items")


def gold_dim_products(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the product dimension, with brand and category names."""
    return _build_in_temp_warehouse(spark, shop_dir, DIM_PRODUCTS)


def gold_dim_customers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the customer dimension, with sales regions."""
    return _build_in_temp_warehouse(spark, shop_dir, DIM_CUSTOMERS)


def gold_dim_date(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the date dimension, with date key, month name and weekend flag."""
    return _build_in_temp_warehouse(spark, shop_dir, DIM_DATE)


def gold_fact_order_items(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write and return the priced order items, validating the row count against silver."""
    return _build_in_temp_warehouse(spark, shop_dir, FACT)


def transactions_denorm(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write the four gold tables, then publish and return the denormalized reporting view over them."""
    shop = open_shop(spark, shop_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda name: build_table(shop, warehouse, name),
        [FACT, DIM_DATE, DIM_PRODUCTS, DIM_CUSTOMERS],
    )
    return spark.table(publish_view(warehouse))


def brand_category_sql(
    spark: SparkSession, shop_dir: str, query: str = BRANDS_WITH_PRODUCT_COUNTS_SQL
) -> DataFrame:
    """Write and return the result of a SQL query over the silver ``brands``, ``category`` and ``products`` tables."""
    shop = open_shop(spark, shop_dir)
    inputs = {
        name: shop.table(f"slv_{name}") for name in ("brands", "category", "products")
    }
    return create_table_as(
        Warehouse.temporary(spark).table(GOLD, "brand_categories"), query, **inputs
    )
