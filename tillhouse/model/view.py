"""Denormalized reporting view: order lines joined to their date, product and customer attributes.

Lines with no matching dimension row are dropped, and duplicate dimension keys cause fan-out, so the view's
totals can differ from the fact table's. ``audits.star`` reconciles the difference.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_of_key_sql, hour_of_day, utc_timestamp_sql
from tillhouse.model.gold import FACT_COLUMNS
from tillhouse.model.layers import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT,
    GOLD,
    tables_in,
)
from tillhouse.model.shop import Shop
from tillhouse.operators.joins import Dimension, star_join, weighted_star_join
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import create_view
from tillhouse.sources.warehouse import Table, Warehouse

VIEW_NAME = "fact_transactions_denorm"

# Dimension name -> (table, join key, attributes exposed by the view).
VIEW_DIMENSIONS = {
    "date": (
        DIM_DATE,
        "date_id",
        ("year", "month_name", "day_name", "is_weekend", "quarter", "week"),
    ),
    "product": (
        DIM_PRODUCTS,
        "product_id",
        (
            "sku",
            "category_code",
            "category_name",
            "brand_code",
            "brand_name",
            "color",
            "size",
            "rating_count",
        ),
    ),
    "customer": (DIM_CUSTOMERS, "customer_id", ("country", "state")),
}
# A join with a large dimension shuffles all attributes added before it. The calendar is small enough to broadcast.
JOIN_ORDER = ("customer", "product", "date")


def dimensions(shop: Shop, wanted: Collection[str] | None = None) -> list[Dimension]:
    """Return the view's three dimensions, limited to the ``wanted`` attributes if given."""
    dims = []
    for name, (table, key, attributes) in VIEW_DIMENSIONS.items():
        selected_attributes = [
            attr for attr in attributes if wanted is None or attr in wanted
        ]
        dims.append(
            Dimension(
                name,
                shop.table(table),
                key,
                selected_attributes,
                unique=table == DIM_DATE,
            )
        )
    return dims


def transactions(shop: Shop, *, keep_orphans: bool = False) -> DataFrame:
    """Return the view's rows. ``keep_orphans`` retains unmatched lines and appends ``has_<dimension>`` flags."""
    joined_df = star_join(shop.fact(), dimensions(shop), keep_orphans=keep_orphans)
    flags = [f"has_{name}" for name in VIEW_DIMENSIONS] if keep_orphans else []
    columns = [name for name in joined_df.columns if name not in flags]
    return joined_df.select(
        *columns, hour_of_day("transaction_ts").alias("hour_of_day"), *flags
    )


def weighted_transactions(shop: Shop, *attributes: str) -> DataFrame:
    """Return fact columns and ``attributes`` for aggregation, with a ``copies`` weight instead of duplicate rows."""
    return weighted_star_join(shop.fact(), dimensions(shop, attributes))


def publish_view(warehouse: Warehouse) -> str:
    """Create the SQL view over the gold tables and return its name. The view reflects later writes to them."""
    database = warehouse.database(GOLD)
    run_concurrently(
        warehouse.spark,
        Table.register,
        [warehouse.table(GOLD, name) for name in tables_in(GOLD)],
    )
    # Derive the date from the partition column so that date filters benefit from partition pruning.
    date_expr = f"{date_of_key_sql('fact.date_id')} AS transaction_date"
    columns = [
        date_expr if name == "transaction_date" else f"fact.{name}"
        for name in FACT_COLUMNS
    ]
    columns += [
        f"{table}.{name}"
        for table, _, attributes in VIEW_DIMENSIONS.values()
        for name in attributes
    ]
    joins = []
    for table, key, _ in map(VIEW_DIMENSIONS.get, JOIN_ORDER):
        # As in skew_safe_join, the hash condition lets AQE split a hot key even when a query groups by that key.
        dim_key = f"{table}.{key}"
        fact_key = f"fact.{key}"
        joins.append(
            f"JOIN {database}.{table} ON {dim_key} = {fact_key} AND xxhash64({dim_key}) = xxhash64({fact_key})"
        )
    columns.append(f"hour({utc_timestamp_sql('fact.transaction_ts')}) AS hour_of_day")
    query = (
        f"SELECT {', '.join(columns)} FROM {database}.{FACT} AS fact {' '.join(joins)}"
    )
    create_view(warehouse.spark, f"{database}.{VIEW_NAME}", query)
    return f"{database}.{VIEW_NAME}"
