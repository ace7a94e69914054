"""Dependencies of the silver and gold tables, and the data quality checks they must pass before publishing."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.errors import DataCheckError
from tillhouse.model import gold, silver
from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.operators.quality import null_rows

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Operational tables used by jobs and operators: logs, quarantine tables and streaming state.
OPS_LAYER = "ops"

SILVER_LINES = "slv_order_items"
FACT = "gld_fact_order_items"
DIM_DATE = "gld_dim_date"
DIM_PRODUCTS = "gld_dim_products"
DIM_CUSTOMERS = "gld_dim_customers"


@dataclass(frozen=True)
class BuildSpec:
    """Specification for building a table from its inputs.

    ``check`` receives the written rows and a function that returns any table's row count.
    """

    layer: str
    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    check: Callable[..., None] | None = None
    partition_by: str | None = None


def _check_customers_are_complete(
    customers: DataFrame, _count_rows: Callable[[str], int]
) -> None:
    if not null_rows(customers, ["customer_id", "phone"]).isEmpty():
        raise DataCheckError("Silver customers still hold a null id or phone")


def _check_fact_row_count(fact: DataFrame, count_rows: Callable[[str], int]) -> None:
    actual = fact.count()
    expected = count_rows(SILVER_LINES)
    if actual != expected:
        raise DataCheckError(
            f"The fact table holds {actual} lines, but silver holds {expected}"
        )


BUILDS = {
    spec.name: spec
    for spec in (
        BuildSpec(SILVER, "slv_brands", ("brz_brands",), silver.clean_brands),
        BuildSpec(SILVER, "slv_category", ("brz_category",), silver.clean_category),
        BuildSpec(SILVER, "slv_products", ("brz_products",), silver.clean_products),
        BuildSpec(
            SILVER,
            "slv_customers",
            ("brz_customers",),
            silver.clean_customers,
            _check_customers_are_complete,
        ),
        BuildSpec(SILVER, "slv_calendar", ("brz_calendar",), silver.clean_calendar),
        BuildSpec(
            SILVER,
            SILVER_LINES,
            ("brz_order_items",),
            silver.clean_order_items,
            partition_by="dt",
        ),
        BuildSpec(
            GOLD,
            DIM_PRODUCTS,
            ("slv_products", "slv_brands", "slv_category"),
            gold.dim_products,
        ),
        BuildSpec(GOLD, DIM_CUSTOMERS, ("slv_customers",), gold.dim_customers),
        BuildSpec(GOLD, DIM_DATE, ("slv_calendar",), gold.dim_date),
        BuildSpec(
            GOLD,
            FACT,
            (SILVER_LINES,),
            gold.fact_order_items,
            _check_fact_row_count,
            gold.FACT_PARTITION,
        ),
    )
}


def bronze_name(feed: Feed) -> str:
    """Return the name of the bronze table that stores a feed's raw data."""
    return f"brz_{feed.name}"


FEEDS_BY_BRONZE_NAME = {bronze_name(feed): feed for feed in FEEDS}


def layer_of(table_name: str) -> str:
    """Return the layer a table belongs to: bronze, silver or gold."""
    return BUILDS[table_name].layer if table_name in BUILDS else BRONZE


def tables_in(layer: str) -> list[str]:
    """Return the table names in a layer. These tables depend only on the upstream layer, never on each other."""
    return [
        name for name in (*FEEDS_BY_BRONZE_NAME, *BUILDS) if layer_of(name) == layer
    ]


def downstream_of(table_names: Iterable[str]) -> list[str]:
    """Return the silver and gold tables that depend, directly or transitively, on any of ``table_names``."""
    reachable = set(table_names)
    downstream = []
    for spec in BUILDS.values():
        if reachable.intersection(spec.inputs):
            reachable.add(spec.name)
            downstream.append(spec.name)
    return downstream
