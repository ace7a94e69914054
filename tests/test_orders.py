"""Tests for incremental order loads and erasure requests against a persisted warehouse. All rows are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    crash_on_publishing,
    list_data_files,
    write_landing_csv,
    line,
)
from tillhouse.errors import TableError
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.gold import FACT_COLUMNS
from tillhouse.model.landing import Landing
from tillhouse.model.layers import FACT, GOLD, SILVER_LINES
from tillhouse.model.shop import StoredShop
from tillhouse.plans.bronze import bronze_orders_table, load_bronze
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.fact_loads import RATES_WITH_EURO, load_lines, restate_month
from tillhouse.plans.orders import update_orders
from tillhouse.sources.lookups import literal_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.order_items import append_to_bronze, maintain_orders


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, f"{tmp_path}/the landing")


def sizes(warehouse):
    return [
        StoredShop(warehouse).count_rows(name)
        for name in ("brz_order_items", SILVER_LINES, FACT)
    ]


def test_layers_are_consistent_after_crash_recovery_and_only_changed_partitions_are_rewritten(
    spark, landing, warehouse
):
    fact_table = warehouse.table(GOLD, FACT)
    first_batch = [
        line("still", dt="2025-01-01"),
        line("moved", dt=None),
        line("kept", quantity="1"),
    ]
    write_landing_csv(landing, "2025-03-10/a.csv", *first_batch)
    update_orders(landing, warehouse)
    january_files = fact_table.read(["20250101"]).inputFiles()

    second_batch = [
        line("still", dt="2025-01-01"),
        line("moved"),
        line("kept", quantity="9"),
        line("kept", "01"),
    ]
    write_landing_csv(landing, "2025-03-10/b [1].csv", *second_batch)
    for table in ("brz_order_items", SILVER_LINES):
        with crash_on_publishing(table, after=True):
            update_orders(landing, warehouse)
    update_orders(landing, warehouse)

    assert sizes(warehouse) == [7, 4, 4]
    expected = [
        ("still", 20250101, 2),
        ("moved", 20250309, 2),
        ("kept", 20250309, 1),
        ("kept", 20250309, 2),
    ]
    assert_rows_equal(
        fact_table.read().select("transaction_id", "date_id", "quantity"), expected
    )
    assert fact_table.read(["20250101"]).inputFiles() == january_files != []
    assert tuple(spark.table(fact_table.register()).columns) == FACT_COLUMNS

    files_before = list_data_files(warehouse)
    update_orders(landing, warehouse)
    assert list_data_files(warehouse) == files_before


def test_stream_preserves_full_load_rows_and_ingests_each_file_once(
    spark, tmp_path, landing, warehouse
):
    write_landing_csv(landing, "a.csv", *[line(str(i)) for i in range(100)])
    load_bronze(landing, warehouse, ORDER_ITEMS)
    write_landing_csv(landing, "b.csv", line("new"))
    assert append_to_bronze(landing.order_stream(), warehouse).count() == 101

    other_landing = Landing(spark, f"{tmp_path}/elsewhere")
    write_landing_csv(other_landing, "c.csv", line("euros", unit_price_currency="EUR"))
    maintain_orders(landing.order_stream(), warehouse)
    restate_month(warehouse.table(GOLD, FACT), date(2025, 3, 1), RATES_WITH_EURO)
    update_orders(other_landing, warehouse)
    assert sizes(warehouse) == [102, 102, 102]
    assert (
        StoredShop(warehouse)
        .fact()
        .filter("transaction_id = 'euros'")
        .first()
        .net_amount_sgd
        == 143
    )


def test_fact_table_without_upstream_layers_is_rejected_before_any_write(
    landing, warehouse
):
    write_landing_csv(landing, "first/a.csv", line())
    load_lines(warehouse.table(GOLD, FACT), {"first": landing.order_delivery("first")})
    with pytest.raises(TableError, match="must be rebuilt"):
        update_orders(landing, warehouse)
    assert not bronze_orders_table(warehouse).exists()


def test_erasure_deletes_current_run_files_and_reports_files_from_previous_runs(
    spark, landing, warehouse
):
    def find_customer_files(customer_id):
        tables = {
            file: pq.ParquetFile(file).read().to_pydict()
            for file in list_data_files(warehouse)
        }
        return [
            f"file:{file}"
            for file, columns in tables.items()
            if customer_id in columns.get("customer_id", [])
        ]

    def create_requests_df(customer_id):
        return literal_table(
            spark, [(customer_id,), (None,), ("",), ("c3",)], "customer_id string"
        )

    write_landing_csv(landing, "a.csv", line("1", customer_id="C1"))
    write_landing_csv(
        landing,
        "b.csv",
        line("1", customer_id="C3"),
        line("2", customer_id="C2"),
        line("3", customer_id=None),
    )
    update_orders(landing, warehouse)
    assert (
        erase_customers(warehouse, create_requests_df("C1"))
        == find_customer_files("C1")
        == []
    )

    # A rerun must not re-ingest the file whose rows were all erased or restore the row dropped by deduplication.
    files_before = list_data_files(warehouse)
    update_orders(landing, warehouse)
    erase_customers(warehouse, create_requests_df("C1"))
    assert sizes(warehouse) == [3, 2, 2] and list_data_files(warehouse) == files_before

    stale_paths = erase_customers(
        Warehouse(spark, warehouse.root, warehouse.namespace), create_requests_df("C2")
    )
    assert sizes(warehouse) == [2, 1, 1] and files_before < list_data_files(warehouse)
    assert [
        file.startswith(tuple(stale_paths)) for file in find_customer_files("C2")
    ] == [True] * 3
