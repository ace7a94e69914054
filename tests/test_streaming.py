"""Tests for streaming jobs with late data, corrections, redeliveries and crashes between steps."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows_equal,
    crash_on_publishing,
    list_data_files,
    line,
    create_order_lines_df,
)
from tillhouse.model.feeds import CUSTOMERS, ORDER_ITEMS
from tillhouse.model.landing import Landing
from tillhouse.model.layers import DIM_CUSTOMERS, DIM_PRODUCTS, FACT, GOLD
from tillhouse.plans.refresh import register_warehouse
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.lookups import literal_table
from tillhouse.streaming.customers import maintain_customers, merge_customers
from tillhouse.streaming.feed_quality import maintain_feed_quality
from tillhouse.streaming.order_items import append_to_bronze, maintain_fact
from tillhouse.streaming.sales import (
    maintain_category_region_sales,
    maintain_hourly_sales,
)
from tillhouse.streaming.sessions import maintain_sessions


@pytest.fixture
def landing(spark):
    return Landing.temporary(spark)


@pytest.fixture
def deliver(spark, landing):
    """Provide a helper that writes any given order lines to the landing zone as CSV and returns the order stream."""
    delivery_ids = itertools.count()

    def deliver_lines(*lines, day="2025-03-10"):
        if lines:
            folder = f"{landing.export_path(ORDER_ITEMS)}/{day}/{next(delivery_ids)}"
            write_csv(
                create_order_lines_df(spark, lines).drop("landed_on").coalesce(1),
                folder,
            )
        return landing.order_stream()

    return deliver_lines


def test_bronze_ingests_each_file_once_and_keeps_duplicate_rows(
    spark, deliver, warehouse
):
    assert append_to_bronze(deliver(line("1"), line("1")), warehouse).count() == 2
    assert append_to_bronze(deliver(), warehouse).count() == 2
    register_warehouse(warehouse)
    append_to_bronze(deliver(line(None)), warehouse)
    bronze_df = spark.table(f"{warehouse.namespace}_bronze.brz_order_items")
    assert_rows_equal(bronze_df.select("order_id"), [("1",), ("1",), (None,)])


def test_fact_keeps_smallest_version_regardless_of_arrival_order(deliver, warehouse):
    maintain_fact(
        deliver(
            line("a", quantity="5"), line("b", quantity="5"), line(None, None, dt=None)
        ),
        warehouse,
    )
    with crash_on_publishing(FACT, after=True):
        maintain_fact(
            deliver(line("a", quantity="6"), line("b", quantity="4"), line(None, None)),
            warehouse,
        )
    fact_df = maintain_fact(deliver(), warehouse)
    assert_rows_equal(
        fact_df.select("transaction_id", "quantity"), [("a", 5), ("b", 4), (None, 2)]
    )
    assert_rows_equal(fact_df.select("date_id").distinct(), [(20250309,)])


@pytest.mark.parametrize(
    "after", [False, True], ids=["crash before publishing", "crash after publishing"]
)
def test_hourly_sales_count_rows_once_across_redelivery_and_replay(
    deliver, warehouse, after
):
    maintain_hourly_sales(
        deliver(line("1"), line("1"), line("2", order_ts="never")), warehouse
    )
    with crash_on_publishing("hourly_sales", after=after):
        maintain_hourly_sales(
            deliver(line("1"), line("1", quantity="Two"), day="2025-06-01"), warehouse
        )
    late_line = line("3", order_ts="01-01-2020 23:59", channel=None, quantity=None)
    assert_rows_equal(
        maintain_hourly_sales(deliver(line("1", quantity="Two"), late_line), warehouse),
        [
            (datetime(2025, 3, 9, 2), "Website", 2, 4, 248),
            (datetime(2020, 1, 1, 23), None, 1, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    "maintain", [maintain_fact, maintain_hourly_sales, maintain_sessions]
)
def test_redelivery_writes_no_files_and_new_lines_rewrite_only_their_partition(
    deliver, warehouse, maintain
):
    lines = [
        line(day, dt=day, order_ts=f"{day} 12:00:00")
        for day in ("2025-03-08", "2025-03-09", "2025-03-10")
    ]
    initial_files = set(maintain(deliver(*lines), warehouse).inputFiles())
    warehouse_files = list_data_files(warehouse)
    maintain(deliver(*lines), warehouse)
    assert list_data_files(warehouse) == warehouse_files
    assert (
        len(initial_files - set(maintain(deliver(line("new")), warehouse).inputFiles()))
        == 1
    )


def test_customer_merge_rewrites_only_changed_buckets(spark, warehouse):
    table = warehouse.table(GOLD, "current_customers")
    schema = f"{CUSTOMERS.schema}, batch_no int"
    export_rows = [
        (str(customer_id), None, None, None, None, 0) for customer_id in range(100)
    ]
    merge_customers(table, literal_table(spark, export_rows, schema), buckets=8)
    initial_files = set(table.read().inputFiles())
    merge_customers(
        table,
        literal_table(
            spark, [*export_rows, ("7", None, "SG", "Singapore", "SG", 1)], schema
        ),
    )
    assert (
        len(initial_files),
        len(initial_files - set(table.read().inputFiles())),
        table.read().count(),
    ) == (8, 1, 100)


def test_correction_retracts_previous_contribution_after_crash(
    spark, deliver, warehouse
):
    products = warehouse.table(GOLD, DIM_PRODUCTS)
    customers = warehouse.table(GOLD, DIM_CUSTOMERS)
    products.replace(
        literal_table(
            spark,
            [("P1", "Toys"), ("P1", "Toys")],
            "product_id string, category_name string",
        )
    )
    customers.replace(
        literal_table(spark, [("C1", "West")], "customer_id string, region string")
    )

    totals_df = maintain_category_region_sales(
        deliver(line("1", dt="2025-05-01"), line("2", customer_id="?")), warehouse
    )
    assert_rows_equal(totals_df, [(date(2025, 5, 1), "Toys", "West", 2, 248)])
    with crash_on_publishing("category_region_sales"):
        maintain_category_region_sales(deliver(line("1", dt="2025-01-01")), warehouse)
    assert_rows_equal(
        maintain_category_region_sales(deliver(), warehouse),
        [(date(2025, 1, 1), "Toys", "West", 2, 248)],
    )

    customers.replace(
        literal_table(spark, [("C1", "East")], "customer_id string, region string")
    )
    totals_df = maintain_category_region_sales(deliver(line("3", dt=None)), warehouse)
    assert_rows_equal(totals_df, [(date(2025, 1, 1), "Toys", "East", 2, 248)])


def test_late_order_merges_sessions_across_month_boundary(deliver, warehouse):
    def order_at(order_id, timestamp):
        return line(order_id, order_ts=str(timestamp))

    first_ts = datetime(2025, 1, 31, 23, 50)
    late_ts = datetime(2025, 2, 1, 0, 20)
    second_ts = datetime(2025, 2, 1, 0, 50)
    sessions_df = maintain_sessions(
        deliver(
            order_at("1", first_ts), order_at("2", second_ts), order_at(None, late_ts)
        ),
        warehouse,
    )
    assert_rows_equal(
        sessions_df, [("C1", first_ts, first_ts, 1), ("C1", second_ts, second_ts, 1)]
    )

    with crash_on_publishing("customer_sessions"):
        maintain_sessions(
            deliver(order_at("1", late_ts), order_at("2", second_ts)), warehouse
        )
    assert_rows_equal(
        maintain_sessions(deliver(), warehouse), [("C1", first_ts, second_ts, 2)]
    )

    within_gap_ts = datetime(2025, 2, 1, 1, 20)
    after_gap_ts = datetime(2025, 2, 1, 1, 50, 1)
    sessions_df = maintain_sessions(
        deliver(order_at("3", within_gap_ts), order_at("4", after_gap_ts)), warehouse
    )
    assert_rows_equal(
        sessions_df,
        [("C1", first_ts, within_gap_ts, 3), ("C1", after_gap_ts, after_gap_ts, 1)],
    )


def test_stale_customer_batch_is_ignored(spark, landing, warehouse):
    export_df = literal_table(
        spark,
        [("C1", "1", "IN", "India", "MH"), (None, "2", None, None, None)],
        CUSTOMERS.schema,
    )
    for batch_no, row in {
        5: ("C1", None, "SG", "Singapore", "SG"),
        2: ("C1", "3", "CA", "Canada", "ON"),
    }.items():
        write_csv(
            literal_table(spark, [row], CUSTOMERS.schema),
            f"{landing.updates_path(CUSTOMERS)}/batch_no={batch_no}",
        )
        current_df = maintain_customers(
            export_df, landing.update_stream(CUSTOMERS), warehouse
        )
        assert_rows_equal(
            current_df,
            [("C1", "Not Available", "SG", "Singapore", "SG", "Singapore", 5)],
        )


def test_quality_alert_fires_only_above_five_percent_of_daily_rows(deliver, warehouse):
    day = date(2025, 3, 10)
    metrics_df = maintain_feed_quality(
        deliver(*[line()] * 18, line(unit_price="TBD", dt="2025-03-08")), warehouse
    )
    assert_rows_equal(metrics_df, [(day, 19, 0, 0, 1, 1, True)])
    metrics_df = maintain_feed_quality(
        deliver(line(item_seq=None, order_ts=None)), warehouse
    )
    assert_rows_equal(metrics_df, [(day, 20, 1, 1, 1, 1, False)])


def test_job_with_trigger_interval_keeps_running_and_processes_new_files(
    spark, deliver, warehouse
):
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            maintain_feed_quality, deliver(line("1")), warehouse, every="1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            deliver(line("2"))
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(job.result().select("row_count"), [(2,)])
