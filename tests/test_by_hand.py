"""Tests for reports and audits using hand-computed cases and faults injected into the sample feeds."""

from datetime import date, timedelta

from pyspark.sql.functions import col, crc32

from tests.support import (
    assert_rows_equal,
    create_fact_df,
    line,
    collect_rows,
    write_extract,
)
from tillhouse.audits.cleaning import layer_row_counts, lookup_gaps
from tillhouse.audits.feeds import check_landing_volumes
from tillhouse.audits.star import inconsistent_orders
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.shop import Extract
from tillhouse.plans.history import fact_customer_as_of
from tillhouse.reports.products import monthly_sales_bridge, returns_by_brand
from tillhouse.reports.rates import convert_at_daily_rates
from tillhouse.sources.lookups import literal_table


def test_volume_check_flags_duplicated_and_missing_files_with_few_false_positives(
    spark, samples
):
    lines_df = Extract(spark, str(samples / "sf0.1")).raw(ORDER_ITEMS)
    landed_on = col("landed_on")
    duplicated_days = [date(2024, 11, 5) + timedelta(10 * i) for i in range(30)]
    partial_days = [day + timedelta(3) for day in duplicated_days[10:20]]
    missing_day = date(2025, 7, 8)
    is_dropped = (landed_on == missing_day) | (
        landed_on.isin(partial_days) & (crc32("order_id") % 2 == 0)
    )
    faulty_df = lines_df.filter(~is_dropped).union(
        lines_df.filter(landed_on.isin(duplicated_days))
    )
    statuses = dict(
        collect_rows(check_landing_volumes(faulty_df).select(landed_on, "status"))
    )
    assert [statuses.pop(day) for day in (*duplicated_days, missing_day)] == [
        "doubled"
    ] * 30 + ["missing"]
    # The seventh partial day is a sales peak, so half its volume is still within the normal range.
    assert [statuses.pop(day) for day in partial_days] == ["low"] * 6 + ["usual"] + [
        "low"
    ] * 3
    assert "doubled" not in statuses.values()
    assert list(statuses.values()).count("usual") > 0.8 * sum(
        day < date(2025, 10, 1) for day in statuses
    )


def test_sales_bridge_is_continuous_across_month_without_sales(spark, tmp_path):
    lines = [
        line("1", dt="2025-01-09"),
        line("2"),
        line("3", dt="2025-04-01", quantity="4", unit_price="60"),
    ]
    expected = [
        (date(2025, 1, 1), 0, 0.0, 0.0, 124, 0, 124),
        (date(2025, 2, 1), 124, 0.0, 0.0, 0, 124, 0),
        (date(2025, 3, 1), 0, 0.0, 0.0, 124, 0, 124),
        (date(2025, 4, 1), 124, 39.0, 124.0, 0, 0, 287),
    ]
    assert_rows_equal(
        monthly_sales_bridge(spark, write_extract(tmp_path, raw_order_items=lines)),
        expected,
    )


def test_returns_inconsistent_orders_and_row_counts_on_small_extract(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        raw_order_items=[
            line("1"),
            line("1"),
            line("1", "4", channel="app"),
            line("2", quantity="-1", tax_amount="0"),
        ],
        raw_calendar=[("09-03-2025", 2025, "Sunday", 1, 10)],
        raw_products=[{"product_id": "P1"}],
        raw_customers=[{"customer_id": "C1"}, {}],
    )
    assert_rows_equal(
        returns_by_brand(spark, extract_dir),
        [("Not Available", None, "Not Available", 4, 1, 0.25, 58)],
    )
    assert_rows_equal(
        inconsistent_orders(spark, extract_dir).select(
            "transaction_id", "missing_lines"
        ),
        [("1", 2)],
    )
    counts = {
        row.table_name: row.row_count
        for row in layer_row_counts(spark, extract_dir).collect()
    }
    table_names = (
        "brz_order_items",
        "slv_order_items",
        "brz_customers",
        "slv_customers",
    )
    assert [counts[name] for name in table_names] == [4, 3, 2, 1]


def test_lookup_gaps_reports_missing_rates_and_regions(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        raw_order_items=[
            line("1"),
            line("2", unit_price_currency="eur"),
            line("3", unit_price_currency="EUR "),
        ],
        raw_customers=[
            ("C1", None, "IN", "India", "MH"),
            ("C2", None, "IN", "India", "mh"),
        ],
    )
    assert_rows_equal(
        lookup_gaps(spark, extract_dir),
        [("rates", "EUR", None, None, 2), ("regions", None, "India", "mh", 1)],
    )


def test_conversion_uses_latest_valid_rate_as_of_order_date(spark):
    friday = date(2025, 3, 7)
    sunday = date(2025, 3, 9)
    quotes = [
        ("USD", friday, 90.0, 1),
        ("usd ", friday, 80.0, 2),
        ("USD", sunday, 0.0, 1),
        ("SGD", friday, 50.0, 1),
    ]
    quotes += [("USD", date(2025, 3, 10), 70.0, 1), ("INR", friday, 2.0, 1)]
    lines = [line("usd"), line("inr", unit_price_currency="INR")]
    lines += [line("early", dt="2025-03-06"), line("never", dt=None)]
    rates_df = literal_table(
        spark, quotes, "currency string, rate_date date, inr_rate double, revision int"
    )
    assert_rows_equal(
        convert_at_daily_rates(create_fact_df(spark, lines), rates_df).select(
            "transaction_id", "rate_date", "daily_rate_sgd"
        ),
        [
            ("usd", friday, 152),
            ("inr", sunday, 2),
            ("early", None, None),
            ("never", None, None),
        ],
    )


def test_customer_region_change_does_not_reassign_historical_sales(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        raw_order_items=[
            line("before", dt="2025-03-02"),
            line("after", dt="2025-03-03"),
            line("undated", dt=None),
        ],
        raw_customers=[("C1", None, "IN", "India", "MH")],
        customer_updates=[("C1", None, "SG", "Singapore", "SG", 2)],
    )
    expected = [
        ("before", 1, "West India"),
        ("after", 2, "Singapore"),
        ("undated", None, None),
    ]
    actual_df = fact_customer_as_of(spark, extract_dir).select(
        "transaction_id", "version", "region", "current_region"
    )
    assert_rows_equal(actual_df, [(*row, "Singapore") for row in expected])
