"""Tests for intentional edge-case behavior in the silver and gold transformations, each using a minimal input."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, line, create_order_lines_df, write_extract
from tillhouse.audits.cleaning import (
    cleaning_rule_effects,
    field_format_audit,
    nulls_before_and_after,
)
from tillhouse.audits.feeds import table_profile
from tillhouse.model import gold, silver
from tillhouse.model.layers import DIM_CUSTOMERS, DIM_DATE, DIM_PRODUCTS, downstream_of
from tillhouse.model.shop import Extract
from tillhouse.model.view import transactions


@pytest.fixture
def shop(spark, tmp_path):
    return lambda **tables: Extract(spark, write_extract(tmp_path, **tables))


def test_order_line_deduplication_compares_and_ranks_raw_strings(shop):
    lines = [line("7", "1", quantity=quantity) for quantity in ("9", "10", None)] + [
        line("7", "01")
    ]
    assert_rows_equal(
        shop(raw_order_items=lines).fact().select("seq_no", "quantity"),
        [(1, 10), (1, 2)],
    )


def test_product_brand_and_category_names_come_from_brand_lookup(shop):
    products_df = shop(
        raw_category=[("toy", "Toys"), ("toy", "Zoo"), ("TOY", None), ("bks", "Books")],
        raw_brands=[
            ("NO-VA", " Nova ", "TOYS"),
            ("lower", "Lower", "BKS"),
            ("LOST", "Lost", "MISC"),
        ],
        raw_products=[
            {"category_code": "bks", "brand_code": code}
            for code in ("nova", "lower", "lost", None)
        ],
    ).table(DIM_PRODUCTS)
    missing = silver.NOT_AVAILABLE
    assert_rows_equal(
        products_df.select(
            "brand_code", "brand_name", "category_code", "category_name"
        ),
        [
            ("NOVA", "Nova", "BKS", "Toys"),
            ("NOVA", "Nova", "BKS", missing),
            ("LOWER", missing, "BKS", missing),
            ("LOST", missing, "BKS", missing),
            (None, missing, "BKS", missing),
        ],
    )


def test_region_lookup_requires_exact_country_and_state_match(shop):
    locations = [
        ("Australia", "WA"),
        ("United States", "WA"),
        ("India", None),
        ("India", "mh"),
    ]
    extract = shop(
        raw_customers=[("C1", None, None, *location) for location in locations]
        + [(None, "1", "IN", "India", "MH")]
    )
    result_df = extract.table(DIM_CUSTOMERS).select("country", "state", "region")
    assert_rows_equal(
        result_df,
        [
            (*location, region)
            for location, region in zip(locations, ["West", "Other", "Other", "Other"])
        ],
    )

    custom_regions_df = gold.dim_customers(
        extract.table("slv_customers"), {"United States": {"Pacific": ["WA"]}}
    )
    assert_rows_equal(
        custom_regions_df.filter("region <> 'Other'").select("country", "region"),
        [("United States", "Pacific")],
    )


def test_calendar_labels_use_source_values_and_unparseable_dates_deduplicate_to_one_row(
    shop,
):
    calendar_rows = [
        ("10-03-2025", 1999, "SUNDAY", 4, -5),
        ("09-03-2025", 2025, " sunday", None, 10),
        ("31-02-2025", 2025, "b", 1, 1),
        (None, 2025, "a", 1, 1),
    ]
    assert_rows_equal(
        shop(raw_calendar=calendar_rows).table(DIM_DATE),
        [
            (
                20250310,
                date(2025, 3, 10),
                1999,
                "March",
                "Sunday",
                1,
                "Q4-1999",
                "Week5-1999",
            ),
            (
                20250309,
                date(2025, 3, 9),
                2025,
                "March",
                " Sunday",
                0,
                "",
                "Week10-2025",
            ),
            (None, None, 2025, None, "A", 0, "Q1-2025", "Week1-2025"),
        ],
    )


def test_order_line_with_unknown_customer_is_in_fact_but_not_in_view(shop):
    extract = shop(
        raw_order_items=[line("1"), line("2", customer_id="stranger")],
        raw_calendar=[("09-03-2025", 2025, "Sunday", 1, 10)],
        raw_products=[{"product_id": "P1"}],
        raw_customers=[{"customer_id": "C1"}],
    )
    assert extract.fact().count() == 2
    assert_rows_equal(
        transactions(extract).select("transaction_id", "net_amount_sgd", "hour_of_day"),
        [("1", 124, 2)],
    )


def test_exchange_rates_and_reporting_currency_are_configurable(spark):
    cleaned_df = silver.clean_order_items(create_order_lines_df(spark, [line()]))
    assert_rows_equal(
        gold.fact_order_items(cleaned_df, {"USD": 3, "EUR": 2}, "EUR").select(
            "net_amount_eur"
        ),
        [(143,)],
    )


def test_downstream_of_returns_only_dependent_tables():
    assert downstream_of(["brz_brands"]) == ["slv_brands", DIM_PRODUCTS]


def test_audits_report_cleaning_effects_per_field(spark, tmp_path):
    prices = ["$5.50", "$12.25", "1,200.00", "TBD", None]
    extract_dir = write_extract(
        tmp_path, raw_order_items=[line(unit_price=price) for price in prices]
    )
    assert {
        ("order_items", "unit_price", "$5.50", "5.5", 1),
        ("order_items", "unit_price", None, None, 1),
        ("order_items", "order_ts", "2025-03-09 02:30:00", "2025-03-09 02:30:00", 5),
    } < set(cleaning_rule_effects(spark, extract_dir).collect())
    assert_rows_equal(
        field_format_audit(spark, extract_dir)
        .filter("field_name = 'unit_price'")
        .drop("feed", "field_name"),
        [("$9.9", 2, 0, "$12.25"), ("9,9.9", 1, 1, "1,200.00"), ("a", 1, 1, "TBD")],
    )
    assert_rows_equal(
        nulls_before_and_after(spark, extract_dir)
        .filter("column_name = 'unit_price'")
        .drop("column_name"),
        [("order_items", "raw", 1), ("order_items", "cleaned", 3)],
    )
    profile_rows = table_profile(spark, extract_dir).collect()
    assert len(profile_rows) == 41
    assert ("raw_order_items", "unit_price", 9, "string", 5, 1, 4, 8) in profile_rows
    assert ("raw_order_items", "landed_on", 14, "date", 5, 0, 1, None) in profile_rows
