"""Operational tests for the batch jobs: reruns, crash recovery and incremental loads."""

import os
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import inline

from tests.support import (
    assert_rows_equal,
    crash_on_publishing,
    line,
    create_order_lines_df,
    collect_rows,
    write_extract,
)
from tillhouse.audits.loads import get_upserted_keys
from tillhouse.errors import DataCheckError, TableError
from tillhouse.model.feeds import BRANDS, CUSTOMERS, FEEDS, ORDER_ITEMS
from tillhouse.model.gold import FACT_COLUMNS
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import (
    BRONZE,
    BUILDS,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT,
    GOLD,
    SILVER,
)
from tillhouse.model.shop import Extract
from tillhouse.model.view import VIEW_NAME
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.deliveries import load_deliveries, load_feed
from tillhouse.plans.fact_loads import (
    RATES_WITH_EURO,
    load_lines,
    quarterly_deliveries,
    restate_month,
)
from tillhouse.plans.quarantine import (
    LINES_SCHEMA,
    validate_order_items,
    validate_product_lines,
)
from tillhouse.plans.refresh import (
    register_warehouse,
    summarize_warehouse,
    refresh,
    refresh_dimensions,
)
from tillhouse.plans.tables import build_table
from tillhouse.plans.upkeep import find_candidate_partitions
from tillhouse.sources.lookups import literal_table
from tillhouse.sources.warehouse import Warehouse

SMALL_SHOP_TABLES = {
    "raw_order_items": [line("1"), line("1"), line("2", customer_id="C2")],
    "raw_calendar": [("09-03-2025", 2025, "SUNDAY", 1, -10)],
    "raw_category": [("toy", "Toys")],
    "raw_brands": [("B1", "First", "TOYS"), ("B2", "Second", "TOY")],
    "raw_products": [{"product_id": "P1", "brand_code": "b1"}],
    "raw_customers": [("C1", None, "IN", "India", "MH")],
    "customer_updates": [
        ("C1", None, "SG", "Singapore", "SG", 1),
        ("C2", None, "IN", "India", "KA", 1),
    ],
    "brand_updates": [
        ("B1", "Renamed", "TOY", 1),
        (None, "Keyless", None, 1),
        ("B2", "This", "TOY", 2),
        ("B2", "That", "TOY", 2),
        ("B3", "Third", "TOY", 10),
    ],
}
BRAND_LOG = [
    ("brands", 0, "created", 2, 2, 0, 2),
    ("brands", 1, "merged", 2, 1, 1, 3),
    ("brands", 2, "refused", 2, 0, 0, 3),
    ("brands", 10, "merged", 1, 1, 0, 4),
]


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    return Extract(
        spark, write_extract(tmp_path_factory.mktemp("shop"), **SMALL_SHOP_TABLES)
    )


@pytest.fixture(scope="module")
def landing(spark, extract):
    return unpack(extract, Landing.temporary(spark), FEEDS, updates=True)


def versions(warehouse):
    return {table.name: table.version().number for table in warehouse.tables()}


def view(warehouse):
    return warehouse.spark.table(f"{warehouse.namespace}_gold.fact_transactions_denorm")


def test_incremental_run_applies_each_batch_exactly_once_across_restarts(
    landing, warehouse
):
    assert_rows_equal(
        load_deliveries(landing, warehouse, [BRANDS], through=0), BRAND_LOG[:1]
    )
    with crash_on_publishing("brz_brands"):
        load_deliveries(landing, warehouse, [BRANDS])
    with crash_on_publishing("brz_brands", after=True):
        load_deliveries(landing, warehouse, [BRANDS])
    assert_rows_equal(load_deliveries(landing, warehouse, [BRANDS]), BRAND_LOG)

    final_version = versions(warehouse)["brz_brands"]
    assert_rows_equal(load_deliveries(landing, warehouse, [BRANDS]), BRAND_LOG)
    assert versions(warehouse)["brz_brands"] == final_version


def test_merge_after_full_load_updates_lineage_only_for_upserted_rows(
    landing, warehouse, caplog
):
    loaded = {
        row.brand_code: row for row in load_bronze(landing, warehouse, BRANDS).collect()
    }
    merged = {
        row.brand_code: row
        for row in load_feed(landing, warehouse, BRANDS).read().collect()
    }
    assert merged["B2"] == (*loaded["B2"], 0)
    assert merged["B1"].ingested_at > loaded["B1"].ingested_at
    assert "/batch_no=1/" in merged["B1"]["_source_file"]
    assert "Refused batch 2 of brands" in caplog.text


def test_update_batch_with_same_number_as_initial_export_is_applied(
    spark, tmp_path, warehouse
):
    extract_dir = write_extract(
        tmp_path,
        raw_customers=[{"customer_id": "C1"}],
        customer_updates=[{"batch_no": 0}],
    )
    log_df = load_deliveries(Extract(spark, extract_dir), warehouse, [CUSTOMERS])
    assert_rows_equal(
        log_df,
        [
            ("customers", 0, "created", 1, 1, 0, 1),
            ("customers", 0, "merged", 1, 1, 0, 2),
        ],
    )


def test_failed_refresh_resumes_in_new_catalog_and_completed_refresh_reruns_in_full(
    spark, landing, warehouse
):
    with crash_on_publishing(FACT):
        refresh(landing, warehouse)
    assert FACT not in versions(warehouse)

    restarted_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_again"
    )
    refresh(landing, restarted_warehouse, resume=True)
    resumed_summary = collect_rows(summarize_warehouse(restarted_warehouse))
    assert set(versions(restarted_warehouse).values()) == {1}
    assert {row for row in resumed_summary if row[-1] == 2} == {
        (FACT, GOLD, 2, 248, 2),
        (VIEW_NAME, GOLD, 1, 124, 2),
    }

    refresh(landing, restarted_warehouse, resume=True)
    assert set(versions(restarted_warehouse).values()) == {2}
    assert_rows_equal(
        summarize_warehouse(restarted_warehouse),
        [(*row[:-1], 1) for row in resumed_summary],
    )


def test_dimension_refresh_updates_view_without_rewriting_unaffected_tables(
    spark, landing, warehouse
):
    refresh(landing, warehouse)
    assert_rows_equal(
        view(warehouse).select("brand_name", "country"), [("First", "India")]
    )
    assert warehouse.table(GOLD, DIM_DATE).read().columns[-2:] == [
        "_ingested_at",
        "_source_file",
    ]
    assert warehouse.table(GOLD, DIM_CUSTOMERS).read().columns[-3:] == [
        "file_name",
        "ingest_timestamp",
        "region",
    ]
    assert "/products/" in warehouse.table(GOLD, DIM_PRODUCTS).read().first().file_name

    refresh_dimensions(landing, warehouse)
    rewritten = {name for name, version in versions(warehouse).items() if version > 1}
    assert rewritten == {
        "brz_brands",
        "slv_brands",
        DIM_PRODUCTS,
        "brz_customers",
        "slv_customers",
        DIM_CUSTOMERS,
    }
    expected = [("Renamed", "Singapore"), ("Renamed", "India")]
    assert_rows_equal(view(warehouse).select("brand_name", "country"), expected)

    reader_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_reader")
    register_warehouse(reader_warehouse)
    assert_rows_equal(view(reader_warehouse).select("brand_name", "country"), expected)


@pytest.mark.parametrize(
    ("name", "faulty"),
    [
        (FACT, lambda df: BUILDS[FACT].transform(df.limit(1))),
        ("slv_customers", lambda df: df),
    ],
    ids=["lost line", "missing phone"],
)
def test_failed_data_check_aborts_build(extract, warehouse, name, faulty):
    patched_builds = {**BUILDS, name: replace(BUILDS[name], transform=faulty)}
    with mock.patch("tillhouse.plans.tables.BUILDS", patched_builds), pytest.raises(
        DataCheckError
    ):
        build_table(extract, warehouse, name)
    assert versions(warehouse) == {}


def test_fact_loads_resume_skip_completed_periods_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    table = warehouse.table(GOLD, FACT)
    lines = [
        line("old", dt="2024-10-01", landed_on=date(2024, 10, 1)),
        line("moved", dt="2024-11-01", landed_on=date(2024, 11, 1)),
        line("moved", dt="2025-02-01", landed_on=date(2025, 2, 1)),
    ]
    batches = {
        str(start): df
        for start, df in quarterly_deliveries(
            create_order_lines_df(spark, lines)
        ).items()
    }
    with crash_on_publishing(FACT, after=True):
        load_lines(table, batches)
    october_files = table.read(["20241001"]).inputFiles()
    load_lines(table, batches)
    load_lines(table, batches)
    assert table.version().number == 2

    next_batch = [
        line("new", landed_on=date(2025, 3, 31)),
        line("moved", dt="2024-12-01", landed_on=date(2025, 1, 1)),
    ]
    load_lines(table, {"later": create_order_lines_df(spark, next_batch)})
    expected = [("old", 20241001), ("moved", 20250201), ("new", 20250309)]
    assert_rows_equal(table.read().select("transaction_id", "date_id"), expected)
    assert table.read(["20241001"]).inputFiles() == october_files != []


def test_second_batch_with_same_date_and_size_is_merged_and_catalog_hides_internal_columns(
    spark, warehouse
):
    table = warehouse.table(GOLD, FACT)
    for order_id in ("1", "2"):
        load_lines(
            table, {f"file {order_id}": create_order_lines_df(spark, [line(order_id)])}
        )
    assert_rows_equal(table.read().select("transaction_id"), [("1",), ("2",)])
    assert tuple(spark.table(table.register()).columns) == FACT_COLUMNS


def test_outlier_ids_do_not_defeat_partition_pruning(spark, warehouse):
    table = warehouse.table(GOLD, FACT)
    load_lines(
        table,
        {
            "first": create_order_lines_df(
                spark, [line(f"{day}000", dt=f"2025-03-{day}") for day in range(10, 20)]
            )
        },
    )
    keys_df = literal_table(
        spark, [("0",), ("15000",), ("99999",)], "transaction_id string"
    )
    assert find_candidate_partitions(table, "transaction_id", keys_df) == {"20250315"}


def test_changed_export_is_merged_once_and_audited_on_live_table(
    spark, tmp_path, warehouse
):
    landing = Landing(spark, str(tmp_path))
    export_path = tmp_path / "brands" / "a.csv"
    export_path.parent.mkdir()
    export_path.write_text(
        "code,name,category\nB1,First,TOY\nB2,Second,TOY\nB3,Third,TOY\n"
    )
    load_bronze(landing, warehouse, BRANDS)
    assert load_feed(landing, warehouse, BRANDS).version().number == 1

    export_path.with_suffix(".csv.bak").write_text(export_path.read_text())
    export_path.write_text(
        "code,name,category\nB1,Renamed,\nB2,Second,TOY\nB4,New,TOY\n"
    )
    for _ in range(2):
        table = load_feed(landing, warehouse, BRANDS)
    assert table.version().number == 2
    assert_rows_equal(
        table.read().select("brand_name"),
        [("Renamed",), ("Second",), ("Third",), ("New",)],
    )
    assert_rows_equal(
        get_upserted_keys(table, BRANDS, 1),
        [
            ("B1", "changed", "brand_name,category_code", 1, 1),
            ("B2", "restamped", None, 1, 1),
            ("B4", "inserted", None, 0, 1),
        ],
    )


def test_incremental_fact_load_after_full_build_requires_rebuild_flag(
    extract, warehouse
):
    table = warehouse.table(GOLD, FACT)
    full_build_df = build_table(extract, warehouse, FACT)
    with pytest.raises(TableError, match="must be rebuilt"):
        load_lines(table, {"all": extract.raw(ORDER_ITEMS)})
    load_lines(table, {"all": extract.raw(ORDER_ITEMS)}, rebuild=True)
    load_lines(table, {"all": extract.raw(ORDER_ITEMS)})
    assert table.version().number == 2
    assert_rows_equal(
        table.read().select(full_build_df.columns), collect_rows(full_build_df)
    )


def test_restate_month_is_idempotent_and_leaves_other_months_unchanged(
    spark, tmp_path, warehouse
):
    eur_lines = [
        line(str(day), dt=day, unit_price_currency="eur")
        for day in ("2025-03-31", "2025-04-01", None)
    ]
    build_table(
        Extract(spark, write_extract(tmp_path, raw_order_items=eur_lines)),
        warehouse,
        FACT,
    )
    table = warehouse.table(GOLD, FACT)
    original_files = set(table.read().inputFiles())
    for month in (date(2025, 3, 1), date(2025, 3, 15), date(1999, 1, 1)):
        restate_month(table, month, RATES_WITH_EURO)
        assert_rows_equal(
            table.read().select("date_id", "net_amount_sgd"),
            [(20250331, 143), (20250401, None), (None, None)],
        )
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_lines_merged_into_restated_month_use_restated_rates(spark, warehouse):
    table = warehouse.table(GOLD, FACT)
    eur_fields = {"unit_price_currency": "EUR"}
    load_lines(
        table, {"first": create_order_lines_df(spark, [line("resent", **eur_fields)])}
    )
    restate_month(table, date(2025, 3, 1), RATES_WITH_EURO)
    next_batch = [
        line("resent", **eur_fields),
        line("late", **eur_fields),
        line("april", **eur_fields, dt="2025-04-01"),
    ]
    load_lines(table, {"later": create_order_lines_df(spark, next_batch)})
    expected = [("resent", 143), ("late", 143), ("april", None)]
    assert_rows_equal(table.read().select("transaction_id", "net_amount_sgd"), expected)


def test_valid_order_lines_are_cleaned_and_invalid_lines_are_quarantined_raw(
    spark, warehouse
):
    lines = [
        line("sound", channel=None),
        line("sound", channel=None),
        line("bad", quantity="1.5", dt=None),
    ]
    quarantined_df = validate_order_items(
        create_order_lines_df(spark, lines), warehouse
    )
    assert_rows_equal(
        quarantined_df.select("order_id", "quantity", inline("faults")),
        [
            ("bad", "1.5", "dt", None, "missing"),
            ("bad", "1.5", "quantity", "1.5", "unparsable"),
        ],
    )
    valid_df = warehouse.table(SILVER, "sound_order_items").read()
    assert_rows_equal(
        valid_df.select("order_id", "quantity", "discount_pct"), [("sound", 2, 10.0)]
    )


def test_valid_product_lines_are_written_with_typed_columns(spark, warehouse):
    csv_lines = ["header", "P1,s,c,b,red,M,Wood,5g,1,2.5,,7", "P2,short"]
    lines_df = literal_table(
        spark,
        [("a.csv", line_no, text) for line_no, text in enumerate(csv_lines)],
        LINES_SCHEMA,
    )
    assert_rows_equal(
        validate_product_lines(lines_df, warehouse),
        [("a.csv", 2, "P2,short", 2, "too_few_fields")],
    )
    accepted_df = warehouse.table(BRONZE, "accepted_products").read()
    assert_rows_equal(
        accepted_df.select("product_id", "width_cm", "height_cm", "rating_count"),
        [("P1", 2.5, None, 7)],
    )


def test_landing_date_uses_file_name_and_falls_back_to_modification_time(
    spark, tmp_path
):
    landing = Landing(spark, f"{tmp_path}/copy of 1999-12-31")
    export_dir = Path(landing.export_path(ORDER_ITEMS))
    export_dir.mkdir(parents=True)
    for name in ("orders_2025-03-10.csv", "undated.csv"):
        (export_dir / name).write_text(f"header\n{name}\n")
        os.utime(
            export_dir / name,
            (0, datetime(2025, 6, 1, tzinfo=timezone.utc).timestamp()),
        )
    assert_rows_equal(
        landing.export(ORDER_ITEMS).select("dt", "landed_on"),
        [
            ("orders_2025-03-10.csv", date(2025, 3, 10)),
            ("undated.csv", date(2025, 6, 1)),
        ],
    )
