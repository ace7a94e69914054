"""End-to-end CLI tests, from extract to reports, covering full refreshes and incremental loads."""

import pytest

from tests.support import assert_rows_equal, line, write_extract
from tillhouse.cli import get_available_reports, main


@pytest.fixture
def places(spark, tmp_path):
    """Unpack an extract with two orders, one in euros, and return the --landing and --warehouse arguments."""
    extract_dir = write_extract(
        tmp_path,
        raw_order_items=[line("1"), line("2", unit_price_currency="EUR")],
        raw_calendar=[("09-03-2025", 2025, "Sunday", 1, 10)],
        raw_products=[{"product_id": "P1"}],
        customer_updates=[{"customer_id": "C1", "batch_no": 1}],
    )
    assert (
        main(["unpack", "--extract", extract_dir, "--landing", f"{tmp_path}/landing"])
        == 0
    )
    return ["--landing", f"{tmp_path}/landing"], [
        "--warehouse",
        f"{tmp_path}/tables",
        "--namespace",
        tmp_path.name,
    ]


def test_refresh_update_restate_and_report(spark, tmp_path, places, capsys):
    landing_args, warehouse_args = places
    assert main(["refresh", *landing_args, *warehouse_args]) == 0
    assert "fact_transactions_denorm" in capsys.readouterr().out
    assert main(["update-dimensions", *landing_args, *warehouse_args]) == 0
    assert (
        main(["restate", *warehouse_args, "--month", "2025-03", "--rate", "eur=102.5"])
        == 0
    )
    assert (
        main(
            [
                "report",
                "sales_by_quarter_category_channel",
                warehouse_args[1],
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        [("Q1-2025", "Not Available", "Website", 2, 2, 4, 124 + 143)],
    )

    capsys.readouterr()
    assert main(["unused-folders", *warehouse_args, "--keep-versions", "1"]) == 0
    superseded = {
        folder.split("/_write=")[0].split("/")[-1]
        for folder in capsys.readouterr().out.splitlines()
    }
    assert superseded == {
        "brz_customers",
        "slv_customers",
        "gld_dim_customers",
        "gld_fact_order_items",
    }

    assert main(["changes", "customers", *warehouse_args]) == 0
    assert "inserted" in capsys.readouterr().out
    assert main(["update-fact", *landing_args, *warehouse_args]) == 0
    assert (
        main(
            [
                "erase",
                *warehouse_args,
                "--requests",
                f"{tmp_path}/customer_updates.parquet",
            ]
        )
        == 0
    )
    assert "/slv_order_items/" in capsys.readouterr().out
    assert (
        main(
            ["merge-deliveries", "landed_on=2025-03-10", *landing_args, *warehouse_args]
        )
        == 1
    )
    assert "must be rebuilt" in capsys.readouterr().err
    assert main(["stream", "fact", "--rebuild", *landing_args, *warehouse_args]) == 0
    assert main(["report", "daily_sales_trend", f"{tmp_path}/nowhere"]) == 1
    assert "needs an extract" in capsys.readouterr().err


def test_incremental_jobs_build_warehouse_without_full_refresh(spark, tmp_path, places):
    landing_args, warehouse_args = places
    for command in (["update-dimensions"], ["update-fact"], ["stream", "feed-quality"]):
        assert main([*command, *landing_args, *warehouse_args]) == 0
    query = f"""SELECT sum(net_amount_sgd), (SELECT string(landed_on) FROM {tmp_path.name}_ops.feed_quality WHERE alert)
                FROM {tmp_path.name}_gold.fact_transactions_denorm"""
    assert main(["sql", *warehouse_args, query, "--output", f"{tmp_path}/out"]) == 0
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(124, "2025-03-10")])


def test_load_inferred_rejects_second_load_and_table_is_readable_from_new_namespace(
    spark, tmp_path
):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "prices.csv").write_text("name,price\nkite,2.5\n")
    warehouse_args = ["--warehouse", f"{tmp_path}/tables", "--namespace"]
    command = [
        "load-inferred",
        "--source",
        f"{tmp_path}/files",
        "--table",
        "prices",
        "--location",
        f"{tmp_path}/table",
    ]
    assert [
        main([*command, *warehouse_args, namespace])
        for namespace in ("loader", "second_loader")
    ] == [0, 1]
    query = "SELECT name, price FROM later_bronze.prices"
    assert (
        main(["sql", *warehouse_args, "later", query, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [("kite", 2.5)])


def test_all_reports_have_docstrings():
    reports = get_available_reports()
    assert {"table_profile", "daily_sales_trend", "customer_segments"} < reports.keys()
    assert all(report.__doc__ for report in reports.values())
