"""Tests for how many rows and bytes the jobs shuffle, sort and write. All order lines are synthetic."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, month, sha2

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_rows_equal,
    write_landing_csv,
    line,
    create_order_lines_df,
    write_extract,
)
from tillhouse.audits.feeds import check_landing_volumes
from tillhouse.learning.recommendations import recommend
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.landing import Landing
from tillhouse.model.layers import DIM_CUSTOMERS, DIM_PRODUCTS, FACT, GOLD, OPS_LAYER
from tillhouse.model.shop import Extract
from tillhouse.model.silver import clean_order_items
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.fact_loads import load_lines, merge_lines
from tillhouse.plans.orders import update_orders
from tillhouse.plans.tables import transactions_denorm
from tillhouse.reports.lines import (
    fact_in_currency,
    fact_preview,
    transactions_keep_orphans,
)
from tillhouse.reports.products import monthly_sales_bridge
from tillhouse.reports.sales import sales_by_quarter_category_channel
from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.sales import append_new_lines, maintain_category_region_sales


@contextmanager
def traffic(spark):
    """Yield an object populated on exit with total shuffle and output metrics for the stages run in the block."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        marker_rdd = context.parallelize(
            spark._jvm.PythonUtils.toSeq([0]),
            1,
            spark._jvm.scala.reflect.ClassTag.Any(),
        )
        marker_rdd.count()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    metrics = SimpleNamespace()
    yield metrics
    stages = []
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(context.statusStore().lastStageAttempt(stage_id))
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written_rows = sum(stage.outputRecords() for stage in stages)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def orders(spark, start, end):
    """Return one raw order line per order ID in ``[start, end)``, all with the same date."""
    order_ids_df = spark.range(start, end, numPartitions=2).select(
        col("id").cast("string").alias("order_id")
    )
    template_df = create_order_lines_df(spark, [line()])
    return materialize(
        order_ids_df.crossJoin(template_df.drop("order_id")).select(
            *template_df.columns
        )
    )


def test_merge_writes_new_lines_once_and_applies_corrections(spark, warehouse):
    table = warehouse.table(GOLD, FACT)
    merge_lines(table, orders(spark, 0, 1000), latest_wins=False)
    batch_df = orders(spark, 990, 3000).withColumn("quantity", lit("1"))
    with traffic(spark) as metrics:
        merge_lines(table, batch_df, latest_wins=False)
    assert_rows_equal(table.read().groupBy("quantity").count(), [(1, 2010), (2, 990)])
    assert 3000 <= metrics.written_rows < 3300


def test_new_orders_are_written_once_per_layer(spark, tmp_path, warehouse):
    landing = Landing(spark, str(tmp_path))
    write_landing_csv(
        landing, "a.csv", *[line(str(order_id)) for order_id in range(1000)]
    )
    update_orders(landing, warehouse)
    write_landing_csv(
        landing,
        "b.csv",
        *[line(str(order_id), quantity="1") for order_id in range(990, 3000)],
    )
    with traffic(spark) as metrics:
        update_orders(landing, warehouse)
    assert_rows_equal(
        warehouse.table(GOLD, FACT).read().groupBy("quantity").count(),
        [(1, 2010), (2, 990)],
    )
    assert 2010 + 2 * 3000 <= metrics.written_rows < 8500


def test_denormalized_view_joins_wide_attributes_after_last_shuffle(
    spark, tmp_path, plan_of
):
    view_df = transactions_denorm(spark, write_extract(tmp_path, **EDGE_CASE_ROWS))
    assert re.findall(r"Join \[(\w+)", plan_of(view_df))[:3] == [
        "date_id",
        "product_id",
        "customer_id",
    ]


def test_late_arriving_line_does_not_shuffle_existing_partition_rows(spark, warehouse):
    table = warehouse.table(GOLD, FACT)
    late_df = orders(spark, 90_000, 90_001)
    load_lines(table, {"first": orders(spark, 0, 5000)})
    with traffic(spark) as metrics:
        load_lines(table, {"late": late_df})
    assert table.read().count() == 5001
    assert 0 < metrics.shuffled_rows < 1000


def test_erasure_does_not_shuffle_retained_rows(spark, warehouse):
    table = warehouse.table(GOLD, FACT)
    table.replace(
        orders(spark, 0, 5000).withColumn("customer_id", col("order_id")),
        partition_by="landed_on",
    )
    with traffic(spark) as metrics:
        erase_customers(warehouse, spark.sql("SELECT '7' AS customer_id"))
    assert table.read().count() == 4999
    assert 0 < metrics.shuffled_rows < 100


def test_streaming_category_totals_write_each_input_line_once(
    spark, tmp_path, warehouse
):
    warehouse.table(GOLD, DIM_PRODUCTS).replace(
        spark.sql("SELECT 'P1' AS product_id, 'Toys' AS category_name")
    )
    warehouse.table(GOLD, DIM_CUSTOMERS).replace(
        spark.sql("SELECT 'C1' AS customer_id, 'West' AS region")
    )
    landing = Landing(spark, str(tmp_path))
    write_landing_csv(landing, "a.csv", line("0"))
    maintain_category_region_sales(landing.order_stream(), warehouse)
    write_landing_csv(
        landing, "b.csv", *[line(str(order_id)) for order_id in range(2000)]
    )
    with traffic(spark) as metrics:
        totals_df = maintain_category_region_sales(landing.order_stream(), warehouse)
    assert_rows_equal(
        totals_df.select("category_name", "region", "line_count"),
        [("Toys", "West", 2000)],
    )
    assert 2000 <= metrics.written_rows < 2200


def test_sales_bridge_cleans_feed_once_and_excludes_non_sales(spark, tmp_path, plan_of):
    non_sales = [
        {"quantity": "-1"},
        {"unit_price_currency": "EUR"},
        {"product_id": None},
    ]
    lines = [line("a"), line("b", dt=None)]
    lines += [
        line(f"{day}{fields}", dt=day, **fields)
        for fields in non_sales
        for day in ("2025-03-09", "2025-06-01")
    ]
    bridge_df = monthly_sales_bridge(
        spark, write_extract(tmp_path, raw_order_items=lines)
    )
    assert "RLIKE" not in plan_of(bridge_df)
    assert_rows_equal(
        bridge_df.select(month("month_start"), "gained_sgd", "sold_sgd"),
        [(3, 124, 124)],
    )


def test_new_lines_are_deduplicated_and_partitioned_by_day_in_one_shuffle(
    spark, warehouse
):
    seen_table = warehouse.table(GOLD, "seen")
    lines_df = orders(spark, 0, 2000)
    with traffic(spark) as metrics:
        append_new_lines(seen_table, lines_df)
    assert metrics.shuffled_rows == 2000
    append_new_lines(
        seen_table, orders(spark, 1990, 2010).union(orders(spark, 2000, 2020))
    )
    assert seen_table.read().count() == 2020


def assert_no_buffering_before_shuffle(plan):
    """Assert that the plan has no sort or aggregate between the raw order line scan and its first shuffle."""
    plan_parts = re.split(r"FileScan parquet \[dt#", plan)
    assert len(plan_parts) > 1
    assert not re.search("Sort|Aggregate", plan_parts[0].rpartition("Exchange")[2])


def test_fact_sorts_lines_only_after_shuffle(spark, tmp_path, plan_of):
    fact_df = Extract(
        spark,
        write_extract(tmp_path, raw_order_items=[line(quantity="3"), line(), line()]),
    ).fact()
    assert_no_buffering_before_shuffle(plan_of(fact_df))
    assert_rows_equal(fact_df.select("quantity"), [(2,)])


def test_popular_recommendations_are_not_reshuffled_per_lookup(spark):
    history_df = spark.range(5000).selectExpr(
        "string(id) AS customer_id",
        "string(id) AS transaction_id",
        "string(id % 50 + 10) AS product_id",
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), traffic(
        spark
    ) as metrics:
        recommendations = recommend(history_df).collect()
    first_customer_ranking = sorted(
        (row.place, row.product_id) for row in recommendations if row.customer_id == "0"
    )
    assert first_customer_ranking == [(rank, str(10 + rank)) for rank in range(1, 11)]
    assert len(recommendations) == 50_000 and metrics.shuffled_rows < 3 * len(
        recommendations
    )


def test_transactions_keep_orphans_joins_wide_attributes_last_and_broadcasts_calendar(
    spark, tmp_path, plan_of
):
    plan = plan_of(
        transactions_keep_orphans(spark, write_extract(tmp_path, **EDGE_CASE_ROWS))
    )
    joins = re.findall(r"(\w+)Join \[(?:\w+\()*(\w+)", plan)[:3]
    assert [key for _, key in joins] == ["date_id", "product_id", "customer_id"]
    assert joins[0][0] == "BroadcastHash"


def test_quarterly_sales_report_does_not_buffer_rows_before_shuffle(
    spark, tmp_path, plan_of
):
    assert_no_buffering_before_shuffle(
        plan_of(
            sales_by_quarter_category_channel(
                spark, write_extract(tmp_path, **EDGE_CASE_ROWS)
            )
        )
    )


def test_silver_from_bronze_table_does_not_buffer_rows_before_shuffle(
    spark, tmp_path, warehouse, plan_of
):
    landing = Landing(spark, str(tmp_path))
    write_landing_csv(landing, "a.csv", line())
    assert_no_buffering_before_shuffle(
        plan_of(clean_order_items(load_bronze(landing, warehouse, ORDER_ITEMS)))
    )


def test_currency_conversion_does_not_buffer_rows_before_shuffle(
    spark, tmp_path, plan_of
):
    assert_no_buffering_before_shuffle(
        plan_of(fact_in_currency(spark, write_extract(tmp_path, **EDGE_CASE_ROWS)))
    )


def test_fact_preview_does_not_buffer_rows_before_shuffle(spark, tmp_path, plan_of):
    assert_no_buffering_before_shuffle(
        plan_of(fact_preview(spark, write_extract(tmp_path, **EDGE_CASE_ROWS)))
    )


def test_volume_audit_shuffles_lines_once(spark):
    duplicated_df = (
        orders(spark, 0, 2000).withColumn("copy", explode(lit([1, 2]))).drop("copy")
    )
    with traffic(spark) as metrics:
        assert_rows_equal(
            check_landing_volumes(duplicated_df).select("row_count", "distinct_rows"),
            [(4000, 2000)],
        )
    assert 4000 <= metrics.shuffled_rows < 4100


def test_load_shuffles_row_payload_once(spark, warehouse):
    table = warehouse.table(GOLD, FACT)
    incompressible_col = sha2("order_id", 512)
    for start in (0, 10_000):
        batch_df = materialize(
            orders(spark, start, start + 5000).withColumn(
                "product_id", incompressible_col
            )
        )
        with traffic(spark) as metrics:
            load_lines(table, {str(start): batch_df})
        assert 5000 * 128 < metrics.shuffled_bytes < 2 * 5000 * 128
    assert table.read().count() == 10_000


def test_load_deduplicates_line_versions_across_dates_within_a_batch(spark, warehouse):
    table, expected = warehouse.table(GOLD, FACT), []
    cases = [
        (("2025-03-09", "2025-03-01", "2025-03-09"), 20250301),
        ((None, "2025-03-02"), 20250302),
        (("2025-03-03", "0 never"), None),
        ((None, "1970-01-01"), 19700101),
        ((None, "never"), None),
    ]
    for item_seq in ("1", None):
        lines = [line(str(days), item_seq, dt=day) for days, _ in cases for day in days]
        load_lines(table, {str(item_seq): create_order_lines_df(spark, lines)})
        expected += [(str(days), expected_date_id) for days, expected_date_id in cases]
        assert_rows_equal(table.read().select("transaction_id", "date_id"), expected)


def test_streaming_category_totals_drop_unused_derived_columns(
    spark, tmp_path, warehouse
):
    warehouse.table(GOLD, DIM_PRODUCTS).replace(
        spark.sql("SELECT 'P1' AS product_id, 'Toys' AS category_name")
    )
    warehouse.table(GOLD, DIM_CUSTOMERS).replace(
        spark.sql("SELECT 'C1' AS customer_id, 'West' AS region")
    )
    landing = Landing(spark, str(tmp_path))
    state_table = warehouse.table(OPS_LAYER, "category_region_lines")
    write_landing_csv(landing, "a.csv", line("1", quantity="3"), line("2"))
    maintain_category_region_sales(landing.order_stream(), warehouse)
    assert not {"transaction_ts", "unit_price", "gross_amount", "net_amount"} & set(
        state_table.read().columns
    )

    # A state table written with the full fact schema remains compatible.
    merge_lines(
        state_table, landing.export(ORDER_ITEMS), latest_wins=False, rebuild=True
    )
    write_landing_csv(landing, "b.csv", line("1"), line("3"))
    totals_df = maintain_category_region_sales(landing.order_stream(), warehouse)
    assert_rows_equal(totals_df.select("line_count", "net_sgd"), [(3, 372)])
