"""Tests that task sizes stay bounded even with few shuffle partitions. All data is synthetic."""

from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from tests.support import assert_rows_equal, crash_on_publishing, line, write_extract
from tillhouse.operators import joins, sizing
from tillhouse.model.layers import FACT, GOLD
from tillhouse.model.shop import Extract
from tillhouse.plans.fact_loads import restate_month
from tillhouse.plans.refresh import summarize_warehouse, refresh, warehouse_full_refresh
from tillhouse.plans.tables import build_table
from tillhouse.reports.estimates import approx_rolling_buyers
from tillhouse.reports.lines import fact_in_currency, fact_preview
from tillhouse.reports.rates import fact_at_daily_rates
from tillhouse.reports.sales import sales_by_quarter_category_channel
from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize

# These uniform rows compress better in the warehouse than in the extract, so warehouse tables get fewer tasks.
LINES, SHARES = 8000, 32
# Use two shuffle partitions and lower the thresholds so that the test tables count as large.
SMALL_SESSION_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_shop_extract(tmp_path, monkeypatch, get_customer_id):
    """Write a one-day extract and set the target bytes per task to ``1 / SHARES`` of its order lines file."""
    folder = write_extract(
        tmp_path,
        raw_order_items=[
            line(str(n), customer_id=get_customer_id(n), product_id=f"P{n % 500}")
            for n in range(LINES)
        ],
        raw_customers=[{"customer_id": f"C{n}"} for n in range(800)],
        raw_products=[{"product_id": f"P{n}", "brand_code": "B1"} for n in range(500)],
        raw_brands=[("B1", "First", "TOY")],
        raw_category=[("toy", "Toys")],
        raw_calendar=[("09-03-2025", 2025, "SUNDAY", 1, 10)],
    )
    size_bytes = (tmp_path / "raw_order_items.parquet").stat().st_size
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", size_bytes // SHARES)
    return folder


@pytest.fixture
def shop_dir(tmp_path, monkeypatch):
    return write_shop_extract(tmp_path, monkeypatch, lambda n: f"C{n % 800}")


@contextmanager
def in_small_tasks(spark, name, settings=None):
    """Assert that every task in the block that uses execution memory reads fewer than ``LINES / 4`` records."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(name, name)
    try:
        with overridden(spark, SMALL_SESSION_CONF | (settings or {})):
            yield
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    records_per_task = []
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(name)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = context.statusStore().taskList(stage, 0, 1000)
        for metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            if metrics.peakExecutionMemory() > 0:
                records_per_task.append(
                    metrics.shuffleReadMetrics().recordsRead()
                    + metrics.inputMetrics().recordsRead()
                )
    assert 0 < max(records_per_task) < LINES / 4


@pytest.mark.parametrize(
    ("shares", "tasks"), [(0, 2), (50, 50), (700, 200), (1000, 250)]
)
def test_partition_count_scales_with_input_and_plateaus_at_shuffle_bypass_threshold(
    spark, shares, tasks
):
    with overridden(spark, SMALL_SESSION_CONF):
        assert (
            sizing.repartition_by_size(
                spark.range(9, numPartitions=1), ["id"], shares
            ).rdd.getNumPartitions()
            == tasks
        )


def test_stored_bytes_counts_only_input_files_and_handles_special_characters_in_path(
    spark, tmp_path
):
    folder = tmp_path / "100% a+b"
    folder.mkdir()
    write_extract(folder, raw_order_items=[line()])
    file = folder / "raw_order_items.parquet"
    assert sizing.stored_bytes(spark.read.parquet(str(file))) == file.stat().st_size
    assert sizing.stored_bytes(spark.range(9)) == 0


@pytest.mark.parametrize(
    ("broadcast", "hashed", "join"),
    [
        ("10m", 2**20, "BroadcastHashJoin"),
        ("1b", 2**20, "ShuffledHashJoin"),
        ("1b", 1, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_dimension_size_thresholds(
    spark, monkeypatch, capsys, broadcast, hashed, join
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", hashed)
    fact_df = materialize(spark.range(LINES))
    dimension = joins.Dimension("some", materialize(spark.range(9)), "id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        joins.weighted_star_join(fact_df, [dimension]).explain()
    assert join in capsys.readouterr().out


def test_sales_report_cleans_joins_and_aggregates_in_small_tasks(spark, shop_dir):
    with in_small_tasks(spark, shop_dir):
        report_df = sales_by_quarter_category_channel(spark, shop_dir)
        assert_rows_equal(
            report_df,
            [("Q1-2025", "Toys", "Website", LINES, LINES, 2 * LINES, 124 * LINES)],
        )


# The calendar does not grow with sales volume, so the view can always broadcast it. The other dimensions are larger.
BROADCAST_CALENDAR_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",
}


def test_refresh_builds_and_summarizes_tables_in_small_tasks(spark, shop_dir):
    with in_small_tasks(spark, shop_dir, BROADCAST_CALENDAR_CONF):
        summary_df = warehouse_full_refresh(spark, shop_dir).dropna()
        assert_rows_equal(
            summary_df.select("row_count", "net_sgd"), [(LINES, 124 * LINES)] * 2
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_resumed_refresh_finishes_in_small_tasks(spark, shop_dir, warehouse):
    with in_small_tasks(spark, shop_dir, BROADCAST_CALENDAR_CONF):
        with crash_on_publishing(FACT):
            refresh(Extract(spark, shop_dir), warehouse)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        refresh(Extract(spark, shop_dir), warehouse, resume=True)
        summary_df = summarize_warehouse(warehouse).dropna()
        assert_rows_equal(
            summary_df.select("row_count", "net_sgd", "built_in"),
            [(LINES, 124 * LINES, 2)] * 2,
        )


def test_buyer_sketches_are_built_in_small_tasks(spark, shop_dir):
    with in_small_tasks(spark, shop_dir):
        [(_, line_count, *buyer_counts)] = approx_rolling_buyers(
            spark, shop_dir
        ).collect()
    assert line_count == LINES and buyer_counts == pytest.approx([800] * 3, rel=0.05)


def test_daily_rates_are_applied_in_small_tasks_without_broadcast(spark, shop_dir):
    with in_small_tasks(spark, shop_dir):
        assert_rows_equal(
            fact_at_daily_rates(spark, shop_dir).select("fixed_rate_sgd"),
            [(124,)] * LINES,
        )


def test_currency_conversion_runs_in_small_tasks(spark, shop_dir):
    with in_small_tasks(spark, shop_dir):
        assert_rows_equal(
            fact_in_currency(spark, shop_dir).select("net_amount_inr"),
            [(8388,)] * LINES,
        )


def test_month_is_written_validated_and_restated_in_small_tasks(
    spark, shop_dir, warehouse
):
    table = warehouse.table(GOLD, FACT)
    with in_small_tasks(spark, shop_dir):
        build_table(Extract(spark, shop_dir), warehouse, FACT)
        restate_month(table, date(2025, 3, 1), {"USD": 2.0, "SGD": 1.0})
    assert_rows_equal(table.read().groupBy("net_amount_sgd").count(), [(190, LINES)])


def test_preview_sorts_lines_in_small_tasks(spark, shop_dir):
    with in_small_tasks(spark, shop_dir):
        assert_rows_equal(
            fact_preview(spark, shop_dir).select("net_amount_sgd"), [(124,)] * 5
        )


def test_resumed_refresh_splits_skewed_customer_key_across_tasks(
    spark, tmp_path, monkeypatch, warehouse
):
    extract = Extract(
        spark,
        write_shop_extract(
            tmp_path, monkeypatch, lambda n: f"C{n % 800}" if n % 2 else "C0"
        ),
    )
    with in_small_tasks(
        spark,
        extract.folder,
        BROADCAST_CALENDAR_CONF | {"spark.sql.files.minPartitionNum": "16"},
    ):
        with crash_on_publishing(FACT):
            refresh(extract, warehouse)
        refresh(extract, warehouse, resume=True)
        summary_df = summarize_warehouse(warehouse).dropna()
        assert_rows_equal(
            summary_df.select("row_count", "net_sgd", "built_in"),
            [(LINES, 124 * LINES, 2)] * 2,
        )
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "4k"


def count_sort_fallbacks(spark):
    """Count the tasks that fell back to sort-based aggregation for each aggregate in the last SQL execution."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    execution = store.executionsList().last()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    metric_ids = {
        metric.accumulatorId()
        for metric in as_java(execution.metrics())
        if "sort fallback" in metric.name()
    }
    metric_values = as_java(store.executionMetrics(execution.executionId()).toList())
    return [int(pair._2()) for pair in metric_values if pair._1() in metric_ids]


def test_buyer_sketches_for_full_year_avoid_sort_fallback(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(365)]
    lines = [
        line(f"{day}/{n}", dt=str(day), customer_id=f"C{n}")
        for day in days
        for n in range(4)
    ]
    with overridden(spark, SMALL_SESSION_CONF):
        buyers_df = approx_rolling_buyers(
            spark, write_extract(tmp_path, raw_order_items=lines)
        )
        assert set(count_sort_fallbacks(spark)) == {0}
    assert (
        spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")
        == "128"
    )
    assert_rows_equal(buyers_df, [(day, 4, 4, 4, 4) for day in days])


def test_currency_conversion_of_highly_compressed_input_runs_in_small_tasks(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.STORED_BYTES_PER_TASK * SHARES // 2
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", LINES // SHARES)
    with in_small_tasks(spark, shop_dir):
        assert_rows_equal(
            fact_in_currency(spark, shop_dir).select("net_amount_inr"),
            [(8388,)] * LINES,
        )


def test_preview_does_not_buffer_rows_in_scan_tasks_with_many_shuffle_partitions(
    spark, shop_dir
):
    with in_small_tasks(spark, shop_dir, {"spark.sql.shuffle.partitions": "400"}):
        assert_rows_equal(
            fact_preview(spark, shop_dir).select("net_amount_sgd"), [(124,)] * 5
        )


@pytest.mark.parametrize(
    ("shares", "tasks"), [(4, 400), (5, 200), (800, 200), (801, 400), (2000, 500)]
)
def test_high_shuffle_partition_count_is_reduced_only_to_avoid_large_sort(
    spark, shares, tasks
):
    with overridden(
        spark, SMALL_SESSION_CONF | {"spark.sql.shuffle.partitions": "400"}
    ):
        assert (
            sizing.repartition_by_size(
                spark.range(9, numPartitions=1), ["id"], shares
            ).rdd.getNumPartitions()
            == tasks
        )
