"""Tests for the physical plan properties that jobs need to handle large and skewed input."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.support import assert_rows_equal
from tillhouse.model.layers import FACT, GOLD, tables_in
from tillhouse.model.shop import Extract
from tillhouse.model.view import VIEW_NAME, publish_view, transactions
from tillhouse.operators.dedup import dedup
from tillhouse.operators.itemsets import frequent_pairs
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans.tables import build_table
from tillhouse.reports.lines import fact_audit_sample, transactions_keep_orphans
from tillhouse.reports.sales import sales_by_quarter_category_channel
from tillhouse.session import overridden, run_concurrently
from tillhouse.sources.warehouse import Warehouse

# Lower the thresholds so that Spark plans a small test table like a multi-terabyte one.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_split_even_when_joined_to_its_own_aggregate(spark, plan_of):
    df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    min_values_df = df.groupBy("key").agg(F.min("value").alias("smallest"))
    is_split = []
    for joined_df in (
        df.join(min_values_df, "key"),
        skew_safe_join(df, min_values_df, ["key"]),
    ):
        result_df = (
            joined_df.groupBy("key")
            .agg(count_if(col("value") > col("smallest")).alias("n"))
            .agg(F.max("n"))
        )
        assert result_df.collect() == [(49_999,)]
        is_split.append("skew=true" in plan_of(result_df))
    assert is_split == [False, True]


def test_dedup_drops_duplicates_before_its_only_shuffle(spark, plan_of):
    plan = plan_of(dedup(spark.range(10).withColumn("key", col("id") % 2), ["key"]))
    assert plan.count("Exchange") == 1
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_fact_plan_has_one_shuffle_and_no_joins_or_python_udfs(
    spark, messy_dir, plan_of
):
    plan = plan_of(Extract(spark, messy_dir).fact())
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python", plan)


def test_warehouse_reports_use_column_pruning_and_predicate_pushdown(
    spark, messy_dir, warehouse, plan_of
):
    run_concurrently(
        spark,
        lambda name: build_table(Extract(spark, messy_dir), warehouse, name),
        tables_in(GOLD),
    )
    report_df = sales_by_quarter_category_channel(spark, warehouse.root)
    plan = plan_of(report_df, "formatted")
    assert "PartitionFilters: [isnotnull(date_id" in plan
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(customer_id)]" in plan
    assert not re.search(
        "unit_price|coupon_code|Window|Cartesian|NestedLoop|Python", plan
    )
    assert set(report_df.collect()) == set(
        sales_by_quarter_category_channel(spark, messy_dir).collect()
    )
    assert "Exchange" not in plan_of(fact_audit_sample(spark, warehouse.root))


def test_frequent_pairs_handles_large_baskets_without_enumerating_all_pairs(spark):
    size = 60_000
    large_baskets_df = spark.range(size).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id"
    )
    small_baskets_df = spark.range(size).selectExpr("id div 2 AS basket", "id")
    pairs_df = frequent_pairs(
        large_baskets_df.union(small_baskets_df).toDF("basket", "item"), 3
    )
    assert pairs_df.groupBy(
        col("item_b") - col("item_a"), "baskets"
    ).count().collect() == [(1, 3, size // 2)]


@pytest.fixture(scope="module")
def gold(spark, samples):
    """Build the gold tables and the view in a temporary warehouse and return the database name."""
    extract = Extract(spark, str(samples / "sf0.1"))
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark, lambda name: build_table(extract, warehouse, name), tables_in(GOLD)
    )
    return publish_view(warehouse).partition(".")[0]


def test_date_filters_prune_fact_partitions_directly_and_through_view(
    spark, gold, plan_of
):
    march_df = spark.table(f"{gold}.{FACT}").filter(
        "date_id BETWEEN 20250301 AND 20250331"
    )
    assert re.search(
        r"PartitionFilters: \[.*date_id#\d+ >= 20250301", plan_of(march_df, "formatted")
    )
    quarter_df = spark.table(f"{gold}.{VIEW_NAME}").filter("quarter = 'Q1-2025'")
    assert re.search(
        r"PartitionFilters: \[.*dynamicpruningexpression\(date_id",
        plan_of(quarter_df, "formatted"),
    )


def test_view_transaction_date_filter_prunes_fact_partitions_without_changing_results(
    spark, samples, gold, plan_of
):
    march_filter = "transaction_date BETWEEN '2025-03-01' AND '2025-03-31'"
    march_df = spark.table(f"{gold}.{VIEW_NAME}").filter(march_filter)
    assert re.search(
        r"PartitionFilters: \[.*date_id.* >= 2025-03-01", plan_of(march_df, "formatted")
    )
    expected_df = transactions(Extract(spark, str(samples / "sf0.1"))).filter(
        march_filter
    )
    assert march_df.dtypes == expected_df.dtypes
    assert_rows_equal(
        march_df.groupBy("transaction_date").count(),
        expected_df.groupBy("transaction_date").count().collect(),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_view_allows_skew_join_on_guest_account_when_grouping_by_customer(
    spark, gold, plan_of
):
    customer_spend_df = (
        spark.table(f"{gold}.{VIEW_NAME}")
        .groupBy("customer_id")
        .agg(F.sum("net_amount").alias("spent"))
    )
    max_spend_df = customer_spend_df.agg(F.max("spent"))
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        max_spend_df.collect()
    assert re.search(r"skew=true\) \[customer_id", plan_of(max_spend_df))


def test_transactions_keep_orphans_triggers_no_jobs_during_planning(spark, messy_dir):
    spark.sparkContext.setJobGroup("planning", "only planning")
    transactions_keep_orphans(spark, messy_dir)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == []
