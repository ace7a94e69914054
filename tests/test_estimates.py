"""Tests that compare approximate aggregates and samples with exact results."""

import math
from collections import Counter

from pyspark.sql.functions import desc

from tests.support import (
    assert_rows_equal,
    run_crosscheck_query,
    connect_duckdb,
    collect_rows,
)
from tillhouse.operators.sampling import sample_groups
from tillhouse.reports import estimates, lines


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_buyers(spark, sample_dir):
    exact = run_crosscheck_query(
        sample_dir,
        "transactions_denorm",
        """SELECT ['both', 'category', 'country', 'none'][1 + grouping(category_name, country)], category_name, country,
                  count(*), count(DISTINCT customer_id)
           FROM result GROUP BY CUBE (category_name, country)""",
    )
    actual = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_distinct_buyers(spark, sample_dir))
    }
    assert len(actual) == len(exact)
    assert all(is_close(actual[row[:4]], row[4]) for row in exact)


def test_rolling_buyers(spark, messy_dir):
    purchases = run_crosscheck_query(
        messy_dir,
        "gold_fact_order_items",
        "SELECT transaction_date, customer_id FROM result",
    )
    purchases = [row for row in purchases if None not in row]
    actual = collect_rows(estimates.approx_rolling_buyers(spark, messy_dir))
    assert {day: count for day, count, *_ in actual} == Counter(
        day for day, _ in purchases
    )
    for window_end, _, *buyer_counts in actual:
        for days, estimate in zip((1, 7, 30), buyer_counts):
            assert is_close(
                estimate,
                len(
                    {
                        buyer
                        for day, buyer in purchases
                        if 0 <= (window_end - day).days < days
                    }
                ),
            )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    fact_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2025-01-01', int(id div 200000)) AS transaction_date",
        "string(id % 300000) AS customer_id",
    )
    sketches_df = estimates.daily_buyer_sketches(fact_df)
    assert all(len(row.buyers) < 17_000 for row in sketches_df.collect())
    second_day = (
        estimates.rolling_buyers(sketches_df).orderBy(desc("transaction_date")).first()
    )
    assert is_close(second_day.buyers_1d, 200_000)
    assert is_close(second_day.buyers_7d, 300_000)


def test_order_value_quantiles(spark, sample_dir):
    sql_query = """SELECT date_trunc('month', order_date)::DATE, list(net_sgd ORDER BY net_sgd)
                 FROM result WHERE order_date IS NOT NULL AND unpriced_lines = 0 GROUP BY 1"""
    by_month = dict(run_crosscheck_query(sample_dir, "order_totals", sql_query))
    actual = collect_rows(estimates.approx_order_value_quantiles(spark, sample_dir))
    assert {month: count for month, count, *_ in actual} == {
        month: len(values) for month, values in by_month.items()
    }
    for month, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(by_month[month], start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_hot_keys(spark, sample_dir):
    rows = (
        connect_duckdb(sample_dir)
        .sql("SELECT customer_id, product_id FROM raw_order_items")
        .fetchall()
    )
    exact = Counter(
        pair
        for row in rows
        for pair in zip(("customer_id", "product_id"), row)
        if None not in pair
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_hot_keys(spark, sample_dir))
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * len(rows)
    } <= actual.keys()
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == len(rows)
        assert abs(estimate - exact[key]) <= 0.0025 * len(rows) <= exact[key]


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 500 = 1 THEN 'warm' WHEN id % 3 > 0 THEN string(id) END AS key"
    ((_, key, estimate, _),) = estimates.find_heavy_hitters(
        spark.range(400_000).selectExpr(key_expr), ["key"], 0.005
    ).collect()
    assert key == ""
    assert abs(estimate - 2000) <= 400_000 * 0.005 / 8


def test_preview_returns_subset_of_fact_rows(spark, messy_dir):
    preview_counts = Counter(collect_rows(lines.fact_preview(spark, messy_dir)))
    assert preview_counts.total() == 5
    assert preview_counts <= Counter(
        run_crosscheck_query(messy_dir, "gold_fact_order_items")
    )


def test_audit_sample_keeps_complete_orders_and_is_proportional_by_month(
    spark, sample_dir
):
    sample_df = lines.fact_audit_sample(spark, sample_dir)
    fact_rows = run_crosscheck_query(sample_dir, "gold_fact_order_items")
    sampled_ids = {row.transaction_id for row in sample_df.collect()}
    assert None not in sampled_ids
    assert_rows_equal(sample_df, [row for row in fact_rows if row[3] in sampled_ids])

    sql_query = "SELECT list(DISTINCT transaction_id) FROM result GROUP BY ROLLUP (date_id // 100)"
    for (order_ids,) in run_crosscheck_query(
        sample_dir, "gold_fact_order_items", sql_query
    ):
        expected = 0.02 * len(order_ids)
        assert abs(
            len(sampled_ids.intersection(order_ids)) - expected
        ) <= 1 + 5 * math.sqrt(expected)


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_keys(size, partitions, seed):
        return {
            row.id
            for row in sample_groups(
                spark.range(size).repartition(partitions), "id", 0.1, seed
            ).collect()
        }

    assert sample_keys(500, 1, 42) == {
        key for key in sample_keys(900, 5, 42) if key < 500
    }
    assert sample_keys(500, 1, 42) != sample_keys(500, 1, 43)
