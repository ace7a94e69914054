"""Cross-check every job that has an exact SQL equivalent against its reference query, including edge-case rows."""

import pytest

from tests.support import (
    EXTRACT_TABLES,
    assert_rows_equal,
    run_crosscheck_query,
    connect_duckdb,
)
from tillhouse.audits import cleaning, feeds, labels, loads, star
from tillhouse.crosscheck import build_sql
from tillhouse.learning import demand
from tillhouse.model.feeds import FEEDS, UPDATED_FEEDS
from tillhouse.plans import (
    bronze,
    deliveries,
    erasure,
    fact_loads,
    history,
    orders,
    quarantine,
    refresh,
    tables,
)
from tillhouse.reports import baskets, customers, lines, products, rates, sales
from tillhouse.streaming.customers import stream_customer_upsert
from tillhouse.streaming.feed_quality import stream_feed_quality
from tillhouse.streaming.order_items import stream_bronze_order_items, stream_gold_fact
from tillhouse.streaming.sales import stream_category_region_sales, stream_hourly_sales
from tillhouse.streaming.sessions import stream_customer_sessions

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}

JOBS_WITH_MATCHING_SQL_NAMES = [
    bronze.bronze_dimensions_load,
    deliveries.bronze_brands_upsert,
    deliveries.bronze_products_upsert,
    deliveries.bronze_customers_upsert,
    deliveries.bronze_calendar_insert_new,
    deliveries.bronze_incremental_run,
    quarantine.bronze_products_ragged_csv_load,
    quarantine.csv_line_quarantine,
    quarantine.order_items_quarantine,
    tables.silver_brands,
    tables.silver_category,
    tables.silver_products,
    tables.silver_customers,
    tables.silver_calendar,
    tables.gold_dim_products,
    tables.gold_dim_customers,
    tables.gold_dim_date,
    tables.gold_fact_order_items,
    tables.transactions_denorm,
    tables.brand_category_sql,
    fact_loads.fact_incremental_load,
    fact_loads.fact_month_restatement,
    history.customer_history,
    history.fact_customer_as_of,
    rates.fact_at_daily_rates,
    cleaning.layer_row_counts,
    cleaning.lookup_gaps,
    feeds.key_uniqueness_audit,
    feeds.duplicate_keys,
    feeds.dimension_defect_rows,
    feeds.order_line_conflicts,
    feeds.delivery_lateness,
    feeds.landing_volume_audit,
    labels.label_value_counts,
    labels.label_fix_suggestions,
    loads.merge_change_audit,
    loads.overwrite_versus_merge,
    star.orphan_keys,
    star.revenue_reconciliation,
    star.product_brand_audit,
    star.calendar_audit,
    star.unit_price_outliers,
    star.inconsistent_orders,
    lines.transactions_keep_orphans,
    lines.order_totals,
    sales.sales_by_quarter_category_channel,
    sales.daily_sales_trend,
    sales.monthly_category_growth,
    sales.regional_sales_rollup,
    sales.weekday_hour_sales,
    sales.brand_channel_mix,
    sales.coupon_performance,
    sales.currency_totals,
    customers.customer_lifetime_value,
    customers.customer_rfm_scores,
    customers.cohort_retention,
    customers.customer_identity_clusters,
    products.top_products_per_category,
    products.product_abc_classes,
    products.unsold_products,
    products.returns_by_brand,
    products.monthly_sales_bridge,
    baskets.basket_product_pairs,
    baskets.frequent_product_sets,
    baskets.product_copurchase_rank,
    demand.discount_response,
]
SQL_NAMES_BY_JOB = {
    **{job: job.__name__ for job in JOBS_WITH_MATCHING_SQL_NAMES},
    lines.fact_in_currency: "fact_in_inr",
    stream_gold_fact: "gold_fact_order_items",
    stream_customer_upsert: "current_customers",
    stream_hourly_sales: "hourly_sales",
    stream_category_region_sales: "category_region_sales",
    stream_customer_sessions: "customer_sessions",
    stream_feed_quality: "daily_feed_quality",
}


@pytest.fixture(scope="module")
def job_dir(messy_dir):
    return messy_dir


@pytest.mark.parametrize("job", SQL_NAMES_BY_JOB)
def test_job_matches_reference_sql(outcomes, messy_dir, job):
    actual_df = outcomes[job].result()
    expected = connect_duckdb(messy_dir).sql(build_sql(SQL_NAMES_BY_JOB[job]))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_rows_equal(actual_df, expected_rows)


def test_table_profile_matches_per_column_sql_stats(spark, messy_dir):
    connection = connect_duckdb(messy_dir)
    expected = []
    for table in (f"raw_{feed.name}" for feed in FEEDS):
        for position, (name, dtype) in enumerate(
            EXTRACT_TABLES[table].items(), start=1
        ):
            max_length = f"max(length({name}))" if dtype == "string" else "NULL"
            stats_sql = f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}), {max_length} FROM {table}"
            expected.append(
                (table, name, position, dtype, *connection.sql(stats_sql).fetchall()[0])
            )
    assert_rows_equal(feeds.table_profile(spark, messy_dir), expected)


def test_silver_order_items_match_sql_and_share_one_processed_time(spark, messy_dir):
    actual_df = tables.silver_order_items(spark, messy_dir)
    assert_rows_equal(
        actual_df.drop("processed_time"),
        run_crosscheck_query(messy_dir, "silver_order_items"),
    )
    assert actual_df.columns[-1] == "processed_time"
    assert actual_df.select("processed_time").distinct().dropna().count() == 1


def test_bronze_order_items_preserve_all_fields_and_record_source_file(
    spark, messy_dir
):
    actual_df = bronze.bronze_order_items_load(spark, messy_dir)
    assert_rows_equal(
        actual_df.drop("file_name", "ingest_timestamp"),
        run_crosscheck_query(messy_dir, "order_items_as_loaded"),
    )
    rows = actual_df.collect()
    assert all(
        str(row.landed_on) in row.file_name and row.file_name.endswith(".csv")
        for row in rows
    )
    assert len({row.ingest_timestamp for row in rows} - {None}) == 1


def test_bronze_stream_ingests_each_row_exactly_once(spark, messy_dir):
    actual_df = stream_bronze_order_items(spark, messy_dir).dropna(
        subset=["file_name", "ingest_timestamp"]
    )
    expected = run_crosscheck_query(
        messy_dir, "order_items_as_loaded", "SELECT * EXCLUDE (landed_on) FROM result"
    )
    assert_rows_equal(actual_df.drop("file_name", "ingest_timestamp"), expected)


def connect_with_csv_semantics(extract_dir):
    connection = connect_duckdb(extract_dir)
    for feed in FEEDS:
        empty_to_null = [
            f"{name} = nullif({name}, '')"
            for name, dtype in feed.types.items()
            if dtype == "string"
        ]
        connection.sql(f"UPDATE raw_{feed.name} SET {', '.join(empty_to_null)}")
    return connection


def test_full_refresh_matches_sql_with_csv_null_semantics(spark, messy_dir):
    expected = (
        connect_with_csv_semantics(messy_dir)
        .sql(build_sql("warehouse_full_refresh"))
        .fetchall()
    )
    assert_rows_equal(refresh.warehouse_full_refresh(spark, messy_dir), expected)


def test_all_layers_match_full_refresh_after_each_order_batch(spark, messy_dir):
    connection = connect_with_csv_semantics(messy_dir)
    expected = []
    quarters_sql = "SELECT DISTINCT date_trunc('quarter', landed_on)::DATE FROM raw_order_items ORDER BY 1 DESC"
    for (quarter_start,) in connection.sql(quarters_sql).fetchall():
        table_metrics = {
            row[0]: row[2:]
            for row in connection.sql(build_sql("warehouse_full_refresh")).fetchall()
        }
        table_names = (
            "brz_order_items",
            "slv_order_items",
            "gld_fact_order_items",
            "fact_transactions_denorm",
        )
        counts, sums = zip(*map(table_metrics.get, table_names))
        (quantity_row,) = connection.sql(
            f"SELECT sum(quantity) FROM ({build_sql('silver_order_items')})"
        ).fetchall()
        expected.append((quarter_start, *counts, *quantity_row, *sums[2:]))
        connection.execute(
            "DELETE FROM raw_order_items WHERE landed_on >= ?", [quarter_start]
        )
    assert_rows_equal(orders.warehouse_order_deliveries(spark, messy_dir), expected)


def test_erasure_deletes_only_requested_customers_from_all_tables(spark, messy_dir):
    statements = {
        "brz_customers": "FROM raw_customers",
        "slv_customers": build_sql("silver_customers"),
        "gld_dim_customers": build_sql("gold_dim_customers"),
        "customer_history": build_sql("customer_history"),
        "brz_order_items": "FROM raw_order_items",
        "slv_order_items": build_sql("silver_order_items"),
        "gld_fact_order_items": build_sql("gold_fact_order_items"),
        "fact_transactions_denorm": build_sql("transactions_denorm"),
    }
    expected = []
    for name, statement in statements.items():
        connection = (
            connect_duckdb(messy_dir)
            if name == "customer_history"
            else connect_with_csv_semantics(messy_dir)
        )
        predicate = "coalesce(customer_id IN (SELECT customer_id FROM erasure_requests WHERE customer_id != ''), false)"
        expected += connection.sql(f"""
            SELECT '{name}', count(*), count_if(listed), count(DISTINCT customer_id) FILTER (listed),
                   count_if(NOT listed), 0, {"sum(net_amount_sgd) FILTER (NOT listed)" if "fact" in name else "NULL"}
            FROM (SELECT *, {predicate} AS listed FROM ({statement}))""").fetchall()
    assert_rows_equal(erasure.customer_erasure(spark, messy_dir), expected)


def test_incremental_refresh_matches_view_before_and_after_merges(spark, messy_dir):
    connection = connect_duckdb(messy_dir)

    def get_view_totals():
        select_clause = "SELECT quarter, category_name, country, count(*), coalesce(sum(net_amount_sgd), 0)"
        rows = connection.sql(
            f"{select_clause} FROM ({build_sql('transactions_denorm')}) GROUP BY ALL"
        ).fetchall()
        return {row[:3]: row[3:] for row in rows}

    before = get_view_totals()
    for feed in UPDATED_FEEDS:
        merge_sql = build_sql(
            f"bronze_{feed.name}_{'insert_new' if feed.insert_only else 'upsert'}"
        )
        connection.sql(
            f"CREATE OR REPLACE TABLE raw_{feed.name} AS SELECT * EXCLUDE (batch_no) FROM ({merge_sql})"
        )
    after = get_view_totals()

    assert before != after
    expected = []
    for group_key in before | after:
        line_counts, sums = zip(
            before.get(group_key, (0, 0)), after.get(group_key, (0, 0))
        )
        expected.append((*group_key, *line_counts, *sums))
    assert_rows_equal(refresh.warehouse_incremental_refresh(spark, messy_dir), expected)
