"""Tests that every job runs successfully on empty input feeds."""

import pytest

from tests.support import write_extract
from tillhouse.cli import get_available_reports
from tillhouse.plans import (
    deliveries,
    erasure,
    fact_loads,
    history,
    orders,
    quarantine,
    refresh,
)
from tillhouse.streaming import customers, feed_quality, order_items, sales, sessions

JOBS = [
    *get_available_reports().values(),
    deliveries.bronze_incremental_run,
    fact_loads.fact_incremental_load,
    fact_loads.fact_month_restatement,
    erasure.customer_erasure,
    history.fact_customer_as_of,
    orders.warehouse_order_deliveries,
    quarantine.csv_line_quarantine,
    quarantine.order_items_quarantine,
    refresh.warehouse_full_refresh,
    customers.stream_customer_upsert,
    feed_quality.stream_feed_quality,
    order_items.stream_bronze_order_items,
    order_items.stream_gold_fact,
    sales.stream_category_region_sales,
    sales.stream_hourly_sales,
    sessions.stream_customer_sessions,
]
# These jobs report on feeds, tables or columns, so they return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "bronze_incremental_run": 4,
    "customer_erasure": 8,
    "key_uniqueness_audit": 6,
    "layer_row_counts": 16,
    "nulls_before_and_after": 80,
    "overwrite_versus_merge": 3,
    "table_profile": 41,
    "warehouse_full_refresh": 17,
}


@pytest.fixture(scope="module")
def job_dir(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_feeds(outcomes, job):
    assert len(outcomes[job].result().collect()) == FIXED_ROW_COUNTS.get(
        job.__name__, 0
    )
