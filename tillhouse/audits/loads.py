"""Audits of incremental loads: per-key merge changes and differences between merge and overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, when

from tillhouse.functions.measures import has_multiple_values
from tillhouse.model.feeds import EXPORT_BATCH, UPSERTED_FEEDS, Feed
from tillhouse.model.layers import BRONZE
from tillhouse.model.shop import Extract
from tillhouse.operators.merge import compare_tables, diff_snapshots
from tillhouse.operators.stacking import stack
from tillhouse.plans.deliveries import create_or_merge, load_feed
from tillhouse.session import run_concurrently
from tillhouse.sources.lineage import INGESTED_AT
from tillhouse.sources.warehouse import Table, Warehouse


def get_changes_since(table: Table, feed: Feed, version: int) -> DataFrame:
    """Return the change status of each non-null key in a bronze dimension since the given table version."""
    columns = list(feed.bronze_columns)
    before_df = table.read(version=version).select(*columns)
    after_df = table.read().select(*columns)
    return diff_snapshots(before_df, after_df, feed.keys, list(feed.lineage)).dropna(
        subset=list(feed.keys)
    )


def get_upserted_keys(table: Table, feed: Feed, version: int) -> DataFrame:
    """Return the keys upserted into a bronze dimension since the given version, grouping null keys together.

    A key is "inserted" if its row count increased, "changed" if any payload fields differ (listed in
    ``changed_fields``), and otherwise "restamped": the same payload with a new ingestion timestamp.
    """
    (ts_col,) = (name for name, source in feed.lineage.items() if source == INGESTED_AT)
    snapshots_df = stack(
        {"before": table.read(version=version), "after": table.read()}, "moment"
    )
    is_after = col("moment") == "after"
    key_stats_df = snapshots_df.groupBy(col(feed.keys[0]).alias("key_value")).agg(
        concat_ws(
            ",", *[when(has_multiple_values(name), name) for name in feed.payload]
        ).alias("fields"),
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        F.max(when(is_after, col(ts_col)))
        .eqNullSafe(F.max(when(~is_after, col(ts_col))))
        .alias("is_untouched"),
    )
    status = when(expr("rows_after > rows_before"), "inserted").when(
        col("fields") != "", "changed"
    )
    return key_stats_df.filter("NOT is_untouched AND rows_after > 0").select(
        "key_value",
        status.otherwise("restamped").alias("status"),
        when(status == "changed", col("fields")).alias("changed_fields"),
        "rows_before",
        "rows_after",
    )


def merge_change_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Run the upserts, and label every key as inserted, changed, restamped, untouched or removed."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.temporary(spark)

    def audit_feed(feed: Feed) -> tuple[str, DataFrame]:
        changes_df = get_changes_since(
            load_feed(extract, warehouse, feed), feed, version=1
        )
        return feed.name, changes_df.withColumnRenamed(feed.keys[0], "key_value")

    return stack(dict(run_concurrently(spark, audit_feed, UPSERTED_FEEDS)), "feed")


def overwrite_versus_merge(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load each feed's first incremental batch both by overwrite and by merge, and count the rows that differ."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.temporary(spark)

    def compare_load_modes(feed: Feed) -> tuple[str, DataFrame]:
        first_batch_no = min(extract.batch_numbers(feed), default=EXPORT_BATCH + 1)
        overwrite_table = warehouse.table(BRONZE, f"{feed.name}_overwritten")
        merge_table = warehouse.table(BRONZE, f"{feed.name}_merged")
        for batch_no, df in (
            (EXPORT_BATCH, extract.export(feed)),
            (first_batch_no, extract.batch(feed, first_batch_no)),
        ):
            overwrite_table.replace(feed.as_bronze(df))
            create_or_merge(merge_table, feed, df, batch_no)
        return feed.name, compare_tables(
            overwrite_table.read(), merge_table.read(), feed.fields
        )

    comparison_df = stack(
        dict(run_concurrently(spark, compare_load_modes, UPSERTED_FEEDS)), "feed"
    )
    return comparison_df.toDF(
        "feed", "overwrite_rows", "merge_rows", "only_in_overwrite", "only_in_merge"
    )
