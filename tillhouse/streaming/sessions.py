"""Streaming sessionization of order lines, where a late-arriving order can merge two sessions.

Spark's ``session_window`` needs a watermark, which would drop late orders, and processes each customer
in one task, which the guest account would heavily skew. State is therefore kept in a separate table with
one row per session and order, which is aggregated into the sessions table.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sequence, unix_date

from tillhouse.functions.dates import utc_date_sql
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.layers import GOLD, OPS_LAYER
from tillhouse.model.shop import open_shop
from tillhouse.model.silver import order_item_rules
from tillhouse.operators.sessions import sessionize
from tillhouse.plans.upkeep import sync_derived_partitions, replace_rows, filter_by_keys
from tillhouse.sources.scratch import workspace
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.replay import landing_order, replay
from tillhouse.streaming.runner import run

SESSION_GAP = timedelta(minutes=30)

_PARTITION_EXPR = f"unix_date({utc_date_sql('session_start')})"


def _to_session_events(lines: DataFrame) -> DataFrame:
    events_df = lines.select("customer_id", "order_id", "order_ts").distinct()
    parsed_df = events_df.withColumn(
        "order_ts", order_item_rules()["order_ts"]
    ).dropna()
    return parsed_df.withColumnRenamed("order_ts", "session_start").withColumn(
        "session_end", col("session_start")
    )


def _count_orders(members: DataFrame) -> DataFrame:
    return members.groupBy("customer_id", "session_start", "session_end").agg(
        count("*").alias("order_count")
    )


def _day_number(column: str) -> Column:
    return unix_date(expr(utc_date_sql(column)))


def _max_end_day_by_partition(sessions_df: DataFrame) -> dict[str, int]:
    """Return the latest session end date in each partition, in epoch days."""
    end_days_df = sessions_df.groupBy(_day_number("session_start")).agg(
        F.max(_day_number("session_end"))
    )
    return {str(start_day): end_day for start_day, end_day in end_days_df.collect()}


def _partitions_within_gap(
    end_days: dict[str, int], events_df: DataFrame, gap: timedelta
) -> set[str]:
    """Return the partitions with a session that overlaps a day within ``gap`` of any event."""
    bounds_df = events_df.withColumns(
        {"earliest": col("session_start") - gap, "latest": col("session_end") + gap}
    )
    ranges_df = bounds_df.select(
        sequence(_day_number("earliest"), _day_number("latest")).alias("days")
    ).distinct()
    days = sorted({day for (day_range,) in ranges_df.collect() for day in day_range})
    return {
        start
        for start, end in end_days.items()
        if bisect_left(days, int(start)) < bisect_right(days, end)
    }


def merge_into_sessions(
    members: Table, lines: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Merge raw order lines into the session orders table. Merging the same line again is a no-op.

    Reads only partitions with sessions near the new orders, re-sessionizes only the affected customers,
    and rewrites only the partitions that change.
    """
    with workspace(members.spark) as materialize:
        events_df = materialize(_to_session_events(lines))
        if not members.exists():
            members.replace(events_df.limit(0), partition_by=_PARTITION_EXPR)
        end_days = members.properties.get("last_days", {})
        old_df = materialize(
            filter_by_keys(
                members.read(_partitions_within_gap(end_days, events_df, gap)),
                events_df,
                ["customer_id"],
            )
        )
        new_df = materialize(
            sessionize(old_df.unionByName(events_df), ["customer_id"], gap).distinct()
        )
        new_end_days = end_days | {
            start: max(end, end_days.get(start, end))
            for start, end in _max_end_day_by_partition(new_df).items()
        }
        replace_rows(
            members,
            ["customer_id"],
            old_df,
            new_df,
            properties={"last_days": new_end_days},
        )


def maintain_sessions(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Update and return the sessions table, with one row per customer and session, including open sessions."""
    sessions = warehouse.table(GOLD, "customer_sessions")
    session_orders = warehouse.table(OPS_LAYER, "session_orders")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_into_sessions(session_orders, batch_df)
        sync_derived_partitions(
            sessions, session_orders, _count_orders, _PARTITION_EXPR
        )

    run(lines.writeStream.foreachBatch(process_batch), sessions, every)
    return sessions.read()


def stream_customer_sessions(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the order feed through ``maintain_sessions``."""
    warehouse = Warehouse.temporary(spark)
    history_df = open_shop(spark, shop_dir).raw(ORDER_ITEMS)
    return replay(
        history_df, landing_order(), lambda lines: maintain_sessions(lines, warehouse)
    )
