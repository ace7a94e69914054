"""Data quality monitoring for the order feed. Alerts on landing dates with too many rows that cannot be priced."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest

from tillhouse.model.feeds import ON_TIME_DAYS, ORDER_ITEMS
from tillhouse.model.gold import price_raw_lines
from tillhouse.model.layers import OPS_LAYER
from tillhouse.model.shop import open_shop
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.replay import landing_order, replay
from tillhouse.streaming.runner import run

logger = logging.getLogger(__name__)

ALERT_THRESHOLD_PERCENT = 5
# The state holds one row per landing date, so more partitions would only add files to every commit.
STATE_PARTITIONS = 2


def daily_feed_quality(lines: DataFrame) -> DataFrame:
    """Count data quality issues in raw rows per landing date, including duplicates. Works on batches and streams."""
    key_columns = [*ORDER_ITEMS.keys, "customer_id", "product_id"]
    flagged_df = lines.withColumn(
        "missing_key", greatest(*[col(name).isNull() for name in key_columns])
    )
    metrics_df = (
        price_raw_lines(flagged_df, keep=["landed_on", "missing_key"])
        .groupBy("landed_on")
        .agg(
            count("*").alias("row_count"),
            count_if("missing_key").alias("missing_key_rows"),
            count_if(
                col("transaction_date").isNull() | col("transaction_ts").isNull()
            ).alias("bad_time_rows"),
            count_if(datediff("landed_on", "transaction_date") > ON_TIME_DAYS).alias(
                "late_rows"
            ),
            count_if(col("net_amount_sgd").isNull()).alias("unpriced_rows"),
        )
    )
    return metrics_df.withColumn(
        "alert", col("unpriced_rows") * 100 > col("row_count") * ALERT_THRESHOLD_PERCENT
    )


def maintain_feed_quality(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Update the daily quality metrics from a stream of order lines and return them."""
    table = warehouse.table(OPS_LAYER, "feed_quality")

    def write_metrics(metrics_df: DataFrame, _batch_id: int) -> None:
        alert_count, latest = (
            table.replace(metrics_df)
            .filter("alert")
            .agg(count("*"), F.max("landed_on"))
            .first()
        )
        if alert_count:
            logger.warning(
                "Too many rows cannot be priced on %d landing days, most recently %s",
                alert_count,
                latest,
            )

    writer = (
        daily_feed_quality(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write_metrics)
    )
    run(writer, table, every, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)})
    return table.read()


def stream_feed_quality(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the order feed through ``maintain_feed_quality``."""
    warehouse = Warehouse.temporary(spark)
    history_df = open_shop(spark, shop_dir).raw(ORDER_ITEMS)
    return replay(
        history_df,
        landing_order(),
        lambda lines: maintain_feed_quality(lines, warehouse),
    )
