"""Approximate dashboard metrics from sketches, whose size and shuffle volume do not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_start
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.layers import GOLD
from tillhouse.model.shop import open_shop
from tillhouse.model.view import weighted_transactions
from tillhouse.operators.joins import COPIES_COLUMN
from tillhouse.reports.lines import roll_up_orders
from tillhouse.session import overridden
from tillhouse.sources.catalog import quoted
from tillhouse.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers: at most 16 KB and a standard error of 0.8%, so a 5% tolerance is six standard errors.
SKETCH_BITS = 14
# By default a task falls back to sort-based aggregation at 128 keys. This fits eleven years of daily sketches (64 MB).
SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of intermediate groups that per-partition frequent-items sketches are merged into before the final merge.
SKETCH_GROUPS = 512


def _buyer_sketch() -> Column:
    # Hash the id first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def approx_distinct_buyers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and country, per category, per country and overall.

    Sketches are built once at the finest grain, then unioned to produce the totals.
    """
    sketches = (
        weighted_transactions(open_shop(spark, shop_dir), "category_name", "country")
        .groupBy("category_name", "country")
        .agg(F.sum(COPIES_COLUMN).alias("line_count"), _buyer_sketch().alias("buyers"))
    )
    level = lit(["both", "category", "country", "none"])[grouping_id().cast("int")]
    totals = sketches.cube("category_name", "country").agg(
        level.alias("grouped_by"),
        F.sum("line_count").alias("line_count"),
        _estimate_distinct_count("buyers").alias("approx_buyers"),
    )
    return totals.select(
        "grouped_by", "category_name", "country", "line_count", "approx_buyers"
    )


def daily_buyer_sketches(fact: DataFrame) -> DataFrame:
    """Return the line count and a mergeable HyperLogLog sketch of buyers for each transaction date."""
    return (
        fact.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("transaction_date")
        .agg(count("*").alias("line_count"), _buyer_sketch().alias("buyers"))
    )


def rolling_buyers(
    sketches: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers over the trailing ``periods`` calendar days of each date."""
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(periods) - 1))))
        .groupBy(date_add("transaction_date", age).alias("transaction_date"))
        .agg(
            F.sum(when(age == 0, col("line_count"))).alias("line_count"),
            *[
                _estimate_distinct_count(when(age < days, col("buyers"))).alias(
                    f"buyers_{days}d"
                )
                for days in periods
            ],
        )
        .dropna(subset=["line_count"])
    )


def approx_rolling_buyers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Store one buyer sketch per day, and estimate daily, weekly and monthly active buyers from them."""
    table = Warehouse.temporary(spark).table(GOLD, "daily_buyer_sketches")
    with overridden(spark, SKETCH_AGG_SETTINGS):
        sketches = table.replace(
            daily_buyer_sketches(open_shop(spark, shop_dir).fact())
        )
    return rolling_buyers(sketches)


def approx_order_value_quantiles(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentile order value, using only fully priced orders."""
    percentiles = (50, 90, 99)
    orders = roll_up_orders(open_shop(spark, shop_dir).fact())
    quantiles = percentile_approx(
        "net_sgd", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        orders.filter(col("order_date").isNotNull() & (col("unpriced_lines") == 0))
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            count("*").alias("order_count"),
            *[
                quantiles[index].alias(f"p{percent}_sgd")
                for index, percent in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return all non-null values found in at least ``min_share`` of the rows, and none below half that share.

    Builds a frequent-items sketch per column in a single pass. The count error is below min_share / 8 of the rows.
    """
    top_k = int(2 / min_share) + 1
    max_tracked = int(32 / min_share)
    sketches = [
        expr(f"approx_top_k_accumulate({quoted(name)}, {max_tracked})").alias(name)
        for name in columns
    ]
    estimates = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({quoted(name)}, {max_tracked}), {top_k})"
        ).alias(name)
        for name in columns
    ]
    return (
        df.withColumn("_group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *sketches)
        # Group by a constant: unlike a global aggregate, this skips the merge when the input is empty.
        .groupBy(lit("all"))
        .agg(F.sum("_rows").alias("total_rows"), *estimates)
        .unpivot("total_rows", list(columns), "column_name", "commonest")
        .select(
            "column_name",
            inline("commonest").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= col("total_rows") * min_share * 0.75)
        )
    )


def approx_hot_keys(
    spark: SparkSession, shop_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the hot customer and product keys in the order feed, with their estimated row counts."""
    return find_heavy_hitters(
        open_shop(spark, shop_dir).raw(ORDER_ITEMS),
        ["customer_id", "product_id"],
        min_share,
    )
