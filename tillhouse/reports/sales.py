"""Net sales in SGD by time, category, location, brand, coupon and currency. Null amounts count as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    unix_date,
    when,
)

from tillhouse.functions.dates import hour_of_day, month_number, month_start
from tillhouse.functions.measures import ratio, total
from tillhouse.functions.money import normalize_currency_code
from tillhouse.model.layers import DIM_CUSTOMERS
from tillhouse.model.shop import open_shop
from tillhouse.model.silver import CHANNEL_NAMES
from tillhouse.model.view import weighted_transactions
from tillhouse.operators.joins import (
    COPIES_COLUMN,
    Dimension,
    weighted_star_join,
    weighted_sum,
)
from tillhouse.operators.sizing import repartition_by_size


def sales_by_quarter_category_channel(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Build the main sales report: lines, orders, units and net sales by quarter, category and channel."""
    lines = weighted_transactions(
        open_shop(spark, shop_dir), "quarter", "category_name"
    )
    group_cols = ["quarter", "category_name", "channel"]
    # The distinct count holds order ids in memory. Repartition, as the joins leave all guest orders in one partition.
    repartitioned = repartition_by_size(lines, [*group_cols, "transaction_id"])
    return repartitioned.groupBy(*group_cols).agg(
        F.sum(COPIES_COLUMN).alias("line_count"),
        count_distinct("transaction_id").alias("order_count"),
        weighted_sum("quantity").alias("units"),
        weighted_sum("net_amount_sgd").alias("net_sgd"),
    )


def daily_sales_trend(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return daily orders and sales, with a 7-calendar-day moving average and month-to-date and running totals."""
    daily_sales = (
        open_shop(spark, shop_dir)
        .fact()
        .dropna(subset=["transaction_date"])
        .groupBy("transaction_date")
        .agg(
            count_distinct("transaction_id").alias("order_count"),
            total("net_amount_sgd").alias("net_sgd"),
        )
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of the number of order lines.
    date_window = Window.orderBy(unix_date("transaction_date"))
    sales = F.sum("net_sgd")
    return daily_sales.withColumns(
        {
            "avg_7d_sgd": sales.over(date_window.rangeBetween(-6, 0)) / 7,
            "month_to_date_sgd": sales.over(
                date_window.partitionBy(month_start("transaction_date"))
            ),
            "running_sgd": sales.over(date_window),
        }
    )


def monthly_category_growth(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return each category's monthly sales, share of the monthly total and growth over the previous calendar month."""
    monthly_sales = (
        weighted_transactions(open_shop(spark, shop_dir), "category_name")
        .groupBy("category_name", month_start("transaction_date").alias("month_start"))
        .agg(weighted_sum("net_amount_sgd").alias("net_sgd"))
    )
    previous_month_window = (
        Window.partitionBy("category_name")
        .orderBy(month_number("month_start"))
        .rangeBetween(-1, -1)
    )
    return monthly_sales.withColumns(
        {
            "month_share": ratio(
                "net_sgd", F.sum("net_sgd").over(Window.partitionBy("month_start"))
            ),
            "previous_sgd": F.sum("net_sgd").over(previous_month_window),
        }
    ).withColumn("growth", ratio(col("net_sgd") - col("previous_sgd"), "previous_sgd"))


def regional_sales_rollup(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Roll up sales and buyers by country, region and state. ``depth`` is the number of grouping columns, 3 to 0."""
    shop = open_shop(spark, shop_dir)
    geo_cols = ["country", "region", "state"]
    # Pre-aggregate by customer to shrink the input to both the join and the four-level rollup.
    buyers = (
        shop.fact()
        .groupBy("customer_id")
        .agg(count("*").alias("lines"), total("net_amount_sgd").alias("sales"))
    )
    enriched = weighted_star_join(
        buyers,
        [Dimension("customer", shop.table(DIM_CUSTOMERS), "customer_id", geo_cols)],
    )
    totals = enriched.rollup(*geo_cols).agg(
        (len(geo_cols) - bit_count(grouping_id())).alias("depth"),
        weighted_sum("lines").alias("line_count"),
        count_distinct("customer_id").alias("customer_count"),
        weighted_sum("sales").alias("net_sgd"),
    )
    return totals.select("depth", *geo_cols, "line_count", "customer_count", "net_sgd")


def weekday_hour_sales(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Aggregate sales by the date dimension's day name and UTC hour, with each hour's share of that weekday."""
    hourly = (
        weighted_transactions(open_shop(spark, shop_dir), "day_name", "is_weekend")
        .groupBy(
            "day_name", hour_of_day("transaction_ts").alias("hour_of_day"), "is_weekend"
        )
        .agg(
            F.sum(COPIES_COLUMN).alias("line_count"),
            count_distinct("transaction_id").alias("order_count"),
            weighted_sum("net_amount_sgd").alias("net_sgd"),
        )
    )
    return hourly.withColumn(
        "day_share",
        ratio("net_sgd", F.sum("net_sgd").over(Window.partitionBy("day_name"))),
    )


def brand_channel_mix(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Pivot each brand's sales by channel: website, mobile app and all others."""
    lines = weighted_transactions(
        open_shop(spark, shop_dir), "brand_code", "brand_name"
    )
    total_sales = weighted_sum("net_amount_sgd")
    website_sales = weighted_sum(
        "net_amount_sgd", where=col("channel") == CHANNEL_NAMES["web"]
    )
    mobile_sales = weighted_sum(
        "net_amount_sgd", where=col("channel") == CHANNEL_NAMES["app"]
    )
    return lines.groupBy("brand_code", "brand_name").agg(
        count_distinct("product_id").alias("product_count"),
        website_sales.alias("website_sgd"),
        mobile_sales.alias("mobile_sgd"),
        (total_sales - website_sales - mobile_sales).alias("other_sgd"),
        total_sales.alias("net_sgd"),
        ratio(mobile_sales, total_sales).alias("mobile_share"),
    )


def coupon_performance(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return usage, average discount and sales per coupon, plus one row for sales without a coupon."""
    fact = open_shop(spark, shop_dir).fact()
    return fact.groupBy("coupon_code", "coupon_flag").agg(
        count("*").alias("line_count"),
        count_distinct("transaction_id").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        total("net_amount_sgd").alias("net_sgd"),
        avg("discount_percent").alias("avg_discount_percent"),
        F.min("transaction_date").alias("first_used"),
        F.max("transaction_date").alias("last_used"),
    )


def currency_totals(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return monthly totals per billing currency, with counts of priced and converted lines."""

    def sum_priced_amount(prefix: str) -> Column:
        return total(
            when(col("net_amount").isNotNull(), col(f"{prefix}_amount"))
        ).alias(f"{prefix}_total")

    group_cols = [
        month_start("transaction_date").alias("month_start"),
        normalize_currency_code(col("unit_price_currency")).alias("currency"),
    ]
    fact = open_shop(spark, shop_dir).fact()
    return fact.groupBy(*group_cols).agg(
        count("*").alias("line_count"),
        count("net_amount").alias("priced_lines"),
        count("net_amount_sgd").alias("converted_lines"),
        *map(sum_priced_amount, ("gross", "discount", "tax", "net")),
        total("net_amount_sgd").alias("net_sgd"),
    )
