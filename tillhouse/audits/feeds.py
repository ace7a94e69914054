"""Audits of the raw feeds: key uniqueness, column profiles, invalid rows, redeliveries, and late or missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    median,
    percentile,
    row_number,
    sequence,
    sqrt,
    weekday,
    when,
)

from tillhouse.functions.measures import ratio, total, has_multiple_values
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ON_TIME_DAYS, ORDER_ITEMS, PRODUCTS
from tillhouse.model.shop import open_shop
from tillhouse.model.silver import order_item_rules
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.quality import (
    key_counts,
    summarize_key_uniqueness,
    null_rows,
    profile,
    find_duplicate_keys,
)
from tillhouse.operators.stacking import stack, union_all
from tillhouse.sources.scratch import materialize


def key_uniqueness_audit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Check whether each feed's business key is unique. Repeated null keys count as duplicates."""
    shop = open_shop(spark, shop_dir)
    return stack(
        {
            feed.name: summarize_key_uniqueness(shop.raw(feed), feed.keys)
            for feed in FEEDS
        },
        "feed",
    )


def duplicate_keys(spark: SparkSession, shop_dir: str) -> DataFrame:
    """List the duplicate keys in each feed. Only order lines have a ``key_2``."""
    shop = open_shop(spark, shop_dir)
    duplicates_by_feed = {
        feed.name: find_duplicate_keys(shop.raw(feed), feed.keys).withColumnsRenamed(
            {key: f"key_{position}" for position, key in enumerate(feed.keys, start=1)}
        )
        for feed in FEEDS
    }
    return stack(duplicates_by_feed, "feed").select(
        "feed", "key_1", "key_2", "row_count"
    )


def table_profile(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Profile every feed column: data type, row count, null count, distinct count and maximum string length."""
    shop = open_shop(spark, shop_dir)
    return stack(
        {f"raw_{feed.name}": profile(shop.raw(feed)) for feed in FEEDS}, "table_name"
    )


def dimension_defect_rows(spark: SparkSession, shop_dir: str) -> DataFrame:
    """List the raw rows that cleaning will repair or drop: negative ratings, missing ids and phones."""
    shop = open_shop(spark, shop_dir)
    products_df = (
        shop.raw(PRODUCTS)
        .filter(col("rating_count") < 0)
        .select(
            lit("negative_rating").alias("defect"),
            col("product_id").alias("record_id"),
            "sku",
            "rating_count",
        )
    )
    defect_type = when(col("customer_id").isNull(), "missing_id").otherwise(
        "missing_phone"
    )
    customers_df = null_rows(shop.raw(CUSTOMERS), ["customer_id", "phone"]).select(
        defect_type.alias("defect"),
        col("customer_id").alias("record_id"),
        "phone",
        "country",
        "state",
    )
    return union_all([products_df, customers_df])


def order_line_conflicts(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find order lines redelivered with different values, where deduplication loses information."""
    lines_df = open_shop(spark, shop_dir).raw(ORDER_ITEMS)
    keys = ORDER_ITEMS.keys
    # Filter to duplicate keys first: redeliveries are rare, and finding them needs only the key columns.
    duplicates_df = skew_safe_join(
        lines_df, find_duplicate_keys(lines_df, keys), keys, "left_semi", null_safe=True
    )
    versions_df = duplicates_df.groupBy(*ORDER_ITEMS.fields).agg(
        count("*").alias("row_count"),
        F.min("landed_on").alias("first_landed"),
        F.max("landed_on").alias("last_landed"),
    )
    conflicts_df = versions_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(
            ",",
            *[when(has_multiple_values(field), field) for field in ORDER_ITEMS.payload],
        ).alias("differing_fields"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    return conflicts_df.filter(col("version_count") > 1)


def delivery_lateness(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Summarize first-arrival delays of order lines by order date, to show how long daily totals keep changing."""
    # Silver deduplication orders versions by raw dt first, so the minimum dt matches the version it keeps.
    lines_df = (
        open_shop(spark, shop_dir)
        .raw(ORDER_ITEMS)
        .groupBy(*ORDER_ITEMS.keys)
        .agg(
            F.min("dt").alias("dt"),
            F.min("landed_on").alias("landed_on"),
            count("*").alias("rows"),
        )
        .withColumn("dt", order_item_rules()["dt"])
    )
    delay = col("delay")
    delay_counts_df = (
        lines_df.dropna(subset=["dt"])
        .groupBy("dt", datediff("landed_on", "dt").alias("delay"))
        .agg(count("*").alias("lines"), F.sum("rows").alias("rows"))
    )
    day_window = Window.partitionBy("dt")
    reached_99_percent = (
        F.sum("lines").over(day_window.orderBy(delay)) * 100
        >= F.sum("lines").over(day_window) * 99
    )
    return (
        delay_counts_df.withColumn("nearly_all_in", reached_99_percent)
        .groupBy("dt")
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(delay > ON_TIME_DAYS, col("lines"))).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
            F.min(when(col("nearly_all_in"), delay)).alias("days_to_99_percent"),
            F.sum(col("rows") - col("lines")).alias("resent_rows"),
        )
    )


def check_landing_volumes(
    raw_df: DataFrame,
    lookback_weeks: int = 4,
    max_deviations: float = 5,
    duplicate_tolerance: float = 0.1,
) -> DataFrame:
    """Return the row count, exact duplicate rate and ``status`` for each landing date.

    A day is "missing" if no rows landed, and "doubled" if its duplicate rate exceeds the median by more than
    ``duplicate_tolerance``. Its distinct row count is compared with ``usual_rows``, the median for that weekday
    over the previous ``lookback_weeks``. The day is "low" or "high" if it deviates by more than ``max_deviations``
    times the median absolute deviation (on a square-root scale), and "usual" otherwise.
    """
    # Duplicates are rare, so grouping by all columns would hold each scan task's whole input in memory.
    is_first = (
        row_number().over(Window.partitionBy(*raw_df.columns).orderBy("landed_on")) == 1
    )
    daily = raw_df.select("landed_on", is_first.alias("is_first")).groupBy("landed_on")
    daily = materialize(
        daily.agg(
            count("*").alias("row_count"), count_if("is_first").alias("distinct_rows")
        )
    )
    date_spine_df = daily.select(
        explode(sequence(F.min("landed_on"), F.max("landed_on"))).alias("landed_on")
    )
    # Both windows process only one row per day.
    lookback_window = (
        Window.partitionBy(weekday("landed_on"))
        .orderBy("landed_on")
        .rowsBetween(-lookback_weeks, -1)
    )
    global_window = Window.partitionBy()
    # The square root stabilizes variance: Poisson noise has a standard deviation of about 0.5 at any volume.
    deviation = sqrt("distinct_rows") - sqrt("usual_rows")
    threshold = max_deviations * greatest(
        median(F.abs(deviation)).over(global_window), lit(0.5)
    )
    status = (
        when(col("row_count") == 0, "missing")
        .when(
            col("repeated_share")
            > median("repeated_share").over(global_window) + duplicate_tolerance,
            "doubled",
        )
        .when(deviation < -threshold, "low")
        .when(deviation > threshold, "high")
    )
    return (
        date_spine_df.join(daily, "landed_on", "left")
        .fillna(0)
        .withColumn("repeated_share", 1 - ratio("distinct_rows", "row_count"))
        .withColumn(
            "usual_rows", percentile("distinct_rows", 0.5).over(lookback_window)
        )
        .withColumn("status", status.otherwise("usual"))
    )


def landing_volume_audit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Flag landing dates with missing or duplicated order files, which row-level checks cannot detect."""
    return check_landing_volumes(open_shop(spark, shop_dir).raw(ORDER_ITEMS))
