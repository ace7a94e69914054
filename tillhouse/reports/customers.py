"""Customer analytics: lifetime value, RFM scores, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    length,
    lit,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import total
from tillhouse.functions.text import digits_only
from tillhouse.model.feeds import CUSTOMERS
from tillhouse.model.shop import Extract, open_shop
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.running import running_totals
from tillhouse.sources.scratch import materialize

RFM_LEVELS = 5
MIN_PHONE_DIGITS = 7


def purchases(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null customer id, transaction id and transaction date."""
    return fact.dropna(subset=["customer_id", "transaction_id", "transaction_date"])


def lifetime_values(fact: DataFrame) -> DataFrame:
    """Aggregate purchases per customer. ``recency_days`` is relative to the latest purchase across all customers."""
    customers = materialize(
        purchases(fact)
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            count_distinct("transaction_id").alias("order_count"),
            total("net_amount_sgd").alias("net_sgd"),
        )
    )
    max_date = customers.agg(F.max("last_date")).scalar()
    return customers.withColumns(
        {
            "avg_order_sgd": col("net_sgd") / col("order_count"),
            "recency_days": datediff(max_date, "last_date"),
        }
    )


def customer_lifetime_value(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return one row per customer with first and last purchase dates, order count and lifetime value."""
    return lifetime_values(open_shop(spark, shop_dir).fact())


def customer_rfm_scores(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the exact fraction of customers ranked lower.

    Ranking each measure's distinct values gives at most five score thresholds.
    Comparing customers against those thresholds avoids sorting or joining the customer rows.
    """
    customers = lifetime_values(open_shop(spark, shop_dir).fact())
    measures = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("order_count"),
        "monetary_score": col("net_sgd"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    histogram = unpivoted.groupBy("measure", "merit").agg(count("*").alias("tied"))
    cumulative_counts = running_totals(
        histogram, ["merit"], {"no_better": col("tied")}, ["measure"]
    )
    level = expr(f"1 + {RFM_LEVELS} * (no_better - tied) div no_better_total").alias(
        "level"
    )
    thresholds = (
        cumulative_counts.groupBy("measure", level).agg(F.min("merit")).collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for measure, score, lower_bound in sorted(thresholds):
        scores[measure] = when(measures[measure] >= lower_bound, score).otherwise(
            scores[measure]
        )
    return customers.select(
        "customer_id", "recency_days", "order_count", "net_sgd"
    ).withColumns(scores)


def cohort_retention(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return monthly retention and net sales for customer cohorts defined by first purchase month."""
    active_months = (
        open_shop(spark, shop_dir)
        .fact()
        .dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(total("net_amount_sgd").alias("net_sgd"))
    )
    # In both windows, each partition has at most one row per month.
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), F.sum("net_sgd").alias("net_sgd"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "net_sgd",
    )


def cluster_by_phone(accounts: DataFrame) -> DataFrame:
    """Cluster (customer_id, phone) rows into connected components linked by shared phone numbers.

    Formatting is ignored, and placeholder numbers (too short or all zeros) create no edges. Each account is
    linked only to the minimum customer id for its number, which gives the same components as linking all pairs.
    """
    accounts = accounts.dropna(subset=["customer_id"])
    phone_number = col("number")
    phones = (
        accounts.select(
            col("customer_id").alias("src"), digits_only(col("phone")).alias("number")
        )
        .filter(
            (length(phone_number) >= MIN_PHONE_DIGITS) & phone_number.rlike("[1-9]")
        )
        .distinct()
    )
    min_ids = phones.groupBy("number").agg(F.min("src").alias("dst"))
    components = connected_components(skew_safe_join(phones, min_ids, ["number"])).toDF(
        "customer_id", "cluster_id"
    )

    members = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return skew_safe_join(members, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )


def customer_identity_clusters(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cluster customer accounts by any phone number they have had in the export or a later delivery."""
    extract = Extract(spark, extract_dir)
    return cluster_by_phone(
        extract.raw(CUSTOMERS).unionByName(extract.updates(CUSTOMERS).drop("batch_no"))
    )
