"""Line-level and order-level reports: previews, samples, currency conversion and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillhouse.functions.measures import total
from tillhouse.functions.money import lookup_rate
from tillhouse.model.gold import INR_RATES, converted_net_amount
from tillhouse.model.shop import open_shop
from tillhouse.model.view import transactions
from tillhouse.operators.sampling import sample_groups


def fact_preview(spark: SparkSession, shop_dir: str, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of the fact table."""
    return open_shop(spark, shop_dir).fact().limit(num_rows)


def fact_audit_sample(
    spark: SparkSession, shop_dir: str, fraction: float = 0.02, seed: int = 42
) -> DataFrame:
    """Return all lines of a random sample of orders for manual audit. Sampling is deterministic per order."""
    return sample_groups(
        open_shop(spark, shop_dir).fact(), "transaction_id", fraction, seed
    )


def fact_in_currency(
    spark: SparkSession, shop_dir: str, currency: str = "INR"
) -> DataFrame:
    """Convert each line's net amount to ``currency`` and include the INR rate of its billing currency."""
    fact = open_shop(spark, shop_dir).fact()
    return fact.select(
        "transaction_id",
        "seq_no",
        "transaction_date",
        "unit_price_currency",
        "net_amount",
        lookup_rate(col("unit_price_currency"), INR_RATES).alias("inr_rate"),
        converted_net_amount(INR_RATES, currency).alias(
            f"net_amount_{currency.lower()}"
        ),
    )


def transactions_keep_orphans(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return the denormalized reporting rows, keeping and flagging lines with no matching dimension row."""
    return transactions(open_shop(spark, shop_dir), keep_orphans=True)


def roll_up_orders(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order, taking the lowest customer id and earliest date if its lines conflict."""
    return (
        fact.dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("transaction_date").alias("order_date"),
            count("*").alias("line_count"),
            count_distinct("product_id").alias("product_count"),
            total("quantity").alias("units"),
            total("net_amount_sgd").alias("net_sgd"),
            count_if(col("net_amount_sgd").isNull()).alias("unpriced_lines"),
            F.max("coupon_flag").alias("coupon_flag"),
        )
    )


def order_totals(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return each order's basket size and value."""
    return roll_up_orders(open_shop(spark, shop_dir).fact())
