"""Currency conversion of order lines using daily exchange rates instead of the fixed rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from tillhouse.functions.money import normalize_currency_code
from tillhouse.functions.numbers import round_up
from tillhouse.model.gold import REPORTING_CURRENCY
from tillhouse.model.shop import Extract
from tillhouse.operators.dedup import dedup
from tillhouse.operators.joins import with_hash_join_hint, as_of_join, skew_safe_join
from tillhouse.sources.scratch import materialize

BASE_CURRENCY = "INR"
_REPORT_COLUMNS = (
    "transaction_id",
    "seq_no",
    "transaction_date",
    "unit_price_currency",
    "net_amount",
)


def convert_at_daily_rates(fact: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Convert fact rows to SGD using an as-of join to (currency, rate_date, inr_rate, revision) quotes.

    Only finite, positive rates are used, regardless of age. Same-day quotes are deduplicated by highest revision, then
    highest rate. The INR rate is always 1. Lines without a date or a quote are kept with a null ``daily_rate_sgd``.
    """
    rate = col("inr_rate")
    date = col("transaction_date")
    valid = exchange_rates.filter((rate > 0) & (rate < float("inf"))).withColumnRenamed(
        "rate_date", "transaction_date"
    )
    valid = valid.select(
        normalize_currency_code(col("currency")).alias("currency"),
        date,
        rate,
        "revision",
    )
    quotes = dedup(
        valid,
        ["currency", "transaction_date"],
        [desc_nulls_last("revision"), rate.desc()],
    )

    currency = normalize_currency_code(col("unit_price_currency")).alias("currency")
    lines = materialize(fact.select(*_REPORT_COLUMNS, "net_amount_sgd", currency))
    join_keys = materialize(lines.select("currency", date).distinct())
    source_rates = as_of_join(
        join_keys, quotes, ["currency"], "transaction_date", "own"
    ).withColumn("to", lit(REPORTING_CURRENCY))
    rate_pairs = as_of_join(
        source_rates,
        quotes.withColumnRenamed("currency", "to"),
        ["to"],
        "transaction_date",
        "target",
    )
    is_base_currency = (col("currency") == BASE_CURRENCY) & date.isNotNull()
    rates = rate_pairs.select(
        "currency",
        date,
        when(is_base_currency, date)
        .otherwise(col("own.transaction_date"))
        .alias("rate_date"),
        when(is_base_currency, 1.0).otherwise(col("own.inr_rate")).alias("inr_rate"),
        col("target.inr_rate").alias("sgd_rate"),
    )
    lookup = with_hash_join_hint(materialize(rates), lines)
    return skew_safe_join(
        lines, lookup, ["currency", "transaction_date"], null_safe=True
    ).select(
        *_REPORT_COLUMNS,
        "rate_date",
        rate,
        "sgd_rate",
        round_up((col("net_amount") * rate) / col("sgd_rate")).alias("daily_rate_sgd"),
        col("net_amount_sgd").alias("fixed_rate_sgd"),
    )


def fact_at_daily_rates(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Convert each order line to SGD at the rates as of its order date, and include its fixed-rate amount."""
    extract = Extract(spark, extract_dir)
    return convert_at_daily_rates(extract.fact(), extract.read("exchange_rates"))
