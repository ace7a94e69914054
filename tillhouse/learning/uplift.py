"""Coupon uplift (incremental spend), estimated by matching and difference in differences.

The unit is a customer's active month. It is treated with a coupon if the month's first order used
it, and is a control if that order used none. Using only the first order avoids selection bias: frequent
buyers are more likely to use a coupon at some point, which would be mistaken for a treatment effect.

Units are compared within strata of month, country and prior orders and spend (coarsened exact
matching). The data are observational, so unobserved confounders can still bias the estimate, and
the standard error treats a customer's months as independent.

Loyalty club campaigns are compared in the same way. They include a trial panel with randomly assigned
coupons, whose estimate serves as a benchmark for the matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    min_by,
    nullif,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from tillhouse.functions.dates import month_number
from tillhouse.functions.measures import ratio, total
from tillhouse.learning.features import log_scale
from tillhouse.model.layers import DIM_CUSTOMERS
from tillhouse.model.shop import Extract, open_shop
from tillhouse.operators.joins import enrich, skew_safe_join
from tillhouse.reports.customers import purchases
from tillhouse.sources.scratch import materialize

_STRATUM_COLUMNS = ["month", "country", "orders_band", "spend_band"]


def _build_customer_months(fact: DataFrame, months: int) -> DataFrame:
    """Return one row per active customer-month, with its first order's coupon and pre- and post-period activity."""
    orders = (
        purchases(fact)
        .groupBy("customer_id", "transaction_id")
        .agg(
            F.min("transaction_date").alias("day"),
            F.min(nullif("coupon_code", lit(""))).alias("coupon_code"),
            total("net_amount_sgd").alias("spend"),
        )
    )
    active_months = orders.groupBy(
        "customer_id", month_number("day").alias("month")
    ).agg(
        min_by("coupon_code", struct("day", "transaction_id")).alias("coupon_code"),
        count("*").alias("orders"),
        F.sum("spend").alias("spend"),
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    pre_window = window.rangeBetween(-months, -1)
    post_window = window.rangeBetween(0, months - 1)
    return active_months.withColumns(
        {
            "orders_before": coalesce(F.sum("orders").over(pre_window), lit(0)),
            "spend_before": coalesce(F.sum("spend").over(pre_window), lit(0)),
            "spend_after": F.sum("spend").over(post_window),
        }
    )


def estimate_uplift(
    fact: DataFrame, customers: DataFrame, months: int = 2
) -> DataFrame:
    """Estimate each coupon's mean incremental net spend in SGD over ``months`` months, starting with the month of use.

    ``uses`` counts treated months and ``matched_uses`` those with a control. Estimates use matched months
    only, and are null if there are none.
    """
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    units = enrich(
        _build_customer_months(fact, months), countries, ["customer_id"]
    ).withColumns(
        {
            "orders_band": floor(2 * log_scale("orders_before")),
            "spend_band": floor(log_scale("spend_before")),
        }
    )
    units = units.withColumn("used", col("coupon_code").isNotNull())
    return _estimate_matched_effects(
        units,
        ["coupon_code"],
        _STRATUM_COLUMNS,
        col("spend_after") - col("spend_before"),
    )


def _estimate_matched_effects(
    units: DataFrame,
    group_cols: Sequence[str],
    stratum_cols: Sequence[str],
    outcome: Column,
) -> DataFrame:
    """Estimate the effect on ``outcome`` by comparing treated (``used``) units with controls in the same stratum."""
    cell_stats = materialize(
        units.groupBy("used", *dict.fromkeys([*group_cols, *stratum_cols])).agg(
            count("*").alias("size"),
            avg("spend_after").alias("spend"),
            avg(outcome).alias("change"),
            var_pop(outcome).alias("variance"),
        )
    )
    controls = cell_stats.filter("NOT used").select(
        *stratum_cols, struct("size", "change", "variance").alias("control")
    )
    compared = skew_safe_join(
        cell_stats.filter("used"), controls, stratum_cols, "left", null_safe=True
    )

    n_matched = when(col("control").isNotNull(), col("size"))
    n_control = col("control.size")
    effect = col("change") - col("control.change")
    # Pooled variance is undefined for a single treated-control pair, so fall back to half its squared difference.
    sum_of_squares = n_matched * col("variance") + n_control * col("control.variance")
    variance = coalesce(
        ratio(sum_of_squares, n_matched + n_control - 2), effect * effect / 2
    )
    return compared.groupBy(*group_cols).agg(
        F.sum("size").alias("uses"),
        total(n_matched).alias("matched_uses"),
        ratio(F.sum(n_matched * col("spend")), F.sum(n_matched)).alias(
            "spend_with_sgd"
        ),
        ratio(F.sum(n_matched * (col("spend") - effect)), F.sum(n_matched)).alias(
            "spend_without_sgd"
        ),
        ratio(F.sum(n_matched * effect), F.sum(n_matched)).alias("uplift_sgd"),
        ratio(
            sqrt(F.sum(variance * n_matched * (1 + n_matched / n_control))),
            F.sum(n_matched),
        ).alias("std_error_sgd"),
    )


def coupon_uplift(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Estimate how much more customers spend after using each coupon than comparable ones who used none."""
    shop = open_shop(spark, shop_dir)
    return estimate_uplift(shop.fact(), shop.table(DIM_CUSTOMERS))


def estimate_club_uplift(
    offers: DataFrame,
    club_purchases: DataFrame,
    days_before: int = 56,
    days_valid: int = 28,
) -> DataFrame:
    """Estimate mean incremental spend in SGD over a used coupon's validity period, per ``coupon_code`` and ``by_lot``.

    Members are matched on purchase count and spend in the days before the offer. Rows with nulls are dropped.
    """
    offers = offers.select(
        "customer_id",
        "coupon_code",
        "used",
        "by_lot",
        unix_date("offered_on").alias("day"),
    )
    offers = offers.dropna()
    join_keys = ["customer_id", "day"]
    club_purchases = club_purchases.select(
        "customer_id", unix_date("purchased_on").alias("day"), "amount_sgd"
    ).dropna()
    daily = club_purchases.unionByName(
        offers.select(*join_keys), allowMissingColumns=True
    ).groupBy(*join_keys)
    daily = daily.agg(
        count("amount_sgd").alias("purchases"), total("amount_sgd").alias("spend")
    )

    window = Window.partitionBy("customer_id").orderBy("day")
    pre_window = window.rangeBetween(-days_before, -1)
    post_window = window.rangeBetween(0, days_valid - 1)
    activity = daily.select(
        *join_keys,
        floor(4 * log_scale(F.sum("purchases").over(pre_window))).alias("orders_band"),
        floor(2 * log_scale(F.sum("spend").over(pre_window))).alias("spend_band"),
        F.sum("spend").over(post_window).alias("spend_after"),
    )
    group_cols = ["coupon_code", "by_lot"]
    units = skew_safe_join(offers, activity, join_keys)
    return _estimate_matched_effects(
        units,
        group_cols,
        [*group_cols, "day", "orders_band", "spend_band"],
        col("spend_after"),
    )


def club_coupon_uplift(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate each club coupon's effect separately for the randomized trial panel and for self-selected members."""
    extract = Extract(spark, extract_dir)
    return estimate_club_uplift(
        extract.read("club_offers"), extract.read("club_purchases")
    )
