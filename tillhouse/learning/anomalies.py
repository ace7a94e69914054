"""Order anomaly detection, flagging likely abuse or feed errors for manual review."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.dates import hour_of_day
from tillhouse.functions.money import normalize_currency_code, lookup_rate
from tillhouse.functions.numbers import magnitude
from tillhouse.learning.features import standardize_features
from tillhouse.model.gold import INR_RATES
from tillhouse.model.shop import open_shop
from tillhouse.operators.joins import enrich
from tillhouse.sources.scratch import materialize

# Added to the covariance matrix's diagonal to keep it invertible when features are constant or collinear.
RIDGE = 0.05
ANOMALY_THRESHOLD = 5.0


def with_mahalanobis_score(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add ``anomaly_score`` (Mahalanobis distance from the mean) and ``main_factor`` (top contributing feature).

    Unlike per-feature z-scores, this also detects multivariate outliers, such as a high quantity with a low value.
    Null features are imputed with the mean.
    """
    z_scores = {name: col(f"_z_{name}") for name in features}
    scaled = df.withColumns(
        {
            f"_z_{name}": value
            for name, value in standardize_features(df, features).items()
        }
    )
    covariance_exprs = [
        coalesce(avg(z_i * z_j), lit(0.0))
        for z_i in z_scores.values()
        for z_j in z_scores.values()
    ]
    covariance = np.reshape(
        scaled.agg(array(*covariance_exprs)).first()[0], (len(z_scores), len(z_scores))
    )
    precision = np.linalg.inv(covariance + RIDGE * np.eye(len(z_scores))).tolist()

    contributions = {
        name: z_i
        * sum(
            z_j * weight for z_j, weight in zip(z_scores.values(), weights, strict=True)
        )
        for (name, z_i), weights in zip(z_scores.items(), precision, strict=True)
    }
    top_feature = greatest(
        *[
            struct(value.alias("share"), lit(name).alias("name"))
            for name, value in contributions.items()
        ]
    )
    distance = sqrt(greatest(sum(contributions.values()), lit(0.0)))
    return scaled.select(
        *df.columns,
        distance.alias("anomaly_score"),
        top_feature["name"].alias("main_factor"),
    )


def with_price_ratio(lines: DataFrame) -> DataFrame:
    """Add the ratio of unit price to the product's median. Currencies without a rate are compared separately."""
    currency = col("unit_price_currency")
    rate = lookup_rate(currency, INR_RATES)
    price = col("unit_price") * coalesce(rate, lit(1.0))
    prices = lines.withColumns(
        {
            "_price": when((price > 0) & (price < float("inf")), price),
            "_unit": when(rate.isNull(), normalize_currency_code(currency)).otherwise(
                "INR"
            ),
        }
    )
    median_prices = prices.groupBy("product_id", "_unit").agg(
        percentile_approx("_price", 0.5).alias("_usual")
    )
    joined = enrich(prices, median_prices, ["product_id", "_unit"])
    return joined.select(*lines.columns, expr("_price / _usual AS price_ratio"))


def score_orders(fact: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return one row per order with its features, ``anomaly_score`` and ``is_suspicious`` flag."""
    orders = materialize(
        with_price_ratio(fact)
        .dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(
            F.min("transaction_ts").alias("ordered_at"),
            F.sum("net_amount_sgd").alias("net_sgd"),
            count("*").alias("line_count"),
            F.sum(magnitude(col("quantity"))).alias("units_moved"),
            F.max("discount_percent").alias("top_discount_percent"),
            F.max("price_ratio").alias("top_price_ratio"),
        )
    )
    hour = hour_of_day("ordered_at")
    orders_by_hour = dict(orders.groupBy(hour).count().collect())
    hour_rarity = get(
        lit([-math.log1p(orders_by_hour.get(h, 0)) for h in range(24)]), hour
    )
    features = {
        "value": log1p(F.abs(col("net_sgd").cast("double"))),
        "lines": log("line_count"),
        "units": log1p("units_moved"),
        # asinh is nearly linear up to 100%, but keeps extreme discounts from dominating the variance.
        "discount": asinh(col("top_discount_percent") / 100),
        "price": log1p(least(coalesce("top_price_ratio", lit(1.0)), lit(1e12))),
        "timing": hour_rarity,
    }
    return with_mahalanobis_score(orders, features).withColumn(
        "is_suspicious", col("anomaly_score") > threshold
    )


def order_anomaly_scores(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Compute each order's multivariate anomaly score from its value, basket size, prices, discount and hour."""
    return score_orders(open_shop(spark, shop_dir).fact())
