"""Repeat purchase prediction with a logistic regression trained on the period just before the prediction window."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.learning.features import log_scale
from tillhouse.model.shop import open_shop
from tillhouse.reports.customers import purchases
from tillhouse.sources.scratch import materialize

LOOKBACK_DAYS = (30, 90, 180)


def _build_customer_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a repeat purchase label for each customer who bought before ``cutoff``."""
    age_days = datediff(lit(cutoff), "transaction_date")
    per_order = orders.groupBy("customer_id", "transaction_id").agg(
        F.min(when(age_days > 0, age_days)).alias("age"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("in_horizon"),
    )
    recent_orders = [count_if(col("age") <= days) for days in LOOKBACK_DAYS]
    features = [
        log_scale(measure)
        for measure in (F.min("age"), F.max("age"), count("age"), *recent_orders)
    ]
    customers = per_order.groupBy("customer_id").agg(
        count("age").alias("prior_orders"),
        bool_or("in_horizon").cast("int").alias("bought_again"),
        array_to_vector(array(*features)).alias("features"),
    )
    return customers.filter(col("prior_orders") > 0)


def predict_repeat_purchases(
    fact: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return each prior buyer's ``probability`` of buying in the ``horizon_days`` from ``cutoff``, and the outcome.

    The model is trained on a window of the same length that ends at the cutoff, so no later data leaks in.
    """
    orders = materialize(
        purchases(fact)
        .select("customer_id", "transaction_id", "transaction_date")
        .distinct()
    )
    training_data = materialize(
        _build_customer_features(orders, cutoff - timedelta(horizon_days), horizon_days)
    )
    customers = _build_customer_features(orders, cutoff, horizon_days)

    num_examples, num_positives = training_data.agg(
        count("*"), total("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(
            labelCol="bought_again", regParam=0.001, tol=1e-4
        ).fit(training_data)
        scored = model.transform(customers).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = customers.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select("customer_id", "prior_orders", "bought_again", "probability")


def repeat_purchase_prediction(
    spark: SparkSession,
    shop_dir: str,
    cutoff: date = date(2025, 8, 1),
    horizon_days: int = 61,
) -> DataFrame:
    """Predict which customers buy again within the horizon (two months by default), alongside the actual outcome."""
    return predict_repeat_purchases(
        open_shop(spark, shop_dir).fact(), cutoff, horizon_days
    )
