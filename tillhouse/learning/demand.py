"""Demand models by category: daily forecasts and discount sensitivity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    greatest,
    lit,
    median,
    percentile,
    sequence,
    weekday,
    when,
)

from tillhouse.functions.measures import ratio
from tillhouse.model.shop import open_shop
from tillhouse.model.view import weighted_transactions
from tillhouse.operators.joins import COPIES_COLUMN, skew_safe_join, weighted_sum
from tillhouse.sources.scratch import materialize

# Half-life of the exponentially decaying weights used to estimate the demand level.
HALF_LIFE_DAYS = 42


def forecast_units(
    daily_sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Forecast daily units from ``cutoff`` onwards, alongside actuals, given rows of (category_name, day, units).

    A forecast is the category's level times a day-of-week seasonal factor. Factors are estimated from the
    pooled history of all categories, since a single category is too noisy, and the level from the category's
    full history, weighted by recency. Both use medians to be robust to holiday spikes.
    """
    day = col("day")
    history = daily_sales.filter(day < cutoff)
    daily_totals = history.groupBy("day").agg(F.sum("units").alias("shop_units"))
    weekday_factors = daily_totals.groupBy(weekday(day).alias("weekday")).agg(
        median("shop_units").alias("factor")
    )

    date_range = sequence(F.min(day), lit(cutoff + timedelta(horizon_days - 1)))
    date_spine = (
        history.groupBy("category_name")
        .agg(explode(date_range).alias("day"))
        .withColumn("weekday", weekday(day))
        .join(daily_sales, ["category_name", "day"], "left")
        .join(weekday_factors, "weekday", "left")
        .fillna({"units": 0})
    )
    # Treat days with no sales in any category as missing data rather than zero demand.
    observed = date_spine.join(daily_totals, "day", "left_semi")
    weight = ceil(1e6 * F.pow(0.5, datediff(lit(cutoff), day) / HALF_LIFE_DAYS))
    levels = observed.groupBy("category_name").agg(
        percentile(ratio("units", "factor"), 0.5, weight).alias("level")
    )
    return (
        date_spine.filter(day >= cutoff)
        .join(levels, "category_name", "left")
        .select(
            "category_name",
            day.alias("forecast_date"),
            col("units").alias("actual_units"),
            greatest(col("level") * col("factor"), lit(0.0)).alias("forecast_units"),
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    shop_dir: str,
    cutoff: date = date(2025, 8, 18),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each category's daily units (four weeks ahead by default) and compare with actual sales."""
    lines = weighted_transactions(open_shop(spark, shop_dir), "category_name")
    grouped = lines.groupBy("category_name", col("transaction_date").alias("day"))
    return forecast_units(
        materialize(grouped.agg(weighted_sum("quantity").alias("units"))),
        cutoff,
        horizon_days,
    )


def fit_linear_regressions(points: DataFrame, group_col: str) -> DataFrame:
    """Fit y = intercept + slope * x per group by weighted least squares, given rows of (group_col, x, y, copies).

    The second pass sums deviations from the means to avoid catastrophic cancellation in raw sums of squares.
    """
    x = col("x")
    y = col("y").cast("double")
    weight = col(COPIES_COLUMN)
    means = points.groupBy(group_col).agg(
        (F.sum(x * weight) / F.sum(weight)).alias("mean_x"),
        (F.sum(y * weight) / F.sum(weight)).alias("mean_y"),
    )
    dx, dy = x - col("mean_x"), y - col("mean_y")
    sxx = F.sum(dx * dx * weight)
    syy = F.sum(dy * dy * weight)
    sxy = F.sum(dx * dy * weight)
    slope = when(F.min(x) < F.max(x), ratio(sxy, sxx))
    return (
        skew_safe_join(points, means, [group_col])
        .groupBy(group_col)
        .agg(
            F.sum(weight).alias("line_count"),
            slope.alias("slope"),
            (F.min("mean_y") - slope * F.min("mean_x")).alias("intercept"),
            when(F.min(y) < F.max(y), slope * ratio(sxy, syy)).alias("r_squared"),
        )
    )


def discount_response(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Regress quantity on discount percent per category, excluding returns and out-of-range discounts."""
    points = (
        weighted_transactions(open_shop(spark, shop_dir), "category_name")
        .filter((col("quantity") > 0) & col("discount_percent").between(0, 100))
        .groupBy(
            "category_name",
            col("discount_percent").alias("x"),
            col("quantity").alias("y"),
        )
        .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
    )
    return fit_linear_regressions(materialize(points), "category_name")
