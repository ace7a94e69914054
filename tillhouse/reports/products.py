"""Product reports: best sellers per category, ABC classification and slow-moving stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, datediff, desc, lit, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import ratio, total
from tillhouse.model.shop import open_shop
from tillhouse.model.view import weighted_transactions
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import weighted_sum
from tillhouse.operators.running import running_totals
from tillhouse.sources.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of sales.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_products_per_category(
    spark: SparkSession, shop_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products in each category by net sales, breaking ties by lowest product id."""
    products = (
        weighted_transactions(open_shop(spark, shop_dir), "category_name")
        .groupBy("category_name", "product_id")
        .agg(
            weighted_sum("net_amount_sgd").alias("net_sgd"),
            weighted_sum("quantity").alias("units"),
        )
    )
    top_products = top_n_per_key(
        products, ["category_name"], [desc("net_sgd"), "product_id"], count
    )
    return top_products.select(
        "category_name", "place", "product_id", "net_sgd", "units"
    )


def product_abc_classes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Rank products with positive sales and classify them as A (first 80% of sales), B (next 15%) or C."""
    products = (
        open_shop(spark, shop_dir)
        .fact()
        .dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(total("net_amount_sgd").alias("net_sgd"))
        .filter(col("net_sgd") > 0)
    )
    ranked = running_totals(
        products,
        [desc("net_sgd"), "product_id"],
        {"place": lit(1), "sales": col("net_sgd")},
    )
    # Decimals keep the comparison exact at a class boundary.
    preceding = (col("sales") - col("net_sgd")).cast("decimal(20)") * 100
    total_sales = col("sales_total").cast("decimal(20)")
    abc_class = (
        when(preceding < total_sales * CLASS_A_PERCENT, "A")
        .when(preceding < total_sales * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    cumulative_share = (col("sales") / col("sales_total")).alias("cumulative_share")
    return ranked.select(
        "product_id", "place", "net_sgd", cumulative_share, abc_class.alias("abc_class")
    )


def unsold_products(
    spark: SparkSession, shop_dir: str, min_idle_days: int = 90
) -> DataFrame:
    """Return catalog products that never sold, or last sold at least ``min_idle_days`` before the shop's last sale."""
    shop = open_shop(spark, shop_dir)
    product_sales = materialize(
        shop.fact()
        .filter((col("quantity") > 0) & col("transaction_date").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max("transaction_date").alias("last_sold"),
            F.count("*").alias("sale_count"),
        )
    )
    catalog = shop.table("slv_products").select("product_id").dropna().distinct()
    products = catalog.join(product_sales, "product_id", "left").select(
        "product_id",
        "last_sold",
        datediff(product_sales.agg(F.max("last_sold")).scalar(), "last_sold").alias(
            "idle_days"
        ),
        coalesce("sale_count", lit(0)).alias("sale_count"),
    )
    return products.filter(
        (col("sale_count") == 0) | (col("idle_days") >= min_idle_days)
    )


def returns_by_brand(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Aggregate units sold, units returned and refunds by category and brand. A return has a negative quantity."""
    lines = weighted_transactions(
        open_shop(spark, shop_dir), "category_name", "brand_code", "brand_name"
    )
    is_return = col("quantity") < 0
    units_sold = weighted_sum("quantity", where=~is_return)
    units_returned = -weighted_sum("quantity", where=is_return)
    return lines.groupBy("category_name", "brand_code", "brand_name").agg(
        units_sold.alias("units_sold"),
        units_returned.alias("units_returned"),
        ratio(units_returned, units_sold).alias("return_rate"),
        (-weighted_sum("net_amount_sgd", where=is_return)).alias("refunded_sgd"),
    )


def monthly_sales_bridge(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Decompose the month-over-month sales change into price, volume, gained-product and lost-product effects.

    Uses lines with an SGD amount, a product and a positive quantity. For a product sold in both months, the
    volume effect is its change in units at the previous month's average price; the remainder is the price effect.
    So previous_sgd + price_sgd + volume_sgd + gained_sgd - lost_sgd = sold_sgd, which is before returns.
    A month without sales reports all of the previous month's sales as lost.
    """
    # As a filter, this predicate would be pushed down below the cleaning step and re-parse each field on every use.
    is_sale = (col("quantity") > 0) & col("net_amount_sgd").isNotNull()
    monthly_totals = materialize(
        open_shop(spark, shop_dir)
        .fact()
        .groupBy("product_id", month_start("transaction_date").alias("month_start"))
        .agg(
            F.sum(when(is_sale, col("quantity"))).alias("units"),
            F.sum(when(is_sale, col("net_amount_sgd"))).alias("sales"),
        )
    )
    current = monthly_totals.dropna()
    previous = current.withColumn("month_start", add_months("month_start", 1))
    joined = current.join(
        previous.toDF(*current.columns[:2], "old_units", "old_sales"),
        current.columns[:2],
        "full",
    )

    sales = col("sales")
    previous_sales = col("old_sales")
    volume_effect = (col("units") - col("old_units")) * (
        previous_sales / col("old_units")
    )
    bridge = joined.groupBy("month_start").agg(
        total(previous_sales).alias("previous_sgd"),
        total(sales - previous_sales - volume_effect).alias("price_sgd"),
        total(volume_effect).alias("volume_sgd"),
        total(when(previous_sales.isNull(), sales)).alias("gained_sgd"),
        total(when(sales.isNull(), previous_sales)).alias("lost_sgd"),
        total(sales).alias("sold_sgd"),
    )
    # The unpartitioned window has only one row per month. Drop the last month, which is past the end of the data.
    max_month = F.max("month_start").over(Window.partitionBy())
    return (
        bridge.withColumn("beyond", max_month)
        .filter("month_start < beyond")
        .drop("beyond")
    )
