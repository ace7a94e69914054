"""Star schema audits: inconsistencies between the fact table and its dimensions, and their revenue impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    quarter,
    struct,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.dates import day_name, month_start, period_label
from tillhouse.functions.measures import total
from tillhouse.functions.money import normalize_currency_code
from tillhouse.model.gold import brand_categories
from tillhouse.model.shop import open_shop
from tillhouse.model.view import dimensions
from tillhouse.operators.joins import (
    COPIES_COLUMN,
    Dimension,
    enrich,
    skew_safe_join,
    weighted_star_join,
)
from tillhouse.operators.running import lower_medians
from tillhouse.operators.stacking import union_all
from tillhouse.sources.scratch import materialize


def orphan_keys(spark: SparkSession, shop_dir: str) -> DataFrame:
    """List the fact table's date, product and customer keys missing from their dimension, with their sales."""
    shop = open_shop(spark, shop_dir)
    dims = dimensions(shop)
    join_keys = ["dimension", "key_value"]

    def build_key_columns(dim: Dimension) -> list[Column]:
        return [
            lit(dim.name).alias("dimension"),
            col(dim.key).cast("string").alias("key_value"),
        ]

    fact_keys = (
        shop.fact()
        .select(
            inline(array(*[struct(*build_key_columns(dim)) for dim in dims])),
            "net_amount_sgd",
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("line_count"), total("net_amount_sgd").alias("net_sgd"))
    )
    dim_keys = union_all(
        dim.rows.select(*build_key_columns(dim)) for dim in dims
    ).distinct()
    return fact_keys.join(dim_keys, join_keys, "left_anti")


def revenue_reconciliation(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Reconcile the reporting view with the fact table by month: view = fact - dropped + extra."""
    shop = open_shop(spark, shop_dir)
    lines = weighted_star_join(
        shop.fact(), dimensions(shop, wanted=()), keep_orphans=True
    )
    copies = col(COPIES_COLUMN)
    weights = {
        "fact": lit(1),
        "dropped": (copies == 0).cast("int"),
        "extra": greatest(copies - 1, lit(0)),
        "view": copies,
    }
    return lines.groupBy(month_start("transaction_date").alias("month_start")).agg(
        *[total(weight).alias(f"{name}_lines") for name, weight in weights.items()],
        *[
            total(weight * col("net_amount_sgd")).alias(f"{name}_sgd")
            for name, weight in weights.items()
        ],
    )


def product_brand_audit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find products whose brand and category lookup has no match, fans out, or returns a different category."""
    shop = open_shop(spark, shop_dir)
    brands = shop.table("slv_brands")
    brand_stats = (
        brand_categories(brands, shop.table("slv_category"))
        .groupBy("brand_code")
        .agg(
            count("*").alias("pair_count"),
            F.min("category_code").alias("first_category"),
            F.max("category_code").alias("last_category"),
        )
    )
    known_brands = (
        brands.select("brand_code", lit(True).alias("known"))
        .distinct()
        .join(brand_stats, "brand_code", "left")
    )
    products = (
        shop.table("slv_products")
        .select("product_id", "brand_code", "category_code")
        .distinct()
    )

    category_code = col("category_code")
    pair_count = col("pair_count")
    issue_conditions = {
        "unknown_brand": ~col("known"),
        "brand_without_category": col("known") & (pair_count == 0),
        "multiplied": pair_count > 1,
        "category_mismatch": (category_code != col("first_category"))
        | (category_code != col("last_category")),
    }
    issue = explode(
        array(*[when(condition, name) for name, condition in issue_conditions.items()])
    )
    return (
        enrich(
            products, known_brands, ["brand_code"], {"known": False, "pair_count": 0}
        )
        .select(*products.columns, issue.alias("issue"), "pair_count")
        .dropna(subset=["issue"])
    )


def calendar_audit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find order dates missing from the calendar and incorrect date attributes, with affected line counts."""
    shop = open_shop(spark, shop_dir)
    daily_counts = (
        shop.table("slv_order_items")
        .groupBy(col("dt").alias("date"))
        .agg(count("*").alias("line_count"))
    )
    days = (
        shop.table("slv_calendar")
        .withColumn("listed", lit(True))
        .join(daily_counts, "date", "full")
    )

    day = col("date")
    in_calendar = col("listed").isNotNull()
    expected_values = {
        "year": year(day),
        "day_name": day_name(day),
        "quarter": period_label("Q", quarter(day), year(day)),
        "week": period_label("Week", weekofyear(day), year(day)),
    }

    def build_finding(
        issue: str, condition: Column, actual: Column, expected: Column
    ) -> Column:
        return struct(
            when(condition, issue).alias("issue"),
            actual.cast("string").alias("found"),
            expected.cast("string").alias("expected"),
        )

    findings = [build_finding("missing_day", ~in_calendar, lit(None), lit(None))] + [
        build_finding(
            f"wrong_{name}",
            in_calendar & ~col(name).eqNullSafe(expected),
            col(name),
            expected,
        )
        for name, expected in expected_values.items()
    ]
    line_count = coalesce("line_count", lit(0)).alias("line_count")
    return days.select(day, inline(array(*findings)), line_count).dropna(
        subset=["date", "issue"]
    )


def unit_price_outliers(
    spark: SparkSession, shop_dir: str, factor: float = 10, min_lines: int = 5
) -> DataFrame:
    """Find order lines priced over ``factor`` times above or below the median for their product and currency."""
    group_cols = ["product_id", "currency"]
    price = col("unit_price")
    median = col("median_price")
    fact = (
        open_shop(spark, shop_dir)
        .fact()
        .withColumn("currency", normalize_currency_code(col("unit_price_currency")))
    )
    prices = (
        materialize(fact.select("transaction_id", "seq_no", *group_cols, price))
        .filter(price > 0)
        .dropna(subset=group_cols)
    )
    median_prices = lower_medians(prices, group_cols, "unit_price").toDF(
        *group_cols, "median_price", "group_lines"
    )
    joined = skew_safe_join(
        prices, median_prices.filter(col("group_lines") >= min_lines), group_cols
    )
    return joined.filter((price > median * factor) | (price * factor < median))


def inconsistent_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find orders with conflicting customer, date, channel or currency values, or gaps in their line numbers.

    ``missing_lines`` counts the missing sequence numbers between 1 and the order's maximum ``seq_no``.
    """
    header_cols = ["customer_id", "transaction_date", "channel", "currency"]
    line_number = when(col("seq_no") > 0, col("seq_no"))
    orders = (
        open_shop(spark, shop_dir)
        .fact()
        .dropna(subset=["transaction_id"])
        .withColumn("currency", normalize_currency_code(col("unit_price_currency")))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("line_count"),
            coalesce(F.max(line_number) - count_distinct(line_number), lit(0)).alias(
                "missing_lines"
            ),
            concat_ws(
                ",", *[when(F.min(name) != F.max(name), name) for name in header_cols]
            ).alias("differing_fields"),
        )
    )
    return orders.filter((col("missing_lines") > 0) | (col("differing_fields") != ""))
