"""Market basket analysis: product pairs, frequent itemsets and centrality in the co-purchase graph."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillhouse.model.shop import open_shop
from tillhouse.operators.graph import pagerank
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets, item_counts
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.scratch import materialize

MIN_PAIR_ORDERS = 3
MIN_BUNDLE_ORDERS = 5
MIN_BUNDLE_SUPPORT = Fraction(1, 10_000)


def extract_basket_items(fact: DataFrame) -> DataFrame:
    """Materialize each order's distinct products as (basket, item) rows, ignoring quantity."""
    basket_items = fact.select(
        col("transaction_id").alias("basket"), col("product_id").alias("item")
    )
    return materialize(basket_items.dropna().distinct())


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def basket_product_pairs(
    spark: SparkSession, shop_dir: str, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their confidence and lift."""
    basket_items = extract_basket_items(open_shop(spark, shop_dir).fact())
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "order_count"
    )
    for side in "ab":
        order_counts = item_counts(basket_items).toDF(
            f"product_{side}", f"orders_{side}"
        )
        pairs = skew_safe_join(pairs, order_counts, [f"product_{side}"])
    orders_ab, orders_a, orders_b = (
        col(name).cast("double") for name in ("order_count", "orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": orders_ab / orders_a,
            "confidence_b_to_a": orders_ab / orders_b,
            "lift": orders_ab * _count_baskets(basket_items) / (orders_a * orders_b),
        }
    )


def frequent_product_sets(
    spark: SparkSession, shop_dir: str, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` products with at least 5 orders and 0.01% support."""
    basket_items = extract_basket_items(open_shop(spark, shop_dir).fact())
    num_baskets = _count_baskets(basket_items)
    itemsets = frequent_sets(
        basket_items,
        max(MIN_BUNDLE_ORDERS, math.ceil(num_baskets * MIN_BUNDLE_SUPPORT)),
        max_size,
    )
    return itemsets.select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        (col("baskets") / num_baskets).alias("support"),
    )


def product_copurchase_rank(
    spark: SparkSession, shop_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute product PageRank, with frequently co-purchased pairs as edges weighted by order count."""
    edges = frequent_pairs(
        extract_basket_items(open_shop(spark, shop_dir).fact()), MIN_PAIR_ORDERS
    )
    ranks = pagerank(edges.toDF("src", "dst", "weight"), iterations)
    return ranks.withColumnsRenamed({"node": "product_id", "degree": "neighbour_count"})
