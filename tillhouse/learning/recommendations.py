"""Product recommendations per customer, based on item co-occurrence and overall popularity.

A product's score for a customer is its share of all purchases, plus a weight times its mean affinity
to the products they have bought. The top N is exact without scoring the full catalog for every
customer: a product with no affinity can only qualify if it is among the most popular products that
the customer has not bought.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.model.shop import open_shop
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.graph import symmetrize_edges
from tillhouse.operators.itemsets import frequent_pairs
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.running import running_totals
from tillhouse.operators.stacking import union_all
from tillhouse.reports.baskets import MIN_PAIR_ORDERS, extract_basket_items
from tillhouse.sources.scratch import materialize

AFFINITY_WEIGHT = 0.3
# Critical value of the likelihood ratio statistic at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
# Smoothing term added to each product's joint sales, so that a few orders cannot produce a strong affinity.
PRIOR_ORDERS = 10
# Number of top-ranked products held in a separate, small lookup table. Does not affect results.
BEST_SELLERS = 1000
# A customer's candidates are split into one salt group per this many purchased products.
PRODUCTS_PER_GROUP = 1000


def compute_affinities(lines: DataFrame) -> DataFrame:
    """Return (product_id, companion, affinity), where affinity is the companion's share of the product's joint sales.

    Keeps every pair that co-occurs significantly more often than expected under independence, with no per-product cap.
    """
    basket_items = materialize(extract_basket_items(lines))
    edges = materialize(
        symmetrize_edges(
            frequent_pairs(basket_items, MIN_PAIR_ORDERS).toDF("src", "dst", "orders")
        )
    )
    joint_sales = edges.groupBy("src").agg(
        (F.sum("orders") + PRIOR_ORDERS).alias("joint_sales")
    )
    edges = skew_safe_join(edges, joint_sales, ["src"])
    item_counts = basket_items.groupBy("item").count()
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges, item_counts.toDF(endpoint, f"{endpoint}_orders"), [endpoint]
        )

    observed = col("orders")
    num_baskets = basket_items.select("basket").distinct().count()
    expected = col("src_orders") / max(num_baskets, 1) * col("dst_orders")
    is_significant = (observed > expected) & (
        2 * (observed * log(observed / expected) - observed + expected)
        >= SIGNIFICANCE_THRESHOLD
    )
    affinities = edges.filter(is_significant).select(
        "src", "dst", observed / col("joint_sales")
    )
    return affinities.toDF("product_id", "companion", "affinity")


def _join_products_by_rank(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Join product columns on ``rank``. Most rows match a best seller, and those are joined without a shuffle."""
    is_best_seller = col("rank") <= BEST_SELLERS
    best_seller_rows = skew_safe_join(
        rows.filter(is_best_seller),
        materialize(products.filter(is_best_seller)),
        ["rank"],
    )
    return best_seller_rows.unionByName(
        skew_safe_join(rows.filter(~is_best_seller), products, ["rank"])
    )


def _get_popular_candidates(
    owned: DataFrame, customers: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return candidates (``rank``, ``share``) covering each customer's ``count`` most popular unpurchased products.

    Each such product is at most ``count`` ranks below the top or below a purchased product, so candidates
    can be generated row by row, even for a customer who has bought most of the catalog. No candidate's rank
    exceeds the number of purchased products plus ``count``.
    """
    max_rank = col("owned_count") + count
    anchors = owned.filter(col("rank") < max_rank).select(*customers.columns, "rank")
    anchors = anchors.unionByName(customers.withColumn("rank", lit(0)))
    # The rank 0 anchor already covers ranks 1 to count, so the other anchors skip them.
    start_rank = when(col("rank") == 0, 1).otherwise(greatest("rank", lit(count)) + 1)
    candidates = anchors.withColumn(
        "rank", explode(sequence(start_rank, least(col("rank") + count, max_rank)))
    )
    return _join_products_by_rank(candidates, products.select("rank", "share"))


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer in the fact rows ``history``."""
    lines = materialize(
        history.select("customer_id", "transaction_id", "product_id").dropna(
            subset=["customer_id", "product_id"]
        )
    )
    owned = materialize(lines.drop("transaction_id").distinct())
    customers = materialize(
        owned.groupBy("customer_id").agg(F.count("*").alias("owned_count"))
    )
    buyer_counts = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = running_totals(
        buyer_counts,
        [desc("buyers"), "product_id"],
        {"rank": lit(1), "sold": col("buyers")},
    )
    products = materialize(
        ranked.select(
            "product_id", "rank", (col("buyers") / col("sold_total")).alias("share")
        )
    )

    # Candidates far outnumber purchases, so join the scoring inputs before the fan-out and key products by rank.
    ranks = products.select("product_id", "rank")
    owned = materialize(
        skew_safe_join(
            skew_safe_join(owned, customers, ["customer_id"]), ranks, ["product_id"]
        )
    )
    affinities = skew_safe_join(
        compute_affinities(lines),
        products.withColumnRenamed("product_id", "companion"),
        ["companion"],
    )
    signals = [
        skew_safe_join(
            owned.drop("rank"),
            materialize(affinities.drop("companion")),
            ["product_id"],
        ).drop("product_id"),
        _get_popular_candidates(owned, customers, products, count),
        owned.drop("product_id").withColumn("is_owned", lit(True)),
    ]
    # A typical customer is aggregated in one task, which emits only the top N. Large accounts are salted to avoid skew.
    salt = pmod("rank", ceil(col("owned_count") / PRODUCTS_PER_GROUP))
    candidates = (
        union_all(signals)
        .withColumn("group", salt)
        .repartition("customer_id", "group")
        .groupBy("customer_id", "group", "owned_count", "rank")
        .agg(
            total("affinity").alias("affinity"),
            F.max("share").alias("share"),
            F.count("is_owned").alias("times"),
        )
        .filter(col("times") == 0)
    )
    # Round so that floating-point summation order cannot reorder tied scores.
    score = F.round(
        col("share") + AFFINITY_WEIGHT * col("affinity") / col("owned_count"), 14
    )
    order_by = [desc("score"), "rank"]
    is_salted = col("owned_count") > PRODUCTS_PER_GROUP
    scored = candidates.select(
        "customer_id", "group", "owned_count", "rank", score.alias("score")
    )
    group_top_n = materialize(
        top_n_per_key(scored, ["customer_id", "group"], order_by, count)
    )
    top_n = group_top_n.filter(~is_salted).unionByName(
        top_n_per_key(group_top_n.filter(is_salted), ["customer_id"], order_by, count)
    )
    return _join_products_by_rank(top_n, ranks).select(
        "customer_id", "place", "product_id", "score"
    )


def product_recommendations(
    spark: SparkSession, shop_dir: str, cutoff: date = date(2025, 8, 1)
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases before ``cutoff``."""
    return recommend(
        open_shop(spark, shop_dir).fact().filter(col("transaction_date") < cutoff)
    )
