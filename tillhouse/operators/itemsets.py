"""Exact frequent itemset mining over distinct (basket, item) rows.

Baskets are never dropped or truncated. Large baskets are split across tasks, and the largest are
never expanded into pairs at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.stacking import union_all
from tillhouse.sources.scratch import materialize

TILE_SIZE = 256
MAX_SKIPPED_BASKETS = 32

_PAIR_COLUMNS = ["item_a", "item_b"]
_BASKET_ITEM_COLUMNS = ["basket", "item"]


def item_counts(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each item."""
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))


def _generate_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    pairs = df.select(explode(col_a).alias("item_a"), col_b).select(
        "item_a", explode(col_b).alias("item_b")
    )
    return pairs.filter(col("item_a") < col("item_b"))


def _pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    return _generate_pairs(
        basket_items.groupBy("basket").agg(collect_list("item").alias("items")),
        "items",
        "items",
    )


def _pairs_in_large_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs by hashing each basket into tiles of about ``tile_size`` items and distributing tile pairs."""
    tile_id = pmod(xxhash64("item"), ceil(col("size") / tile_size))
    tiles = basket_items.groupBy("basket", "size", tile_id.alias("tile")).agg(
        collect_list("item").alias("items")
    )
    other_id = explode(
        sequence(lit(0).cast("bigint"), ceil(col("size") / tile_size) - 1)
    )
    left = tiles.select(
        "basket",
        col("tile").alias("row"),
        other_id.alias("column"),
        col("items").alias("first"),
    )
    right = tiles.select(
        "basket",
        other_id.alias("row"),
        col("tile").alias("column"),
        col("items").alias("second"),
    )
    # Force a sort-merge join: a broadcast would leave all of a basket's tile pairs in the few tasks holding its tiles.
    return _generate_pairs(
        left.join(right.hint("merge"), ["basket", "row", "column"]), "first", "second"
    )


def _pairs_in_skipped_baskets(
    candidates: DataFrame, skipped: DataFrame, large_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but was skipped for either."""
    skipped_by_item = skipped.groupBy("item").agg(
        collect_list("basket").alias("spared")
    )
    for item_col in _PAIR_COLUMNS:
        candidates = skew_safe_join(
            candidates, skipped_by_item.toDF(item_col, f"spared_{item_col}"), [item_col]
        )
    probes = candidates.select(
        *_PAIR_COLUMNS,
        explode(array_union("spared_item_a", "spared_item_b")).alias("basket"),
    )
    for item_col in _PAIR_COLUMNS:
        basket_items = large_df.select("basket", col("item").alias(item_col))
        probes = skew_safe_join(probes, basket_items, ["basket", item_col], "left_semi")
    return probes.drop("basket")


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs (item_a < item_b) that co-occur in at least ``min_support`` baskets, with a ``baskets`` count.

    Infrequent items are pruned first. Baskets of up to ``tile_size`` items are expanded into pairs directly.
    Larger ones use prefix filtering, as in set-similarity joins: each item skips its few largest baskets,
    fewer than ``min_support``, so a frequent pair is still generated by some other basket. Only these
    candidate pairs are looked up in the skipped baskets to complete their counts.
    """
    frequent_items = item_counts(basket_items).filter(col("baskets") >= min_support)
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    pruned_df = skew_safe_join(basket_items, frequent_items, ["item"], "left_semi")
    direct_pairs = _pairs_in_small_baskets(
        skew_safe_join(pruned_df, large_baskets, ["basket"], "left_anti")
    )
    if large_baskets.isEmpty():
        return (
            direct_pairs.groupBy(*_PAIR_COLUMNS)
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )

    large_df = materialize(skew_safe_join(pruned_df, large_baskets, ["basket"]))
    max_skipped = min(min_support - 1, MAX_SKIPPED_BASKETS)
    skipped = top_n_per_key(
        large_df, ["item"], [desc("size"), "basket"], max_skipped
    ).select(*_BASKET_ITEM_COLUMNS)
    tiled_pairs = _pairs_in_large_baskets(
        skew_safe_join(large_df, skipped, _BASKET_ITEM_COLUMNS, "left_anti"), tile_size
    )
    partial_counts = (
        direct_pairs.unionByName(tiled_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("baskets"))
    )
    candidates = materialize(
        partial_counts.filter(col("baskets") + max_skipped >= min_support)
    )
    skipped_pairs = _pairs_in_skipped_baskets(candidates, skipped, large_df).withColumn(
        "baskets", lit(1)
    )
    pair_counts = (
        candidates.unionByName(skipped_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return pair_counts.filter(col("baskets") >= min_support)


def _orient_pairs_by_frequency(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Orient each pair from its rarer item (``last``) to the other (``item``) to limit fan-out from popular items."""
    for item_col in _PAIR_COLUMNS:
        pairs = skew_safe_join(
            pairs, counts.toDF(item_col, f"count_{item_col}"), [item_col]
        )
    is_a_first = col("count_item_a") <= col("count_item_b")
    return pairs.select(
        when(is_a_first, col("item_a")).otherwise(col("item_b")).alias("last"),
        when(is_a_first, col("item_b")).otherwise(col("item_a")).alias("item"),
    )


def frequent_sets(
    basket_items: DataFrame, min_support: int, max_size: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return sorted itemsets of two to ``max_size`` ``items`` that occur in at least ``min_support`` ``baskets``.

    Each occurrence of a frequent itemset is extended only by items that form a frequent pair with its last
    item, so the cost scales with the output size rather than the number of subsets of a basket.
    """
    edges = materialize(
        _orient_pairs_by_frequency(
            frequent_pairs(basket_items, min_support, tile_size),
            item_counts(basket_items),
        )
    )
    occurrences = basket_items.select(
        "basket", array("item").alias("items"), col("item").alias("last")
    )
    levels = []
    for _ in range(2, max_size + 1):
        extended = skew_safe_join(
            skew_safe_join(occurrences, edges, ["last"]),
            basket_items,
            _BASKET_ITEM_COLUMNS,
            "left_semi",
        )
        extended_items = array_append("items", col("item"))
        extended = materialize(
            extended.select(
                "basket", extended_items.alias("items"), col("item").alias("last")
            )
        )
        level = (
            extended.groupBy("items")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        levels.append(level)
        occurrences = skew_safe_join(extended, level, ["items"], "left_semi")
    return union_all(levels).withColumn("items", sort_array("items"))
