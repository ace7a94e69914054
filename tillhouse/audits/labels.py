"""Audits of label columns, used to keep the silver layer's spelling corrections up to date."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tillhouse.model.feeds import BRANDS, CUSTOMERS, ORDER_ITEMS, PRODUCTS, Feed
from tillhouse.model.shop import open_shop
from tillhouse.operators.quality import value_counts
from tillhouse.operators.spelling import suggest_spellings
from tillhouse.operators.stacking import stack, union_all

CLEANED_LABEL_COLUMNS = {
    BRANDS: ["category_code"],
    PRODUCTS: ["material"],
    ORDER_ITEMS: ["channel", "coupon_code"],
}
FREE_TEXT_LABEL_COLUMNS = {
    PRODUCTS: ["material", "color"],
    CUSTOMERS: ["country"],
    ORDER_ITEMS: ["channel"],
}


def _count_labels(
    read_feed: Callable[[Feed], DataFrame],
    columns_by_feed: Mapping[Feed, Sequence[str]],
) -> DataFrame:
    return union_all(
        value_counts(read_feed(feed), columns).withColumn(
            "column_name", concat(lit(f"{feed.name}."), "column_name")
        )
        for feed, columns in columns_by_feed.items()
    )


def label_value_counts(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Count label values before and after cleaning to verify that the corrections were applied."""
    shop = open_shop(spark, shop_dir)
    stages = {
        "raw": _count_labels(shop.raw, CLEANED_LABEL_COLUMNS),
        "silver": _count_labels(
            lambda feed: shop.table(f"slv_{feed.name}"), CLEANED_LABEL_COLUMNS
        ),
    }
    return stack(stages, "stage").select("column_name", "stage", "label", "row_count")


def label_fix_suggestions(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Suggest spelling corrections for raw labels that are one edit away from a label at least twice as frequent."""
    return suggest_spellings(
        _count_labels(open_shop(spark, shop_dir).raw, FREE_TEXT_LABEL_COLUMNS)
    )
