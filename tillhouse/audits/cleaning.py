"""Audits of how cleaning rules and lookups affect the current data, used to decide when to extend them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillhouse.functions.dates import utc_timestamp_sql
from tillhouse.functions.measures import total
from tillhouse.functions.money import normalize_currency_code, lookup_rate
from tillhouse.model.feeds import FEEDS
from tillhouse.model.gold import INR_RATES, OTHER_REGION
from tillhouse.model.layers import BRONZE, DIM_CUSTOMERS, GOLD, SILVER, tables_in
from tillhouse.model.shop import open_shop
from tillhouse.model.silver import FIELD_RULES
from tillhouse.operators.quality import key_counts, null_counts, row_counts
from tillhouse.operators.stacking import stack


def layer_row_counts(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Count the rows in every bronze, silver and gold table to show where rows are dropped or duplicated."""
    shop = open_shop(spark, shop_dir)
    layers = {
        layer: {name: shop.table(name) for name in tables_in(layer)}
        for layer in (BRONZE, SILVER, GOLD)
    }
    return stack(
        {layer: row_counts(tables) for layer, tables in layers.items()}, "layer"
    )


def nulls_before_and_after(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Count the nulls in each feed field before and after cleaning, across all raw rows."""
    shop = open_shop(spark, shop_dir)
    counts = {}
    for feed in FEEDS:
        stages = {
            "raw": shop.raw(feed),
            "cleaned": shop.raw(feed).withColumns(FIELD_RULES[feed]()),
        }
        counts[feed.name] = stack(
            {stage: null_counts(df, feed.fields) for stage, df in stages.items()},
            "stage",
        )
    return stack(counts, "feed")


def compute_rule_effects(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows by ``raw_value`` and ``cleaned_value``, both cast to string, for each field with a rule."""
    dtypes = dict(df.withColumns(dict(rules)).dtypes)
    cleaned_df = df.withColumns(
        {f"_cleaned_{name}": rule for name, rule in rules.items()}
    )

    def build_value_struct(name: str) -> Column:
        cleaned_sql = (
            utc_timestamp_sql(f"_cleaned_{name}")
            if dtypes[name] == "timestamp"
            else f"_cleaned_{name}"
        )
        return struct(
            lit(name).alias("field_name"),
            col(name).cast("string").alias("raw_value"),
            expr(cleaned_sql).cast("string").alias("cleaned_value"),
        )

    unpivoted_df = cleaned_df.select(inline(array(*map(build_value_struct, rules))))
    return key_counts(unpivoted_df, unpivoted_df.columns)


def cleaning_rule_effects(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Report each cleaning rule's output for every distinct input value, across all raw rows."""
    shop = open_shop(spark, shop_dir)
    return stack(
        {
            feed.name: compute_rule_effects(shop.raw(feed), FIELD_RULES[feed]())
            for feed in FEEDS
        },
        "feed",
    )


def field_format_audit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """List the raw formats of each cleaned field, with the number of unparseable rows per format.

    The ``shape`` pattern replaces each run of digits with 9 and each run of letters with a, e.g. $9.9 or 9,9 a.
    """
    format_pattern = regexp_replace(
        regexp_replace("raw_value", r"\p{L}+", "a"), "[0-9]+", "9"
    )
    values_df = cleaning_rule_effects(spark, shop_dir).dropna(subset=["raw_value"])
    return values_df.groupBy("feed", "field_name", format_pattern.alias("shape")).agg(
        F.sum("row_count").alias("row_count"),
        total(when(col("cleaned_value").isNull(), col("row_count"))).alias(
            "unreadable_rows"
        ),
        F.min("raw_value").alias("example"),
    )


def lookup_gaps(spark: SparkSession, shop_dir: str) -> DataFrame:
    """List currencies with no exchange rate and locations with no mapped region, with line or customer counts."""
    shop = open_shop(spark, shop_dir)
    currency = col("unit_price_currency")
    missing_rate_df = (
        shop.fact()
        .filter(lookup_rate(currency, INR_RATES).isNull())
        .withColumn("currency", normalize_currency_code(currency))
    )
    missing_region_df = shop.table(DIM_CUSTOMERS).filter(col("region") == OTHER_REGION)
    gaps = {
        "rates": key_counts(missing_rate_df, ["currency"]),
        "regions": key_counts(missing_region_df, ["country", "state"]),
    }
    return stack(gaps, "lookup").select(
        "lookup", "currency", "country", "state", "row_count"
    )
