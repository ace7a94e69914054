"""The gold star schema: three dimensions and the order line fact table, built from silver tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import money
from tillhouse.functions.dates import date_key, month_name
from tillhouse.functions.text import flag_in, flag_present
from tillhouse.model.silver import NOT_AVAILABLE, order_item_rules
from tillhouse.operators.joins import enrich
from tillhouse.sources.lookups import lookup_table

# Indian rupees per unit of each currency, as of 2025-10-15.
INR_RATES = {
    "INR": 1.00,
    "AED": 24.18,
    "AUD": 57.55,
    "CAD": 62.93,
    "GBP": 117.98,
    "SGD": 68.18,
    "USD": 88.29,
}
REPORTING_CURRENCY = "SGD"

# Each country's sales regions and the state codes they cover.
SALES_REGIONS = {
    "India": {
        "West India": ["MH", "GJ", "RJ"],
        "South India": ["KA", "TN", "TS", "AP", "KL"],
        "North India": ["UP", "WB", "DL"],
    },
    "Australia": {
        "SouthEast": ["VIC"],
        "West": ["WA"],
        "East": ["NSW"],
        "NorthEast": ["QLD"],
    },
    "United Kingdom": {
        "England": ["ENG"],
        "Wales": ["WLS"],
        "Northern Ireland": ["NIR"],
        "Scotland": ["SCT"],
    },
    "United States": {
        "NorthEast": ["MA", "NJ", "NY"],
        "South": ["FL", "TX"],
        "West": ["CA"],
    },
    "United Arab Emirates": {"Abu Dhabi": ["AUH"], "Dubai": ["DU"], "Sharjah": ["SHJ"]},
    "Singapore": {"Singapore": ["SG"]},
    "Canada": {"West": ["BC", "AB"], "East": ["ON", "QC", "NS"], "Other": ["IL"]},
}
OTHER_REGION = "Other"

WEEKEND = ("Saturday", "Sunday")

FACT_NAMES = {
    "dt": "transaction_date",
    "order_ts": "transaction_ts",
    "order_id": "transaction_id",
    "item_seq": "seq_no",
    "discount_pct": "discount_percent",
}
LINE_COLUMNS = (
    "date_id",
    "transaction_date",
    "transaction_ts",
    "transaction_id",
    "customer_id",
    "seq_no",
    "product_id",
    "channel",
    "coupon_code",
    "coupon_flag",
    "unit_price_currency",
    "quantity",
    "unit_price",
    "gross_amount",
    "discount_percent",
    "discount_amount",
    "tax_amount",
    "net_amount",
)
FACT_COLUMNS = (*LINE_COLUMNS, "net_amount_sgd")
# Partition by the view's join key so that a filter on the date dimension also prunes fact partitions.
FACT_PARTITION = "date_id"


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *[name for name in df.columns if name not in columns])


def brand_categories(brands: DataFrame, category: DataFrame) -> DataFrame:
    """Inner join brands to categories on ``category_code``, dropping brands with no matching category."""
    return brands.select("brand_code", "brand_name", "category_code").join(
        category.select("category_code", "category_name"), "category_code"
    )


def dim_products(
    products: DataFrame, brands: DataFrame, category: DataFrame
) -> DataFrame:
    """Build the product dimension, adding each product's brand name and that brand's category name.

    ``category_code`` comes from the product, not the brand. Duplicate brand or category keys fan out product rows.
    """
    lookup = brand_categories(brands, category).drop("category_code")
    enriched = enrich(
        products,
        lookup,
        ["brand_code"],
        {"brand_name": NOT_AVAILABLE, "category_name": NOT_AVAILABLE},
    )
    return _move_columns_first(
        enriched,
        "product_id",
        "sku",
        "category_code",
        "category_name",
        "brand_code",
        "brand_name",
    )


def dim_customers(
    customers: DataFrame,
    regions: Mapping[str, Mapping[str, Sequence[str]]] = SALES_REGIONS,
) -> DataFrame:
    """Build the customer dimension, looking up the sales region by exact country and state (default "Other")."""
    region_mapping = {
        country: {
            state: region
            for region, states in country_regions.items()
            for state in states
        }
        for country, country_regions in regions.items()
    }
    lookup = lookup_table(
        customers.sparkSession,
        region_mapping,
        "country string, state string, region string",
    )
    enriched = enrich(customers, lookup, ["country", "state"], {"region": OTHER_REGION})
    return _move_columns_first(enriched, "country", "state")


def dim_date(calendar: DataFrame) -> DataFrame:
    """Build the date dimension, adding a numeric key, month name and a weekend flag derived from ``day_name``."""
    days = calendar.withColumns(
        {
            "date_id": date_key(col("date")),
            "month_name": month_name(col("date")),
            "is_weekend": flag_in(col("day_name"), WEEKEND),
        }
    )
    return _move_columns_first(
        days, "date_id", "date", "year", "month_name", "day_name", "is_weekend"
    )


def converted_net_amount(
    rates: Mapping[str, float] = INR_RATES, currency: str = REPORTING_CURRENCY
) -> Column:
    """Return ``net_amount`` converted to ``currency``, or null if the source currency has no exchange rate."""
    return money.convert_currency(
        col("net_amount"),
        money.lookup_rate(col("unit_price_currency"), rates),
        rates[currency],
    )


def fact_order_items(
    order_items: DataFrame,
    rates: Mapping[str, float] = INR_RATES,
    currency: str = REPORTING_CURRENCY,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute gross, discount and net amounts for cleaned order lines, plus the converted ``net_amount_<currency>``.

    A null operand produces a null amount, but the row is retained. Columns outside the fact schema are
    dropped unless listed in ``keep``.
    """
    gross_amount = col("gross_amount")
    discount_amount = col("discount_amount")
    return (
        order_items.withColumnsRenamed(FACT_NAMES)
        .withColumns(
            {
                "date_id": date_key(col("transaction_date")),
                "coupon_flag": flag_present(col("coupon_code")),
                "gross_amount": money.gross(col("quantity"), col("unit_price")),
            }
        )
        .withColumn(
            "discount_amount", money.discount(gross_amount, col("discount_percent"))
        )
        .withColumn(
            "net_amount", money.net(gross_amount, discount_amount, col("tax_amount"))
        )
        .select(
            *LINE_COLUMNS,
            converted_net_amount(rates, currency).alias(
                f"net_amount_{currency.lower()}"
            ),
            *keep,
        )
    )


def price_raw_lines(raw_lines: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and price raw order lines without deduplicating them. Also supports streaming DataFrames."""
    return fact_order_items(raw_lines.withColumns(order_item_rules()), keep=keep)
