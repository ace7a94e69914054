"""Silver-layer cleaning rules, one function per feed. Extra columns, such as lineage, pass through unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.dates import (
    ISO_DATE,
    ISO_TIMESTAMP,
    parse_date,
    parse_timestamp,
    period_label,
)
from tillhouse.functions.numbers import extract_number, magnitude, parse_number
from tillhouse.functions.text import alnum_only, normalize, recode
from tillhouse.model.feeds import (
    BRANDS,
    CALENDAR,
    CATEGORY,
    CUSTOMERS,
    ORDER_ITEMS,
    PRODUCTS,
)
from tillhouse.operators.dedup import dedup
from tillhouse.sources.lineage import with_timestamp

NOT_AVAILABLE = "Not Available"

# Known variants in the source feeds, mapped to their canonical warehouse values.
CATEGORY_FIXES = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}
MATERIAL_FIXES = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}
CHANNEL_NAMES = {"web": "Website", "app": "Mobile"}
QUANTITY_WORDS = {"Two": 2}

# Date and timestamp formats used by the source feeds.
CALENDAR_DATE_FORMAT = "dd-MM-yyyy"
ORDER_TIME_FORMATS = (ISO_TIMESTAMP, "dd-MM-yyyy HH:mm")


def brand_rules() -> dict[str, Column]:
    """Return cleaning expressions for brand columns. Brand codes are stripped of symbols but keep their case."""
    return {
        "brand_code": alnum_only(col("brand_code")),
        "brand_name": normalize(col("brand_name"), trim=True),
        "category_code": recode(col("category_code"), CATEGORY_FIXES),
    }


def clean_brands(brands: DataFrame) -> DataFrame:
    """Normalize brand codes and names and standardize category codes. No rows are dropped."""
    return brands.withColumns(brand_rules())


def category_rules() -> dict[str, Column]:
    """Return cleaning expressions for category columns."""
    return {"category_code": normalize(col("category_code"), case="upper")}


def clean_category(category: DataFrame) -> DataFrame:
    """Deduplicate on the raw code before upper-casing it, so rows for "toy" and "TOY" are both kept."""
    return dedup(category, CATEGORY.keys).withColumns(category_rules())


def product_rules() -> dict[str, Column]:
    """Return cleaning expressions for product columns."""
    return {
        "category_code": normalize(col("category_code"), case="upper"),
        "brand_code": normalize(col("brand_code"), case="upper"),
        "material": recode(col("material"), MATERIAL_FIXES),
        "weight_grams": parse_number(col("weight_grams"), "int", strip="g"),
        "length_cm": parse_number(col("length_cm"), "float", decimal=","),
        "rating_count": magnitude(col("rating_count"), kind="int", default=0),
    }


def clean_products(products: DataFrame) -> DataFrame:
    """Parse measurements and standardize codes, materials and rating counts. No rows are dropped."""
    return products.withColumns(product_rules())


def customer_rules() -> dict[str, Column]:
    """The cleaned value of each customer field that has a rule. Empty text is not a missing phone."""
    return {"phone": coalesce("phone", lit(NOT_AVAILABLE))}


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop customers without an id and mark missing phones."""
    return customers.dropna(subset=list(CUSTOMERS.keys)).withColumns(customer_rules())


def calendar_rules() -> dict[str, Column]:
    """Return cleaning expressions for calendar columns. Labels are not derived from the date column."""
    return {
        "date": parse_date(col("date"), CALENDAR_DATE_FORMAT),
        "day_name": normalize(col("day_name"), case="title"),
        "quarter": period_label("Q", col("quarter"), col("year")),
        "week_of_year": period_label(
            "Week", magnitude(col("week_of_year")), col("year")
        ),
    }


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Deduplicate on the parsed date, then normalize the labels. Unparseable dates collapse into one row."""
    rules = calendar_rules()
    deduped_df = dedup(calendar.withColumn("date", rules.pop("date")), CALENDAR.keys)
    return deduped_df.withColumns(rules).withColumnRenamed("week_of_year", "week")


def order_item_rules() -> dict[str, Column]:
    """Return cleaning expressions for order item columns. Unparseable values become null."""
    return {
        "dt": parse_date(col("dt"), ISO_DATE),
        "order_ts": parse_timestamp(col("order_ts"), *ORDER_TIME_FORMATS),
        "item_seq": parse_number(col("item_seq"), "int"),
        "quantity": parse_number(col("quantity"), "int", words=QUANTITY_WORDS),
        "unit_price": parse_number(col("unit_price"), "double", strip="$"),
        "discount_pct": parse_number(col("discount_pct"), "double", strip="%"),
        "tax_amount": extract_number(col("tax_amount")),
        "channel": recode(col("channel"), CHANNEL_NAMES),
        "coupon_code": normalize(col("coupon_code"), trim=True, case="lower"),
    }


def clean_order_items(
    order_items: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Deduplicate on the raw order ID and line number, so "1" and "01" are both kept, then parse the columns."""
    typed_df = dedup(order_items, ORDER_ITEMS.keys, few_repeats=True).withColumns(
        order_item_rules()
    )
    return with_timestamp(typed_df, "processed_time", processed_at)


FIELD_RULES = {
    BRANDS: brand_rules,
    CATEGORY: category_rules,
    PRODUCTS: product_rules,
    CUSTOMERS: customer_rules,
    CALENDAR: calendar_rules,
    ORDER_ITEMS: order_item_rules,
}
