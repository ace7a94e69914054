"""Load malformed records permissively or quarantine them with a reason, rather than fail or silently drop them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillhouse.errors import DataCheckError
from tillhouse.functions.money import lookup_rate
from tillhouse.model.feeds import ORDER_ITEMS, PRODUCTS
from tillhouse.model.gold import INR_RATES
from tillhouse.model.layers import BRONZE, OPS_LAYER, SILVER, bronze_name
from tillhouse.model.shop import Extract, open_shop
from tillhouse.model.silver import order_item_rules
from tillhouse.operators.dedup import dedup
from tillhouse.sources.csv_lines import bind_fields, filter_data_lines, split_fields
from tillhouse.sources.lineage import with_timestamp
from tillhouse.sources.scratch import workspace
from tillhouse.sources.warehouse import Table, Warehouse

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
OPTIONAL_ORDER_FIELDS = ("channel", "coupon_code")


def _write_valid_and_quarantined(
    target: Table,
    valid_df: DataFrame,
    quarantine: Table,
    invalid_df: DataFrame,
    expected_count: int,
) -> DataFrame:
    """Write and return the quarantined rows. Publish the valid rows only if the row counts reconcile."""
    quarantined_df = quarantine.replace(invalid_df)

    def check_row_counts(written_df: DataFrame) -> None:
        actual_count = written_df.count() + quarantined_df.count()
        if actual_count != expected_count:
            raise DataCheckError(
                f"{target.name} and {quarantine.name} hold {actual_count} of {expected_count} lines"
            )

    target.replace(valid_df, check=check_row_counts)
    return quarantined_df


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into product fields, adding ``field_count`` and the first failure ``reason``, if any."""
    fields = col("_fields")
    cast_failures = [
        get(fields, position).isNotNull() & col(name).isNull()
        for position, (name, data_type) in enumerate(PRODUCTS.types.items())
        if data_type != "string"
    ]
    reason = (
        when(size(fields) < len(PRODUCTS.fields), "too_few_fields")
        .when(size(fields) > len(PRODUCTS.fields), "too_many_fields")
        .when(greatest(*cast_failures), "bad_number")
        .when(col("product_id").isNull(), "missing_key")
    )
    return (
        filter_data_lines(lines)
        .withColumn("_fields", split_fields(col("line_text")))
        .withColumns(bind_fields(fields, PRODUCTS.types))
        .withColumns({"field_count": size(fields), "reason": reason})
        .drop("_fields")
    )


def load_product_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite bronze products with all data lines, including those with missing, extra or unparsable fields."""
    parsed_df = with_timestamp(parse_product_lines(lines), "ingest_timestamp")
    table = warehouse.table(BRONZE, bronze_name(PRODUCTS))
    return table.replace(parsed_df.select(*PRODUCTS.bronze_columns), merge_schema=True)


def validate_product_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid product lines as typed rows, and quarantine and return invalid lines as raw text."""
    with workspace(warehouse.spark) as save:
        parsed_df = save(parse_product_lines(lines))
        return _write_valid_and_quarantined(
            warehouse.table(BRONZE, "accepted_products"),
            parsed_df.filter(col("reason").isNull()).select(
                *PRODUCTS.fields, "file_name", "line_no"
            ),
            warehouse.table(OPS_LAYER, "quarantined_product_lines"),
            parsed_df.filter(col("reason").isNotNull()).select(
                *lines.columns, "field_count", "reason"
            ),
            filter_data_lines(lines).count(),
        )


def _field_errors(clean_names: dict[str, str]) -> dict[str, Column]:
    """Return an error reason expression for each required order item field, null when the field is valid.

    ``clean_names`` maps fields to the columns that hold their cleaned values.
    """
    errors = {}
    for field in ORDER_ITEMS.fields:
        if field in OPTIONAL_ORDER_FIELDS:
            continue
        errors[field] = when(col(field).isNull(), "missing")
        if field in clean_names:
            errors[field] = errors[field].when(
                col(clean_names[field]).isNull(), "unparsable"
            )
        elif field == "unit_price_currency":
            errors[field] = errors[field].when(
                lookup_rate(col(field), INR_RATES).isNull(), "unknown_currency"
            )
    return errors


def validate_order_items(order_items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean and write valid order items, and quarantine and return invalid ones with raw values and ``faults``."""
    rules = order_item_rules()
    clean_names = {field: f"_cleaned_{field}" for field in rules}
    errors = _field_errors(clean_names)
    is_valid = coalesce(*errors.values()).isNull()
    field_checks = array(
        *[
            struct(
                lit(field).alias("field_name"),
                col(field).alias("raw_value"),
                reason.alias("reason"),
            )
            for field, reason in errors.items()
        ]
    )
    failed_checks = F.filter(field_checks, lambda check: check["reason"].isNotNull())
    with workspace(warehouse.spark) as save:
        deduped = dedup(order_items, ORDER_ITEMS.keys, few_repeats=True)
        df = save(
            deduped.withColumns(
                {clean_names[field]: rule for field, rule in rules.items()}
            )
        )
        valid_df = df.filter(is_valid).select(
            *[col(clean_names.get(c, c)).alias(c) for c in deduped.columns]
        )
        return _write_valid_and_quarantined(
            warehouse.table(SILVER, "sound_order_items"),
            with_timestamp(valid_df, "processed_time"),
            warehouse.table(OPS_LAYER, "quarantined_order_items"),
            df.filter(~is_valid).select(
                *deduped.columns, failed_checks.alias("faults")
            ),
            order_items.select(*ORDER_ITEMS.keys).distinct().count(),
        )


def bronze_products_ragged_csv_load(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load ragged product CSV files by column position, and return the written rows with their source file."""
    lines = Extract(spark, extract_dir).read("product_csv_lines", LINES_SCHEMA)
    return load_product_lines(lines, Warehouse.temporary(spark)).drop(
        "ingest_timestamp"
    )


def csv_line_quarantine(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Validate product CSV files against the declared schema, and return the quarantined lines."""
    lines = Extract(spark, extract_dir).read("product_csv_lines", LINES_SCHEMA)
    return validate_product_lines(lines, Warehouse.temporary(spark))


def order_items_quarantine(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Quarantine order items with missing or invalid required fields, and return one row per failing field."""
    order_items = open_shop(spark, shop_dir).table(bronze_name(ORDER_ITEMS))
    return validate_order_items(order_items, Warehouse.temporary(spark)).select(
        *ORDER_ITEMS.keys, inline("faults")
    )
