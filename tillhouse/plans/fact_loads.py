"""Update the fact table incrementally by merging batches or restating a month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    trunc,
    unix_date,
    when,
)

from tillhouse.errors import TableError
from tillhouse.functions.dates import ISO_DATE, month_start, parse_date
from tillhouse.functions.measures import total
from tillhouse.model.feeds import ORDER_ITEMS
from tillhouse.model.gold import (
    FACT_COLUMNS,
    FACT_NAMES,
    FACT_PARTITION,
    INR_RATES,
    converted_net_amount,
    price_raw_lines,
)
from tillhouse.model.layers import FACT, GOLD
from tillhouse.model.shop import open_shop
from tillhouse.model.silver import order_item_rules
from tillhouse.operators.dedup import ascending_nulls_last
from tillhouse.plans.tables import build_table
from tillhouse.plans.upkeep import MergeRule, upsert_by_rule
from tillhouse.session import overridden
from tillhouse.sources.warehouse import CONCURRENT_WRITER_SETTINGS, Table, Warehouse

RATES_WITH_EURO = {**INR_RATES, "EUR": 102.5}


def apply_restated_rates(
    fact: DataFrame, rates_by_month: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Recompute converted net amounts for the months in ``rates_by_month``, keyed by each month's first day."""
    amount = col("net_amount_sgd")
    for first_day, rates in rates_by_month.items():
        in_month = month_start("transaction_date") == date.fromisoformat(first_day)
        amount = when(in_month, converted_net_amount(rates)).otherwise(amount)
    return fact.withColumn("net_amount_sgd", amount)


def merge_lines(
    table: Table,
    raw_lines: DataFrame,
    *,
    latest_wins: bool,
    columns: Sequence[str] = FACT_COLUMNS,
    rebuild: bool = False,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Clean, price and upsert raw order lines into a standalone fact table, bypassing bronze and silver.

    Lines are deduplicated with the same precedence as in silver, or by latest landing date if ``latest_wins``.
    Each cleaned field's original string is stored as ``raw_<field>`` so later merges can compare versions.
    ``columns`` selects which of the fact's computed columns are stored.
    """
    raw_names = {field: f"raw_{field}" for field in order_item_rules()}
    stored_names = {
        field: raw_names.get(field) or FACT_NAMES.get(field, field)
        for field in ORDER_ITEMS.fields
    }
    recency_columns = ["landed_on"] if latest_wins else []
    restated_rates = {} if rebuild else table.properties.get("restated", {})
    columns_to_drop = [
        name
        for name in FACT_COLUMNS
        if name not in (*columns, FACT_PARTITION, *stored_names.values())
    ]

    def derive_fact_columns(lines: DataFrame) -> DataFrame:
        raw_df = lines.withColumns(
            {field: col(raw_name) for field, raw_name in raw_names.items()}
        )
        priced_df = price_raw_lines(
            raw_df, keep=[*recency_columns, *raw_names.values()]
        )
        return apply_restated_rates(priced_df, restated_rates).drop(*columns_to_drop)

    rule = MergeRule(
        name="latest landed line" if latest_wins else "smallest raw line",
        keys=[stored_names[key] for key in ORDER_ITEMS.keys],
        precedence=[
            *map(desc, recency_columns),
            *ascending_nulls_last(
                [stored_names[field] for field in ORDER_ITEMS.payload]
            ),
        ],
        derive=derive_fact_columns,
        partition_by=FACT_PARTITION,
        moves_with=coalesce(
            unix_date(parse_date(col(stored_names["dt"]), ISO_DATE)), lit(0)
        ),
        hidden=[*recency_columns, *raw_names.values()],
    )
    incoming_df = raw_lines.select(*stored_names, *recency_columns).toDF(
        *stored_names.values(), *recency_columns
    )
    upsert_by_rule(table, incoming_df, rule, rebuild=rebuild, properties=properties)


def load_lines(
    table: Table, batches: Mapping[str, DataFrame], *, rebuild: bool = False
) -> None:
    """Merge named batches of order lines in order, keeping the most recently landed version of each line.

    Batch names are committed with the data, and a recorded batch is never reprocessed. With ``rebuild``,
    the first batch overwrites the table.
    """
    for name, lines in batches.items():
        loaded_batches = [] if rebuild else table.properties.get("deliveries", [])
        if name not in loaded_batches:
            merge_lines(
                table,
                lines,
                latest_wins=True,
                rebuild=rebuild,
                properties={"deliveries": [*loaded_batches, name]},
            )
        rebuild = False


def quarterly_deliveries(raw_lines: DataFrame) -> dict[date, DataFrame]:
    """Split order lines into one batch per quarter of ``landed_on``, keyed by quarter start date, oldest first."""
    landed_on = col("landed_on")
    quarter_starts = sorted(
        start
        for (start,) in raw_lines.select(trunc(landed_on, "quarter"))
        .distinct()
        .collect()
    )
    return {
        start: raw_lines.filter(
            (landed_on >= start) & (landed_on < add_months(lit(start), 3))
        )
        for start in quarter_starts
    }


def month_partitions(month: date) -> set[str]:
    """Return the fact table's possible partition values for a month."""
    return {str(month.year * 10000 + month.month * 100 + day) for day in range(1, 32)}


def restate_month(table: Table, month: date, rates: Mapping[str, float]) -> None:
    """Restate one month's lines with new exchange rates. No other month's files are read or written.

    The rates are saved in the table properties and applied to later merges into that month, until the table is rebuilt.
    """
    if table.version().partition_by != FACT_PARTITION:
        raise TableError(f"{table.name} is not a fact table stored by day")
    rates_by_month = {month.replace(day=1).isoformat(): dict(rates)}
    properties = {"restated": table.properties.get("restated", {}) | rates_by_month}
    restated_df = apply_restated_rates(
        table.read(month_partitions(month)), rates_by_month
    )
    with overridden(table.spark, CONCURRENT_WRITER_SETTINGS):
        table.replace_partitions(
            restated_df, month_partitions(month), clustered=True, properties=properties
        )


def conversion_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate the line count, unconverted line count and net sales by month."""
    return fact.groupBy(month_start("transaction_date").alias("month_start")).agg(
        count("*").alias("line_count"),
        count_if(col("net_amount_sgd").isNull()).alias("unconverted_lines"),
        total("net_amount_sgd").alias("net_sgd"),
    )


def fact_incremental_load(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Build the fact table from quarterly batches, where a resent line replaces its earlier version."""
    table = Warehouse.temporary(spark).table(GOLD, FACT)
    raw_lines = open_shop(spark, shop_dir).raw(ORDER_ITEMS)
    batches = {
        str(start): lines for start, lines in quarterly_deliveries(raw_lines).items()
    }
    load_lines(table, batches or {"empty": raw_lines})
    return table.read().select(*FACT_COLUMNS, "landed_on")


def fact_month_restatement(
    spark: SparkSession,
    shop_dir: str,
    month: date = date(2025, 3, 1),
    rates: Mapping[str, float] = RATES_WITH_EURO,
) -> DataFrame:
    """Build the fact table, restate one month with amended exchange rates, and return metrics for every month."""
    warehouse = Warehouse.temporary(spark)
    build_table(open_shop(spark, shop_dir), warehouse, FACT)
    table = warehouse.table(GOLD, FACT)
    restate_month(table, month, rates)
    return conversion_by_month(table.read())
