"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.crosscheck import build_sql
from tillhouse.model.feeds import FEEDS, ORDER_ITEMS, UPDATED_FEEDS
from tillhouse.model.gold import price_raw_lines
from tillhouse.sources.lookups import literal_table
from tillhouse.sources.warehouse import Table

ARROW_TYPES = {"int": "int32", "bigint": "int64", "float": "float32", "date": "date32"}
EXTRACT_TABLES = {
    **{f"raw_{feed.name}": feed.types for feed in FEEDS},
    **{feed.updates: {**feed.types, "batch_no": "int"} for feed in UPDATED_FEEDS},
    "raw_order_items": {**ORDER_ITEMS.types, "landed_on": "date"},
    "product_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "exchange_rates": {
        "currency": "string",
        "rate_date": "date",
        "inr_rate": "double",
        "revision": "int",
    },
    "erasure_requests": {"request_id": "bigint", "customer_id": "string"},
    "club_offers": {
        "customer_id": "string",
        "coupon_code": "string",
        "offered_on": "date",
        "used": "bool",
        "by_lot": "bool",
    },
    "club_purchases": {
        "customer_id": "string",
        "purchased_on": "date",
        "amount_sgd": "int",
    },
}


def line(order_id="1", item_seq="1", **overrides) -> dict:
    """Build a valid raw order line worth 95 USD (124 SGD), then apply any field overrides."""
    defaults = {
        "dt": "2025-03-09",
        "order_ts": "2025-03-09 02:30:00",
        "customer_id": "C1",
        "order_id": order_id,
        "item_seq": item_seq,
        "product_id": "P1",
        "quantity": "2",
        "unit_price_currency": "USD",
        "unit_price": "50",
        "discount_pct": "10%",
        "tax_amount": "5",
        "channel": "web",
        "coupon_code": None,
        "landed_on": date(2025, 3, 10),
    }
    return defaults | overrides


def create_order_lines_df(spark, lines):
    """Create a DataFrame from raw order lines."""
    return literal_table(
        spark,
        [list(row.values()) for row in lines],
        f"{ORDER_ITEMS.schema}, landed_on date",
    )


def create_fact_df(spark, lines):
    """Create a fact DataFrame from raw order lines."""
    return price_raw_lines(create_order_lines_df(spark, lines))


def write_landing_csv(landing, name: str, *lines) -> None:
    """Write order lines to a CSV file in the landing area, simulating an upstream producer."""
    path = Path(landing.export_path(ORDER_ITEMS), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        ORDER_ITEMS.fields,
        *([row[field] or "" for field in ORDER_ITEMS.fields] for row in lines),
    ]
    path.write_text("".join(",".join(record) + "\n" for record in records))


def list_data_files(warehouse) -> set[Path]:
    """Return all Parquet files under the warehouse root, including those no table references."""
    return set(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))


def write_extract(folder: Path, base: Path | None = None, **tables) -> str:
    """Write an extract from dict or tuple rows, appended to those in ``base``. Tables with neither are empty."""
    for name, types in EXTRACT_TABLES.items():
        schema = pa.schema(
            {column: ARROW_TYPES.get(dtype, dtype) for column, dtype in types.items()}
        )
        new_rows = [
            row if isinstance(row, dict) else dict(zip(types, row, strict=True))
            for row in tables.get(name, [])
        ]
        base_rows = pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        pq.write_table(
            pa.Table.from_pylist(base_rows + new_rows, schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the extract's tables loaded."""
    connection = duckdb.connect()
    for name in EXTRACT_TABLES:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [f"{extract_dir}/{name}.parquet"],
        )
    return connection


def run_crosscheck_query(
    extract_dir: str, name: str, query: str = "FROM result"
) -> list[tuple]:
    """Run ``query`` with the named cross-check statement as the CTE ``result`` and return the rows."""
    return (
        connect_duckdb(extract_dir)
        .sql(f"WITH result AS ({build_sql(name)}) {query}")
        .fetchall()
    )


@contextmanager
def crash_on_publishing(name: str, *, after: bool = False):
    """Inject a failure just before or after the named table is published, and expect the block to raise it."""
    original_publish = Table._publish

    def failing_publish(table, version):
        if after or table.name != name:
            original_publish(table, version)
        if table.name == name:
            raise RuntimeError("staged crash")

    with mock.patch.object(Table, "_publish", failing_publish), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalize_timestamp(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize_timestamp, row)) for row in df.collect()]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(df, expected) -> None:
    """Assert that a DataFrame has exactly the expected rows, ignoring order and floating-point summation error."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_equal, actual_row, expected_row)
        ):
            raise AssertionError(f"found {actual_row}, expected {expected_row}")
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
