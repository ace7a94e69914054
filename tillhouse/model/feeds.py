"""The shop's six source feeds. No constraints are enforced: any field may be null and any key duplicated."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.sources.lineage import INGESTED_AT, SOURCE_FILE

# A dimension's incremental batches are numbered from 1, so its full export is treated as batch 0.
EXPORT_BATCH = 0
# An order line is on time if it arrives on its order date or the following day.
ON_TIME_DAYS = 1


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's schema, business key (not enforced) and landing subfolder.

    ``lineage`` maps the bronze table's additional columns to their source column names.
    ``updates`` names the extract table that contains the feed's incremental batches, if any.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    folder: str
    lineage: Mapping[str, str]
    updates: str | None = None
    insert_only: bool = False

    @property
    def types(self) -> dict[str, str]:
        """A mapping from field name to data type, in file order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def fields(self) -> list[str]:
        """The field names, in file order."""
        return list(self.types)

    @property
    def payload(self) -> list[str]:
        """The non-key field names, in file order."""
        return [name for name in self.fields if name not in self.keys]

    @property
    def bronze_columns(self) -> dict[str, str]:
        """A mapping from bronze column to source column, in bronze table order."""
        return {**{name: name for name in self.fields}, **self.lineage}

    def as_bronze(self, df: DataFrame) -> DataFrame:
        """Select and rename source columns to match the bronze schema."""
        return df.select(
            *[col(source).alias(name) for name, source in self.bronze_columns.items()]
        )


class FeedSource(Protocol):
    """A data source for load jobs: either a landing zone of CSV files or an extract.

    All rows include ``_source_file`` and ``ingested_at``. Order lines also include ``landed_on``.
    """

    def export(self, feed: Feed) -> DataFrame:
        """Read a feed's full export."""

    def batch_numbers(self, feed: Feed) -> list[int]:
        """Return the available incremental batch numbers in ascending order."""

    def batch(self, feed: Feed, batch_no: int) -> DataFrame:
        """Read one incremental batch."""


BRANDS = Feed(
    name="brands",
    schema="brand_code string, brand_name string, category_code string",
    keys=("brand_code",),
    folder="brands",
    lineage={"_source_file": SOURCE_FILE, "ingested_at": INGESTED_AT},
    updates="brand_updates",
)
CATEGORY = Feed(
    name="category",
    schema="category_code string, category_name string",
    keys=("category_code",),
    folder="category",
    lineage={"_ingested_at": INGESTED_AT, "_source_file": SOURCE_FILE},
)
PRODUCTS = Feed(
    name="products",
    schema=(
        "product_id string, sku string, category_code string, brand_code string, color string, size string,"
        " material string, weight_grams string, length_cm string, width_cm float, height_cm float,"
        " rating_count int"
    ),
    keys=("product_id",),
    folder="products",
    lineage={"file_name": SOURCE_FILE, "ingest_timestamp": INGESTED_AT},
    updates="product_updates",
)
CUSTOMERS = Feed(
    name="customers",
    schema="customer_id string, phone string, country_code string, country string, state string",
    keys=("customer_id",),
    folder="customers",
    lineage={"file_name": SOURCE_FILE, "ingest_timestamp": INGESTED_AT},
    updates="customer_updates",
)
CALENDAR = Feed(
    name="calendar",
    schema="date string, year int, day_name string, quarter int, week_of_year int",
    keys=("date",),
    folder="date",
    lineage={"_ingested_at": INGESTED_AT, "_source_file": SOURCE_FILE},
    updates="calendar_updates",
    insert_only=True,
)
ORDER_ITEMS = Feed(
    name="order_items",
    schema=(
        "dt string, order_ts string, customer_id string, order_id string, item_seq string, product_id string,"
        " quantity string, unit_price_currency string, unit_price string, discount_pct string,"
        " tax_amount string, channel string, coupon_code string"
    ),
    keys=("order_id", "item_seq"),
    folder="order_items/landing",
    lineage={
        "landed_on": "landed_on",
        "file_name": SOURCE_FILE,
        "ingest_timestamp": INGESTED_AT,
    },
)

DIMENSION_FEEDS = (BRANDS, CATEGORY, PRODUCTS, CUSTOMERS, CALENDAR)
FEEDS = (*DIMENSION_FEEDS, ORDER_ITEMS)
UPDATED_FEEDS = tuple(feed for feed in FEEDS if feed.updates)
UPSERTED_FEEDS = tuple(feed for feed in UPDATED_FEEDS if not feed.insert_only)
