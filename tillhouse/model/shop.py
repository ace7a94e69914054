"""Access to the shop's tables, either read from a warehouse or computed from an extract of the feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import TableError
from tillhouse.model.feeds import ORDER_ITEMS, Feed
from tillhouse.model.gold import FACT_COLUMNS
from tillhouse.model.layers import (
    BRONZE,
    BUILDS,
    FACT,
    FEEDS_BY_BRONZE_NAME,
    GOLD,
    SILVER_LINES,
    bronze_name,
    layer_of,
)
from tillhouse.operators.sizing import repartition_by_size
from tillhouse.sources.lineage import with_lineage
from tillhouse.sources.storage import Folder
from tillhouse.sources.warehouse import Warehouse


class Shop(ABC):
    """Read access to the raw feeds and to every bronze, silver and gold table."""

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw fields. Order lines also include ``landed_on``, their arrival date."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a bronze, silver or gold table by name."""

    def count_rows(self, name: str) -> int:
        """Return a table's row count."""
        return self.table(name).count()

    def fact(self) -> DataFrame:
        """Return the order line fact table without the loader's internal columns."""
        return self.table(FACT).select(*FACT_COLUMNS)


class Extract(Shop):
    """A folder of feeds stored as Parquet: ``raw_<feed>.parquet`` and ``<entity>_updates.parquet``.

    The raw feeds serve as the bronze layer. Silver and gold tables are computed on the fly.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table from the extract. Passing ``schema`` avoids a schema inference job."""
        if not Folder(self.spark, self.folder).has(f"{name}.parquet"):
            raise TableError(
                f"This job needs an extract with {name}.parquet, which {self.folder} lacks"
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def raw(self, feed: Feed) -> DataFrame:
        return self.read(
            f"raw_{feed.name}",
            feed.schema + (", landed_on date" if feed is ORDER_ITEMS else ""),
        )

    def updates(self, feed: Feed) -> DataFrame:
        """Read all of a dimension feed's incremental batches, with its fields followed by ``batch_no``."""
        return self.read(feed.updates, f"{feed.schema}, batch_no int")

    def export(self, feed: Feed) -> DataFrame:
        """Read a feed's full export with lineage columns."""
        return with_lineage(self.raw(feed))

    def batch_numbers(self, feed: Feed) -> list[int]:
        """Return the available incremental batch numbers in ascending order."""
        return sorted(
            batch_no
            for (batch_no,) in self.updates(feed)
            .select("batch_no")
            .distinct()
            .collect()
        )

    def batch(self, feed: Feed, batch_no: int) -> DataFrame:
        """Read one incremental batch with lineage columns."""
        return with_lineage(
            self.updates(feed).filter(col("batch_no") == batch_no)
        ).drop("batch_no")

    def table(self, name: str) -> DataFrame:
        if name in BUILDS:
            return BUILDS[name].transform(*map(self.table, BUILDS[name].inputs))
        feed = FEEDS_BY_BRONZE_NAME[name]
        return self.raw(feed).select(*feed.fields)

    def count_rows(self, name: str) -> int:
        if name == SILVER_LINES:
            # The count does not depend on which duplicate is retained, so shuffle only the key columns.
            return (
                repartition_by_size(
                    self.raw(ORDER_ITEMS).select(*ORDER_ITEMS.keys), ORDER_ITEMS.keys
                )
                .distinct()
                .count()
            )
        return super().count_rows(name)


class StoredShop(Shop):
    """A shop backed by a warehouse's published tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def raw(self, feed: Feed) -> DataFrame:
        extra_columns = ["landed_on"] if feed is ORDER_ITEMS else []
        return self.table(bronze_name(feed)).select(*feed.fields, *extra_columns)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(layer_of(name), name).read()


def open_shop(spark: SparkSession, folder: str) -> Shop:
    """Open the shop in ``folder``, detecting whether it is a warehouse root or an extract."""
    if {BRONZE, GOLD} & set(Folder(spark, folder).names()):
        return StoredShop(Warehouse(spark, folder))
    return Extract(spark, folder)
