"""Incrementally load the bronze dimensions: create the table, then merge changed exports and update batches.

Each table stores its load log in its properties. A load and its log entry are therefore
committed atomically, and a restarted job never applies a batch twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.errors import AmbiguousMergeError, DataCheckError
from tillhouse.model.feeds import (
    BRANDS,
    CALENDAR,
    CUSTOMERS,
    EXPORT_BATCH,
    PRODUCTS,
    UPDATED_FEEDS,
    Feed,
    FeedSource,
)
from tillhouse.model.landing import Landing, unpack
from tillhouse.model.layers import BRONZE, OPS_LAYER, bronze_name
from tillhouse.model.shop import Extract
from tillhouse.operators.merge import count_matches, insert_missing, upsert
from tillhouse.session import run_concurrently
from tillhouse.sources.lookups import literal_table
from tillhouse.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = (
    "feed string, batch_no int, outcome string,"
    " source_rows bigint, inserted_rows bigint, updated_rows bigint, table_rows bigint"
)


@dataclass(frozen=True)
class LoadLogEntry:
    """The result of applying one batch to a table.

    ``outcome`` is "created", "merged" or "refused". ``batch_no`` is None for a changed export.
    """

    feed: str
    batch_no: int | None
    outcome: str
    source_rows: int
    inserted_rows: int
    updated_rows: int
    table_rows: int


def get_load_history(table: Table) -> list[LoadLogEntry]:
    """Return the incremental loads since the table's last full load, oldest first."""
    return [LoadLogEntry(**entry) for entry in table.properties.get("loads", [])]


def _fingerprint(df: DataFrame, feed: Feed) -> str:
    """Compute a digest of a feed's rows that is independent of row order and source files."""
    hashes = xxhash64(*feed.fields, *[col(name).isNull() for name in feed.fields])
    return str(df.agg(F.sum(hashes.cast("decimal(28)"))).first()[0])


def last_export_digest(table: Table, feed: Feed) -> str:
    """Return the digest of the last export loaded into a table.

    If none is recorded, hash the table itself: after only a full load, its rows equal that export.
    """
    return table.properties.get("export") or _fingerprint(table.read(), feed)


def _build_log_properties(
    table: Table, log_entry: LoadLogEntry, export_digest: str | None
) -> dict[str, Any]:
    loads = [asdict(entry) for entry in (*get_load_history(table), log_entry)]
    return {"loads": loads, "export": export_digest or table.properties.get("export")}


def _publish_load(
    table: Table, df: DataFrame, log_entry: LoadLogEntry, export_digest: str | None
) -> LoadLogEntry:
    """Commit ``df`` with its log entry, after validating that the written row count matches the entry."""

    def validate_row_count(written_df: DataFrame) -> None:
        if (row_count := written_df.count()) != log_entry.table_rows:
            raise DataCheckError(
                f"Batch {log_entry.batch_no} left {row_count} rows in {table.name}, not {log_entry.table_rows}"
            )

    table.replace(
        df,
        check=validate_row_count,
        properties=_build_log_properties(table, log_entry, export_digest),
    )
    return log_entry


def create_or_merge(
    table: Table,
    feed: Feed,
    batch_df: DataFrame,
    batch_no: int | None,
    export_digest: str | None = None,
) -> LoadLogEntry:
    """Apply one batch: create the table if it does not exist, otherwise merge on the feed's raw key.

    Matched rows are updated in all columns, including lineage, unless the feed is insert-only. A batch with
    duplicates of a key it would update is rejected entirely, because the merge would be ambiguous.
    ``export_digest`` is recorded for ``last_export_digest``.
    """
    batch_no_col = lit(batch_no).cast("int")
    if not table.exists():
        row_count = batch_df.count()
        initial_df = feed.as_bronze(batch_df).withColumn("batch_no", batch_no_col)
        return _publish_load(
            table,
            initial_df,
            LoadLogEntry(
                feed.name, batch_no, "created", row_count, row_count, 0, row_count
            ),
            export_digest,
        )

    target = table.read()
    source = batch_df.withColumn("batch_no", batch_no_col)
    if all(entry.outcome == "refused" for entry in get_load_history(table)):
        # The existing rows come from a full load, which does not set batch_no.
        target = target.withColumn("batch_no", lit(EXPORT_BATCH))
    counts = count_matches(target, source, feed.keys)
    assignments = {**feed.bronze_columns, "batch_no": "batch_no"}
    try:
        if feed.insert_only:
            merged = insert_missing(
                target, source, feed.keys, insert=assignments, counts=counts
            )
        else:
            merged = upsert(
                target,
                source,
                feed.keys,
                update=assignments,
                insert=assignments,
                counts=counts,
            )
    except AmbiguousMergeError as error:
        logger.warning(
            "Refused %s of %s: %s",
            "export" if batch_no is None else f"batch {batch_no}",
            feed.name,
            error,
        )
        log_entry = LoadLogEntry(
            feed.name, batch_no, "refused", counts.source_rows, 0, 0, counts.target_rows
        )
        table.set_properties(_build_log_properties(table, log_entry, export_digest))
        return log_entry

    inserted = counts.unmatched_source_rows
    updated = 0 if feed.insert_only else counts.matched_target_rows
    log_entry = LoadLogEntry(
        feed.name,
        batch_no,
        "merged",
        counts.source_rows,
        inserted,
        updated,
        counts.target_rows + inserted,
    )
    return _publish_load(table, merged, log_entry, export_digest)


def merge_export(
    source: FeedSource, table: Table, feed: Feed, *, even_if_unchanged: bool = False
) -> str:
    """Merge the feed's current export into a bronze table, creating it if needed, and return the export's digest.

    An unchanged export is skipped by default, as merging it would revert later batches and duplicate null-key rows.
    """
    export_df = source.export(feed)
    digest = _fingerprint(export_df, feed)
    if not table.exists():
        create_or_merge(table, feed, export_df, EXPORT_BATCH, digest)
    elif even_if_unchanged or digest != last_export_digest(table, feed):
        create_or_merge(table, feed, export_df, None, digest)
    return digest


def load_feed(
    source: FeedSource, warehouse: Warehouse, feed: Feed, through: int | None = None
) -> Table:
    """Merge a feed's export if it changed, then any unprocessed batches up to and including ``through``."""
    table = warehouse.table(BRONZE, bronze_name(feed))
    export_digest = merge_export(source, table, feed)
    processed_batches = {
        entry.batch_no
        for entry in get_load_history(table)
        if entry.outcome != "created"
    }
    for batch_no in source.batch_numbers(feed):
        if batch_no not in processed_batches and (
            through is None or batch_no <= through
        ):
            create_or_merge(
                table, feed, source.batch(feed, batch_no), batch_no, export_digest
            )
    return table


def load_deliveries(
    source: FeedSource,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = UPDATED_FEEDS,
    through: int | None = None,
) -> DataFrame:
    """Run ``load_feed`` for several feeds concurrently, then store and return their combined load log."""
    tables = run_concurrently(
        warehouse.spark, lambda feed: load_feed(source, warehouse, feed, through), feeds
    )
    entries = [astuple(entry) for table in tables for entry in get_load_history(table)]
    log_df = literal_table(warehouse.spark, entries, LOAD_LOG_SCHEMA)
    return warehouse.table(OPS_LAYER, "load_log").replace(log_df)


def _load_and_read_feed(spark: SparkSession, extract_dir: str, feed: Feed) -> DataFrame:
    table = load_feed(Extract(spark, extract_dir), Warehouse.temporary(spark), feed)
    return table.read().select(*feed.fields, "batch_no")


def bronze_brands_upsert(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Upsert all brand batches into bronze and return each row with the batch that last wrote it."""
    return _load_and_read_feed(spark, extract_dir, BRANDS)


def bronze_products_upsert(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Upsert all product batches into bronze and return each row with the batch that last wrote it."""
    return _load_and_read_feed(spark, extract_dir, PRODUCTS)


def bronze_customers_upsert(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Upsert all customer batches into bronze and return each row with the batch that last wrote it."""
    return _load_and_read_feed(spark, extract_dir, CUSTOMERS)


def bronze_calendar_insert_new(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Insert new dates from all batches into the bronze calendar and return it. Existing rows are unchanged."""
    return _load_and_read_feed(spark, extract_dir, CALENDAR)


def bronze_incremental_run(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Incrementally load the four updated dimensions from CSV files and return the load log.

    The first run stops after the first update batch, and a second run resumes from the stored logs.
    """
    landing = unpack(
        Extract(spark, extract_dir),
        Landing.temporary(spark),
        UPDATED_FEEDS,
        updates=True,
    )
    warehouse = Warehouse.temporary(spark)
    load_deliveries(landing, warehouse, through=EXPORT_BATCH + 1)
    return load_deliveries(landing, warehouse)
