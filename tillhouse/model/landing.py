"""The landing zone, where feeds arrive as CSV files with a header row."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    substring_index,
)

from tillhouse.functions.dates import utc_timestamp_sql
from tillhouse.model.feeds import ORDER_ITEMS, Feed
from tillhouse.model.shop import Extract
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    escape_glob,
    list_csv,
    read_csv,
    stream_csv,
    write_csv,
)
from tillhouse.sources.lineage import SOURCE_FILE, with_lineage
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.storage import Folder

logger = logging.getLogger(__name__)

_BATCH_PREFIX = "batch_no="
_LINE_BREAKS_MARKER_DIR = "_quoted_line_breaks"


def _with_feed_lineage(feed: Feed, source_df: DataFrame) -> DataFrame:
    """Add lineage columns, plus ``landed_on`` for order lines.

    ``landed_on`` is the yyyy-MM-dd date in the subfolder or file name, falling back to the file's modification date.
    """
    df = with_lineage(source_df)
    if feed is not ORDER_ITEMS:
        return df
    relative_path = substring_index(SOURCE_FILE, f"/{feed.folder}/", -1)
    path_date = regexp_substr(relative_path, lit(r"\d{4}-\d\d-\d\d")).try_cast("date")
    modified_date = expr(utc_timestamp_sql("_metadata.file_modification_time")).cast(
        "date"
    )
    return df.withColumn("landed_on", coalesce(path_date, modified_date))


@dataclass(frozen=True)
class Landing:
    """A directory tree of CSV feed files.

    Full exports are stored in ``<root>/<feed folder>``, incremental batches in ``<root>/updates/<feed>/batch_no=<n>``.
    The marker file ``<root>/_quoted_line_breaks/<feed>`` indicates that values may span lines (see ``read_csv``).
    """

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Landing:
        """Create an empty landing zone in the shared scratch folder, which lasts as long as the Spark application."""
        return cls(spark, scratch_folder(spark, "landing"))

    def export_path(self, feed: Feed) -> str:
        """Return the folder containing a feed's full export."""
        return f"{self.root}/{feed.folder}"

    def updates_path(self, feed: Feed) -> str:
        """Return the folder containing a feed's incremental batches."""
        return f"{self.root}/updates/{feed.name}"

    def export(self, feed: Feed) -> DataFrame:
        """Read a feed's full export with lineage columns."""
        return self._read(feed, self.export_path(feed))

    def batch_numbers(self, feed: Feed) -> list[int]:
        """Return the available incremental batch numbers in ascending order."""
        names = Folder(self.spark, self.updates_path(feed)).names()
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def batch(self, feed: Feed, batch_no: int) -> DataFrame:
        """Read one incremental batch with lineage columns."""
        return self._read(feed, f"{self.updates_path(feed)}/{_BATCH_PREFIX}{batch_no}")

    def new_orders(self, loaded_files: DataFrame) -> DataFrame | None:
        """Read order files not listed in ``loaded_files`` (file_name, loaded_at), or return None if there are none."""
        files = list_csv(self.spark, self.export_path(ORDER_ITEMS)).join(
            loaded_files, "file_name", "left"
        )
        new_paths = []
        for file in files.filter(
            "loaded_at IS NULL OR modified_at > loaded_at"
        ).collect():
            if file.loaded_at:
                logger.warning(
                    "%s changed after it was loaded; only a refresh reads it again",
                    file.path,
                )
            else:
                new_paths.append(escape_glob(file.path))
        return self._read(ORDER_ITEMS, new_paths) if new_paths else None

    def order_delivery(self, subfolder: str) -> DataFrame:
        """Read the order lines in one subfolder, such as a landing date partition."""
        return self._read(
            ORDER_ITEMS, escape_glob(f"{self.export_path(ORDER_ITEMS)}/{subfolder}")
        )

    def order_stream(self) -> DataFrame:
        """Stream order line files as they arrive, with lineage columns and ``landed_on``."""
        return self._stream(ORDER_ITEMS, self.export_path(ORDER_ITEMS))

    def update_stream(self, feed: Feed) -> DataFrame:
        """Stream a dimension feed's incremental batches as they arrive, with lineage columns and ``batch_no``."""
        batch_no = regexp_extract(
            SOURCE_FILE, f"/{_BATCH_PREFIX}(-?[0-9]+)/", 1
        ).try_cast("int")
        return self._stream(feed, self.updates_path(feed)).withColumn(
            "batch_no", batch_no
        )

    def has_line_breaks(self, feed: Feed) -> bool:
        """Return whether the feed is marked as having line breaks inside quoted values."""
        return Folder(self.spark, f"{self.root}/{_LINE_BREAKS_MARKER_DIR}").has(
            feed.name
        )

    def deliver(
        self, feed: Feed, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write feed rows to a new folder as CSV, creating the line break marker if any value spans lines."""
        if write_csv(df, path, partition_by=partition_by) and not self.has_line_breaks(
            feed
        ):
            Folder(self.spark, f"{self.root}/{_LINE_BREAKS_MARKER_DIR}").create_json(
                feed.name, True
            )

    def _read(self, feed: Feed, paths: str | list[str]) -> DataFrame:
        return _with_feed_lineage(
            feed,
            read_csv(
                self.spark, paths, feed.schema, line_breaks=self.has_line_breaks(feed)
            ),
        )

    def _stream(self, feed: Feed, path: str) -> DataFrame:
        return _with_feed_lineage(
            feed,
            stream_csv(
                self.spark, path, feed.schema, line_breaks=self.has_line_breaks(feed)
            ),
        )


def unpack(
    extract: Extract,
    landing: Landing,
    feeds: Sequence[Feed],
    *,
    updates: bool = False,
    by_day: bool = False,
) -> Landing:
    """Write an extract's feeds to the landing zone as CSV so they can be replayed through file-based ingestion.

    ``updates`` also writes the incremental batches, and ``by_day`` partitions order lines by landing date.
    """

    def write_feed(feed: Feed) -> None:
        partition_by = ["landed_on"] if by_day and feed is ORDER_ITEMS else []
        landing.deliver(
            feed,
            extract.raw(feed).select(*feed.fields, *partition_by),
            landing.export_path(feed),
            partition_by,
        )
        if updates and feed.updates:
            landing.deliver(
                feed, extract.updates(feed), landing.updates_path(feed), ["batch_no"]
            )

    run_concurrently(extract.spark, write_feed, feeds)
    return landing
