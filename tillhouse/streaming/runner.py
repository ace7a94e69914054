"""Run a streaming query that writes to a warehouse table, checkpointing in the table's folder."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import overridden
from tillhouse.sources.warehouse import Table

# Queries started from different threads must not pick up each other's settings.
_QUERY_START_LOCK = threading.Lock()


def run(
    writer: DataStreamWriter,
    table: Table,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Start or resume the streaming query for ``table`` and stop once all available data is processed.

    If ``every`` is a trigger interval, such as "5 minutes", the query keeps running instead. ``settings``
    apply only to this query, which copies the session config at startup.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK, overridden(table.spark, settings or {}):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
