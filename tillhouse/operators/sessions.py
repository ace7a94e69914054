"""Skew-safe sessionization of events and existing sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, pmod, unix_micros

from tillhouse.operators.joins import skew_safe_join


def sessionize(intervals: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Replace each row's ``session_start`` and ``session_end`` with the bounds of the session it belongs to.

    An event is a zero-length interval. Intervals with the same key that are at most ``gap`` apart share a session.
    Those that start in the same ``gap``-sized time bucket always do, so they are pre-aggregated, and each
    key's window holds one row per bucket rather than one per event.
    """
    gap_micros = gap // timedelta(microseconds=1)
    start_micros = unix_micros("session_start")
    bucketed_df = intervals.withColumn(
        "_slot", start_micros - pmod(start_micros, lit(gap_micros))
    )
    bucket_bounds = bucketed_df.groupBy(*keys, "_slot").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    prev_end_micros = unix_micros(
        F.max("session_end").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    with_session_ids = bucket_bounds.withColumn(
        "_opens", start_micros - prev_end_micros > gap_micros
    ).withColumn("_session", count_if("_opens").over(key_window))
    session_window = Window.partitionBy(*keys, "_session")
    session_bounds = with_session_ids.select(
        *keys,
        "_slot",
        F.min("session_start").over(session_window).alias("session_start"),
        F.max("session_end").over(session_window).alias("session_end"),
    )
    sessionized_df = skew_safe_join(
        bucketed_df.drop("session_start", "session_end"),
        session_bounds,
        [*keys, "_slot"],
    )
    return sessionized_df.select(*intervals.columns)
