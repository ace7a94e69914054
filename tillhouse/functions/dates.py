"""Strict date and timestamp parsing, and calendar labels. Times are UTC regardless of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    dayofmonth,
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3600

_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check that ``text`` exactly matches the digits and separators of ``pattern``, rejecting year 0000."""
    regex = re.sub(
        "[yMdHms]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy")
    )
    return text.rlike(rf"\A{regex}\z")


def _reformat(text: Column, source_pattern: str, target_pattern: str) -> Column:
    """Reformat ``text`` from ``source_pattern`` to ``target_pattern``, zero-filling missing time fields."""
    if source_pattern == target_pattern:
        return text
    parts = []
    for token in filter(None, _FIELD.split(target_pattern)):
        if not _FIELD.fullmatch(token):
            parts.append(lit(token))
        elif token in source_pattern:
            parts.append(text.substr(source_pattern.index(token) + 1, len(token)))
        else:
            parts.append(lit("00"))
    return concat(*parts)


def _to_iso(text: Column, patterns: Sequence[str], target_pattern: str) -> Column:
    """Convert to an ISO string for casting, which is twice as fast as ``to_date`` and ignores parser settings."""
    for pattern in patterns:
        if re.search("[A-Za-z]", _FIELD.sub("", pattern)) or not {
            "yyyy",
            "MM",
            "dd",
        } <= {*_FIELD.findall(pattern)}:
            raise ValueError(
                f"{pattern!r} must hold yyyy, MM and dd, and may add HH, mm, ss and separators"
            )
    return coalesce(
        *[
            when(_matches_pattern(text, fmt), _reformat(text, fmt, target_pattern))
            for fmt in patterns
        ]
    )


def parse_date(text: Column, *patterns: str) -> Column:
    """Parse a date using the first matching pattern; return null if none matches or the date is invalid."""
    return _to_iso(text, patterns, ISO_DATE).try_cast("date")


def parse_timestamp(text: Column, *patterns: str) -> Column:
    """Parse a UTC timestamp using the first matching pattern; return null if none matches or the value is invalid."""
    return concat(_to_iso(text, patterns, ISO_TIMESTAMP), lit("Z")).try_cast(
        "timestamp"
    )


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_of_key_sql(column: str) -> str:
    """Return SQL that converts a ``date_key`` column back to a date."""
    return f"make_date(int({column} DIV 10000), int({column} DIV 100 % 100), {column} % 100)"


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + month(day) - 1


def month_name(day: Column) -> Column:
    """Return the full English name of a date's month."""
    return date_format(day, "MMMM")


def day_name(day: Column) -> Column:
    """Return the full English name of a date's weekday."""
    return date_format(day, "EEEE")


def period_label(prefix: str, number: Column, year: Column) -> Column:
    """Build a label such as Q3-2025 or Week5-2025, or an empty string if the number or year is null."""
    label = concat(lit(prefix), number.cast("string"), lit("-"), year.cast("string"))
    return coalesce(label, lit(""))


def utc_timestamp_sql(column: str) -> str:
    """Return SQL for the UTC wall-clock time of a timestamp column, for views and partition expressions."""
    return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date_sql(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return f"CAST({utc_timestamp_sql(column)} AS DATE)"


def hour_of_day(column: str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp column."""
    return hour(expr(utc_timestamp_sql(column)))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
