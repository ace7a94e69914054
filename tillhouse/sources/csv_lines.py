"""CSV parsing for a table of raw lines (file_name, line_no, line_text), with one record per line.

Unlike a file scan, this preserves each record's line number and raw text, so malformed records can be quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from tillhouse.functions.numbers import parse_number
from tillhouse.operators.joins import skew_safe_join

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header, taken to be its first non-blank line regardless of content."""
    non_blank_lines = lines.filter(col("line_text").rlike(r"\S"))
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    return skew_safe_join(
        non_blank_lines, headers, ["file_name", "line_no"], "left_anti"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, stripping enclosing quotes. Empty fields become null."""
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA)), _unquote
    )


def bind_fields(fields: Column, schema: Mapping[str, str]) -> dict[str, Column]:
    """Apply ``schema`` to fields by position. Missing or unparsable fields are null; extra fields are ignored."""
    columns = {}
    for position, (name, dtype) in enumerate(schema.items()):
        raw_value = get(fields, position)
        columns[name] = (
            raw_value if dtype == "string" else parse_number(raw_value, dtype)
        )
    return columns
