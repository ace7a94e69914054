"""Batch and streaming readers and a lossless writer for RFC 4180 CSV files with a header row."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    length,
    lit,
    replace,
    when,
)

from tillhouse.errors import DataCheckError
from tillhouse.functions.dates import (
    ISO_DATE,
    ISO_TIMESTAMP,
    parse_date,
    parse_timestamp,
)
from tillhouse.functions.numbers import parse_number
from tillhouse.sources.catalog import quoted

ROWS_PER_FILE = 1_000_000
FILES_PER_BATCH = 10_000

_DIALECT = {
    "header": True,
    "escape": '"',
    # Unless this is set, the parser treats NUL as an escape character and drops it inside quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MULTILINE_OPTIONS = {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
_ALL_FILES_OPTIONS = {"recursiveFileLookup": True}
# Match plain or compressed CSV files, excluding other suffixes such as .csv.bak.
_CSV_FILES_OPTIONS = {
    **_ALL_FILES_OPTIONS,
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2,.deflate,.lz4,.snappy,.zst}",
}

# Candidate types for schema inference, narrowest first.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": lambda col: parse_number(col, "int"),
    "bigint": lambda col: parse_number(col, "bigint"),
    "double": lambda col: parse_number(col, "double"),
    "date": lambda col: parse_date(col, ISO_DATE),
    "timestamp": lambda col: parse_timestamp(col, ISO_TIMESTAMP),
    "boolean": lambda col: when(
        col.rlike(r"(?i)\A(?:true|false)\z"), col.try_cast("boolean")
    ),
}
_TYPE_WIDENING_ORDER = ("int", "bigint", "double")


def _parser_options(
    spark: SparkSession,
    paths: str | list[str],
    listing_options: dict,
    line_breaks: bool,
) -> dict:
    if not line_breaks:
        return {**listing_options, **_DIALECT}
    quote_count = length("value") - length(replace("value", lit('"')))
    files = (
        spark.read.options(**listing_options)
        .text(paths)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count).alias("quotes"))
    )
    if malformed := files.filter("quotes % 2 = 1").first():
        raise DataCheckError(
            f"{malformed.file_path} has an unclosed quote, which would swallow the records after it"
        )
    return {**listing_options, **_DIALECT, **_MULTILINE_OPTIONS}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | None = None,
    *,
    sep: str = ",",
    line_breaks: bool = False,
) -> DataFrame:
    """Recursively read CSV files from directories or globs. Without a schema, read all files regardless of extension.

    Fields map to ``schema`` by position: short records are padded, long ones are truncated, and empty or
    unparsable fields are null. Without a schema, column names come from the header and all columns are strings.

    By default each line is one record, so an unbalanced quote affects only that line and large files are splittable.
    Set ``line_breaks`` if quoted values may span lines. Each file is then read by a single task, and
    an unbalanced quote fails the read.
    """
    options = _parser_options(
        spark, paths, _CSV_FILES_OPTIONS if schema else _ALL_FILES_OPTIONS, line_breaks
    )
    return spark.read.options(**options).csv(paths, schema=schema, sep=sep)


def list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the CSV files in a directory without reading them.

    Returns ``file_name`` (matching the source file lineage column), ``path`` and ``modified_at``.
    """
    files = spark.read.format("binaryFile").options(**_CSV_FILES_OPTIONS).load(path)
    return files.select("_metadata.file_path", "path", "modificationTime").toDF(
        "file_name", "path", "modified_at"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def stream_csv(
    spark: SparkSession, path: str, schema: str, *, line_breaks: bool = False
) -> DataFrame:
    """Stream the CSV files under a directory, using the same parsing rules as ``read_csv``.

    With ``line_breaks``, only files present at startup are checked for unclosed quotes.
    """
    options = _parser_options(spark, path, _CSV_FILES_OPTIONS, line_breaks)
    reader = spark.readStream.options(**options, maxFilesPerTrigger=FILES_PER_BATCH)
    # By default Spark skips files modified more than a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").csv(path, schema=schema)


def write_csv(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to a new directory as CSV that round-trips through ``read_csv``, except for empty strings.

    Returns whether any value contains a line break, in which case readers must set ``line_breaks``.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        *partition_by
    ).csv(path)
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session's ML models unserializable.
    row_text = concat_ws(
        "", *[quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    )
    return not df.filter(row_text.contains("\n") | row_text.contains("\r")).isEmpty()


def _common_type(dtypes: Sequence[str]) -> str:
    if set(dtypes) <= set(_TYPE_WIDENING_ORDER):
        return max(dtypes, key=_TYPE_WIDENING_ORDER.index)
    return dtypes[0] if len(dtypes) == 1 else "string"


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, in a single pass.

    Spark's built-in inference treats "1d" as a number and "12:30" as a timestamp on the current date, and depends
    on the session time zone. This function accepts only values that the library's parsers read losslessly.
    """
    values = df.unpivot(
        [], [quoted(name) for name in columns], "name", "value"
    ).dropna()
    candidate_types = [
        when(parse(F.col("value")).isNotNull(), dtype)
        for dtype, parse in _PARSERS.items()
    ]
    observed_types = dict(
        values.groupBy("name")
        .agg(collect_set(coalesce(*candidate_types, lit("string"))))
        .collect()
    )
    return {
        name: _common_type(observed_types.get(name, ["string"])) for name in columns
    }


def cast_columns(df: DataFrame, dtypes: dict[str, str]) -> DataFrame:
    """Parse string columns into the types returned by ``infer_types``."""
    parsed = {
        name: _PARSERS[dtype](F.col(quoted(name)))
        for name, dtype in dtypes.items()
        if dtype != "string"
    }
    return df.withColumns(parsed)
