"""Tests for reading and writing CSV. The corrupt records are synthetic."""

import gzip
import itertools
import re
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_rows_equal
from tillhouse.errors import DataCheckError, TableError
from tillhouse.plans.inferred import (
    bronze_stocks_inferred_load,
    load_inferred,
    stocks_later_query,
)
from tillhouse.session import overridden
from tillhouse.sources.csv_files import infer_types, read_csv, write_csv
from tillhouse.sources.csv_lines import split_fields
from tillhouse.sources.lookups import literal_table


@pytest.mark.parametrize(
    "breaks", ["\n\r", ""], ids=["with line breaks", "line by line"]
)
def test_round_trip_preserves_text_and_reads_empty_strings_as_null(
    spark, tmp_path, breaks
):
    characters = ["a", " ", "\t", ",", '"', "\\", *breaks, "#", "\x00", "\ufeff", "😀"]
    texts = [
        "".join(parts)
        for length in range(4)
        for parts in itertools.product(characters, repeat=length)
    ]
    rows = [(text, text) for text in [*texts, None, "null", "NaN", "x" * 100_000]] + [
        ("first", "second")
    ]
    schema = "first string, second string"
    assert write_csv(literal_table(spark, rows, schema), f"{tmp_path}/out") == bool(
        breaks
    )
    actual_df = read_csv(spark, f"{tmp_path}/out", schema, line_breaks=bool(breaks))
    assert_rows_equal(
        actual_df, [(first or None, second or None) for first, second in rows]
    )


@pytest.mark.parametrize("strays", [[10], [10, 500]])
def test_unclosed_quote_keeps_all_rows_by_default_and_raises_in_multiline_mode(
    spark, tmp_path, strays
):
    coupons = ['"save10' if i in strays else "none" for i in range(1000)]
    (tmp_path / "a.csv").write_text(
        "id,coupon\n" + "".join(f"{i},{coupon}\n" for i, coupon in enumerate(coupons))
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "id int, coupon string").select("id"),
        zip(range(1000)),
    )
    with pytest.raises(
        DataCheckError if len(strays) == 1 else Exception, match="quote"
    ):
        read_csv(
            spark, str(tmp_path), "id int, coupon string", line_breaks=True
        ).collect()


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("id\n" + "12345\n" * 100_000)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        partition_counts = (
            read_csv(spark, str(tmp_path), "id int")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) > 1
        and sum(row_count for _, row_count in partition_counts) == 100_000
    )


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.csv").write_text("id\n1\n")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["precious.csv"]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_finds_csv_files_recursively_and_maps_fields_by_position(
    spark, tmp_path, line_breaks
):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "one.csv").write_bytes(
        b"n;name\r\na;1\r\nshort\r\nlong;2;surplus\r\nbad;many\r\n;3\r\n"
    )
    (tmp_path / "deeper" / "two.csv.gz").write_bytes(
        gzip.compress(b"name;n\nzipped;4\n")
    )
    for ignored_file in ("notes.txt", "one.csv.bak", "one.csv.tmp"):
        (tmp_path / ignored_file).write_text("not\na feed\n")
    actual_df = read_csv(
        spark, str(tmp_path), "name string, n int", sep=";", line_breaks=line_breaks
    )
    assert_rows_equal(
        actual_df,
        [
            ("a", 1),
            ("short", None),
            ("long", 2),
            ("bad", None),
            (None, 3),
            ("zipped", 4),
        ],
    )


def test_split_fields(spark):
    cases = {
        'a,"b,c", d ,': ["a", "b,c", " d ", None],
        '"",",","say ""hi"""': [None, ",", 'say "hi"'],
        'in"side,"open': ['in"side', '"open'],
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
    }
    lines_df = literal_table(spark, [(text,) for text in cases], "text string")
    assert dict(lines_df.select("text", split_fields(col("text"))).collect()) == cases


def test_infer_types_picks_narrowest_type_that_fits_all_values(spark):
    cases = {
        ("1", "-2"): "int",
        ("1", None): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("0", "0.5"): "double",
        ("2025-01-31", None): "date",
        ("2025-01-31 16:00:00", None): "timestamp",
        ("false", "TRUE"): "boolean",
        ("1", "n/a"): "string",
        ("1", "true"): "string",
        ("1d", "2f"): "string",
        ("2025-01-31", "2025-02-31"): "string",
        (None, None): "string",
    }
    columns = [f"c{i}" for i in range(len(cases))]
    raw_df = literal_table(
        spark, zip(*cases), ", ".join(f"{column} string" for column in columns)
    )
    assert list(infer_types(raw_df, columns).values()) == list(cases.values())


@pytest.fixture
def quotes_folder(tmp_path):
    folder = tmp_path / "quotes"
    folder.mkdir()
    (folder / "day.csv").write_text(
        "p/e.ratio,Trade Day,at\n" + "7,2025-03-09,2025-03-09 02:30:00\n" * 2
    )
    return folder


def test_load_inferred_casts_fields_and_adds_lineage_columns(
    spark, warehouse, quotes_folder, tmp_path
):
    table_name = f"{warehouse.database('bronze')}.quotes"
    bronze_df = load_inferred(
        spark, str(quotes_folder), table_name, f"{tmp_path}/table"
    )
    assert bronze_df.columns == [
        "p/e.ratio",
        "Trade Day",
        "at",
        "_ingested_at",
        "_source_file",
        "_bronze_id",
    ]
    assert_rows_equal(
        bronze_df.drop(*bronze_df.columns[3:]),
        [(7, date(2025, 3, 9), datetime(2025, 3, 9, 2, 30))] * 2,
    )
    first, second = bronze_df.collect()
    assert first["_source_file"].endswith("/quotes/day.csv")
    assert first["_ingested_at"] == second["_ingested_at"]
    assert first["_bronze_id"] != second["_bronze_id"]
    assert re.fullmatch("[0-9a-f-]{36}", first["_bronze_id"])
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"


def test_load_inferred_rejects_existing_table_or_unsafe_location(
    spark, warehouse, quotes_folder, tmp_path
):
    table_name = f"{warehouse.database('bronze')}.quotes"
    source_dir = str(quotes_folder)
    original_rows = load_inferred(
        spark, source_dir, table_name, f"{tmp_path}/table"
    ).collect()
    with pytest.raises(TableError, match="already exists"):
        load_inferred(spark, source_dir, table_name, f"{tmp_path}/elsewhere")
    with pytest.raises(TableError, match="not empty"):
        load_inferred(spark, source_dir, f"{table_name}_2", f"{tmp_path}/table")
    with pytest.raises(TableError, match="outside its source"):
        load_inferred(spark, source_dir, f"{table_name}_2", f"{source_dir}/bronze")
    assert spark.table(table_name).collect() == original_rows


def test_stock_quotes_schema_is_inferred_from_all_rows(spark, sample_dir):
    columns = (
        bronze_stocks_inferred_load(spark, sample_dir).orderBy("position").collect()
    )
    assert [column.data_type for column in columns] == (
        "string string date double double int bigint double string boolean timestamp string timestamp string".split()
    )
    count = spark.read.parquet(f"{sample_dir}/raw_stock_quotes.parquet").count()
    assert columns[-2:] == [
        ("_ingested_at", 13, "timestamp", count, 0, 1),
        ("_bronze_id", 15, "string", count, 0, count),
    ]


def test_load_inferred_reads_all_files_regardless_of_extension(
    spark, warehouse, quotes_folder, tmp_path
):
    for name in ("b.txt", "000000_0"):
        (quotes_folder / name).write_text((quotes_folder / "day.csv").read_text())
    name = f"{warehouse.database('bronze')}.quotes"
    assert (
        load_inferred(spark, str(quotes_folder), name, f"{tmp_path}/table").count() == 6
    )


def test_downstream_query_returns_monthly_closes_regardless_of_inferred_types(
    spark, tmp_path
):
    quotes = [
        ("A", "2025-01-02", "9"),
        ("A", "2025-01-03", "4"),
        ("A", "2025-01-03", "5"),
        ("A", "2025-01-06", "NaN"),
    ]
    quotes += [
        ("A", "soon", "1"),
        ("A", None, "2"),
        (None, "2025-02-03", "1e999"),
        (None, "2025-02-03", "1d"),
    ]
    quotes_df = literal_table(
        spark, quotes, "ticker string, trade_date string, close_price string"
    )
    quotes_df.write.parquet(f"{tmp_path}/raw_stock_quotes.parquet")
    expected = [
        ("A", date(2025, 1, 1), 4, 4, 3, 4.0, 9.0, 5.0),
        ("A", None, 2, 2, 0, 1.0, 2.0, 2.0),
        (None, date(2025, 2, 1), 2, 2, 1, None, None, None),
    ]
    assert_rows_equal(stocks_later_query(spark, str(tmp_path)), expected)
