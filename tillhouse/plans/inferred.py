"""Create external tables from CSV files with schema inference, and re-register them by name in later sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import TableError
from tillhouse.model.layers import BRONZE
from tillhouse.model.shop import Extract
from tillhouse.operators.quality import profile
from tillhouse.sources.catalog import create_external_table, quoted
from tillhouse.sources.csv_files import infer_types, read_csv, cast_columns, write_csv
from tillhouse.sources.lineage import with_row_id, with_source_file, with_timestamp
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.storage import Folder
from tillhouse.sources.warehouse import Warehouse

STOCKS_TABLE = "company_stocks"
# Cast to string first so the query works regardless of the inferred column types.
MONTHLY_CLOSES_SQL = """
    WITH texts AS (
        SELECT string(ticker) AS ticker, string(trade_date) AS day, string(close_price) AS price, _bronze_id
        FROM IDENTIFIER(:stocks)
    ), quotes AS (
        SELECT ticker, _bronze_id,
               if(day RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$', try_cast(day AS DATE), NULL) AS day,
               if(price RLIKE '^[-+.0-9eE]+$' AND abs(try_cast(price AS DOUBLE)) < double('inf'),
                  try_cast(price AS DOUBLE), NULL) AS price
        FROM texts
    )
    SELECT ticker, trunc(day, 'month') AS month_start, count(*) AS row_count,
           count(DISTINCT _bronze_id) AS row_ids, bigint(size(collect_set(day))) AS trading_days,
           min(price) AS low_close, max(price) AS high_close,
           max(if(price IS NULL, NULL, struct(day, price))).price AS last_close
    FROM quotes
    GROUP BY ticker, month_start
"""


def load_inferred(
    spark: SparkSession,
    source_dir: str,
    qualified_name: str,
    location: str,
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Create an external table from all files under ``source_dir``, adding ingestion time, source path and a row id.

    Fails without making changes if the table exists. See ``read_csv`` for ``line_breaks``.
    """
    if Folder(spark, source_dir).contains(Folder(spark, location)):
        raise TableError(
            f"The table's location {location} must lie outside its source folder"
        )
    raw_df = read_csv(spark, source_dir, line_breaks=line_breaks)
    lineage_df = with_source_file(
        with_timestamp(raw_df, "_ingested_at"), "_source_file"
    )
    typed_df = cast_columns(lineage_df, infer_types(raw_df, raw_df.columns))
    create_external_table(with_row_id(typed_df, "_bronze_id"), qualified_name, location)
    return spark.table(qualified_name)


def _external_table_registry(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/_external_tables")


def _qualified_name(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.database(BRONZE)}.{quoted(name)}"


def land_inferred(
    warehouse: Warehouse,
    source_dir: str,
    name: str,
    location: str,
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Create a bronze table with ``load_inferred`` and save a registry entry so it can be re-registered later."""
    spark = warehouse.spark
    registry = _external_table_registry(warehouse)
    if registry.has(f"{name}.json"):
        raise TableError(f"Table {name} already exists")
    table_df = load_inferred(
        spark,
        source_dir,
        _qualified_name(warehouse, name),
        location,
        line_breaks=line_breaks,
    )
    registry.create_json(
        f"{name}.json", {"name": name, "location": Folder(spark, location).uri}
    )
    return table_df


def restore_inferred(warehouse: Warehouse) -> None:
    """Re-register the tables recorded by ``land_inferred`` in the catalog. No rows are read or written."""
    registry = _external_table_registry(warehouse)
    catalog = warehouse.spark.catalog
    for entry in (
        registry.read_json(file) for file in registry.names() if file.endswith(".json")
    ):
        if not catalog.tableExists(name := _qualified_name(warehouse, entry["name"])):
            catalog.createTable(name, path=entry["location"], source="parquet")


def _land_stock_quotes(extract: Extract, warehouse: Warehouse) -> DataFrame:
    source_dir = f"{scratch_folder(extract.spark, 'landing')}/stocks"
    line_breaks = write_csv(extract.read("raw_stock_quotes"), source_dir)
    return land_inferred(
        warehouse,
        source_dir,
        STOCKS_TABLE,
        f"{warehouse.root}/external/{STOCKS_TABLE}",
        line_breaks=line_breaks,
    )


def bronze_stocks_inferred_load(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Load the stock quotes with inferred types and profile the stored columns."""
    profile_df = profile(
        _land_stock_quotes(Extract(spark, extract_dir), Warehouse.temporary(spark))
    )
    return profile_df.filter(col("column_name") != "_source_file").drop("max_length")


def stocks_later_query(
    spark: SparkSession, extract_dir: str, query: str = MONTHLY_CLOSES_SQL
) -> DataFrame:
    """Load the stock quotes, re-register the table using only the warehouse root path, and query it by name."""
    writer_warehouse = Warehouse.temporary(spark)
    _land_stock_quotes(Extract(spark, extract_dir), writer_warehouse)
    reader_warehouse = Warehouse(
        spark, writer_warehouse.root, f"{writer_warehouse.namespace}_later"
    )
    restore_inferred(reader_warehouse)
    return spark.sql(query, {"stocks": _qualified_name(reader_warehouse, STOCKS_TABLE)})
