"""Helpers for running SQL on DataFrames and creating views and external tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TableError
from tillhouse.sources.storage import Folder


def quoted(identifier: str) -> str:
    """Quote a name or path as a single SQL identifier, escaping any backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_sql(spark: SparkSession, query: str, /, **tables: DataFrame) -> DataFrame:
    """Run a SQL query that references DataFrames by their keyword argument names.

    Spark registers each as a uniquely named temporary view. The keywords become CTEs scoped to
    this query, so they cannot collide with the session's own views or with another thread's.
    """
    ctes = ", ".join(f"{quoted(name)} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return (
        spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **tables)
        if tables
        else spark.sql(query)
    )


def create_view(spark: SparkSession, qualified_name: str, query: str) -> None:
    """Create or replace a view. Its query is re-evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")


def create_external_table(df: DataFrame, qualified_name: str, location: str) -> None:
    """Save ``df`` as an external table. Raise before writing if the table exists or ``location`` is not empty."""
    spark = df.sparkSession
    folder = Folder(spark, location)
    if spark.catalog.tableExists(qualified_name):
        raise TableError(f"Table {qualified_name} already exists")
    if folder.names():
        raise TableError(f"Location {folder.uri} is not empty")
    df.write.saveAsTable(
        qualified_name, format="parquet", mode="errorifexists", path=folder.uri
    )
