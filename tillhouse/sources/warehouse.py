"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark cannot overwrite a Parquet table while reading it, and a failed overwrite loses the existing
rows. Every write therefore goes to a new folder, and a small manifest then lists the folders that
make up the table::

    <root>/<layer>/<table>/_write=<id>/[<partition column>=<value>/]*.parquet
    <root>/<layer>/<table>/_versions/0000000001.json

The manifest also stores job metadata, such as the last batch applied, so data and metadata are
committed atomically. A table has one writer at a time, and writes never delete files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif
from pyspark.sql.types import StructType

from tillhouse.errors import TableError
from tillhouse.sources.catalog import create_view, quoted, sql_string_literal
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.storage import Folder, Journal, OwnedFolders

# For shuffle-free writes where each task sees only a few partitions: one open file per partition avoids a sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_HIDDEN_PARTITION = "_part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED_LABEL = ""
_VERSIONS_DIR = "_versions"
# Spark treats the write folder as an extra partition level. The "w" stops it from inferring the id as a number.
_WRITE_PREFIX = "_write=w"


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. Version 0 represents a table that does not exist yet.

    ``folders`` maps each data folder to its partition value. ``replaced_in`` is the version of the last full overwrite.
    """

    number: int = 0
    replaced_in: int = 0
    schema: dict[str, Any] | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def partition_column(self) -> str:
        """The physical partition column: a date or int table column, which Spark can prune on, or a hidden one."""
        types = {column["name"]: column["type"] for column in self.schema["fields"]}
        return (
            self.partition_by
            if types.get(self.partition_by) in ("date", "integer")
            else _HIDDEN_PARTITION
        )

    def label(self) -> Column:
        """Return an expression for each row's partition value as a string."""
        if self.partition_by is None:
            return lit(_UNPARTITIONED_LABEL)
        return coalesce(
            nullif(F.expr(self.partition_by).cast("string"), lit("")),
            lit(_NULL_PARTITION),
        )


def _partition_folders(write_dir: str, entries: Collection[str]) -> dict[str, str]:
    return {
        f"{write_dir}/{name}": unquote(name.partition("=")[2])
        for name in entries
        if "=" in name
    }


def align_to_stored_schema(rows: DataFrame, stored_schema: StructType) -> DataFrame:
    """Reorder columns to match the stored schema, filling missing ones with nulls and placing new ones last."""
    incoming_types = dict(rows.dtypes)
    columns = []
    for column in stored_schema:
        stored_type = column.dataType.simpleString()
        if column.name not in incoming_types:
            columns.append(lit(None).cast(column.dataType).alias(column.name))
        elif incoming_types.pop(column.name) == stored_type:
            columns.append(quoted(column.name))
        else:
            raise TableError(
                f"Column {column.name} is stored as {stored_type} and cannot change its type"
            )
    return rows.select(*columns, *map(quoted, incoming_types))


class Warehouse:
    """Tables under one root folder, queryable in SQL as ``<namespace>_<layer>.<table>`` once registered."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "shop"):
        if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
            raise ValueError(f"Namespace {namespace!r} must be a plain SQL name")
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.namespace = namespace
        self.own_folders = OwnedFolders(spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder for the lifetime of the Spark application."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"shop_{uuid.uuid4().hex[:12]}"
        )

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self, layer, name)

    def database(self, layer: str) -> str:
        """Create the layer's database if it does not exist, and return its name."""
        name = f"{self.namespace}_{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(f'{self.root}/{layer}')}"
        )
        return name

    def tables(self) -> list[Table]:
        """List all published tables."""
        layers = [
            name
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
        ]
        candidates = [
            self.table(layer, name)
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return [table for table in candidates if table.exists()]


class Table:
    """A warehouse table with snapshot reads: a DataFrame stays pinned to the version it was read from."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.layer = layer
        self.name = name
        self.path = f"{warehouse.root}/{layer}/{name}"
        self.qualified_name = f"{warehouse.namespace}_{layer}.{name}"
        self._versions = Journal(self.spark, f"{self.path}/{_VERSIONS_DIR}")

    def exists(self) -> bool:
        """Return whether a version has been published. Files left by a failed write do not count."""
        return self._versions.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        number = self._versions.last_number() if number is None else number
        return Version(**self._versions.read(number)) if number else Version()

    @property
    def properties(self) -> dict[str, Any]:
        """The job metadata published with the current version."""
        return self.version().properties

    def read(
        self, partitions: Collection[str] | None = None, *, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or as of an earlier ``version``."""
        snapshot = self._published(version)
        folders = [
            folder
            for folder, value in snapshot.folders.items()
            if partitions is None or value in partitions
        ]
        return self._scan(snapshot, folders)

    def written_since(self, version: int) -> DataFrame:
        """Read the current rows from folders added since ``version``."""
        current = self._published()
        return self._scan(
            current, current.folders.keys() - self.version(version).folders.keys()
        )

    def kept_since(self, version: int, partitions: Collection[str]) -> DataFrame:
        """Read the current rows of ``partitions`` from folders that were already part of ``version``."""
        current = self._published()
        old_folders = self.version(version).folders
        return self._scan(
            current,
            [
                folder
                for folder in current.folders
                if old_folders.get(folder) in partitions
            ],
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            value
            for (value,) in rows.select(self._published().label()).distinct().collect()
        }

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Shuffle ``rows`` by partition value so they can be written together with already clustered rows."""
        with_partition_df = rows.withColumn(
            _HIDDEN_PARTITION, F.expr(self._published().partition_by)
        )
        return with_partition_df.hint("rebalance", _HIDDEN_PARTITION).drop(
            _HIDDEN_PARTITION
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        clustered: bool = False,
        merge_schema: bool = False,
        check: Callable[[DataFrame], None] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Create the table or overwrite all its rows and properties, and return the stored rows.

        ``partition_by`` is a low-cardinality column or SQL expression, such as a date. Rows are shuffled by it
        unless they are already ``clustered``. With ``merge_schema``, stored columns missing from ``rows`` are
        kept as nulls. ``check`` validates the written rows and can raise to prevent them from being published.
        """
        current = self.version()
        if merge_schema and current.schema:
            rows = align_to_stored_schema(rows, StructType.fromJson(current.schema))
        number = current.number + 1
        schema = rows.schema.toNullable().jsonValue()
        layout = Version(
            number, number, schema, partition_by, properties=dict(properties or {})
        )
        staged_version = replace(layout, folders=self._write(rows, layout, clustered))
        staged_df = self._scan(staged_version, staged_version.folders)
        if check:
            check(staged_df)
        self._publish(staged_version)
        return staged_df

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        *,
        clustered: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Other partitions and properties are unchanged."""
        current = self._published()
        new_folders = self._write(rows, current, clustered) if partitions else {}
        if unexpected := set(new_folders.values()) - set(partitions):
            raise TableError(
                f"Rows for {self.name} fall outside the replaced partitions: {sorted(unexpected)}"
            )
        retained_folders = {
            folder: value
            for folder, value in current.folders.items()
            if value not in partitions
        }
        self._advance(current, retained_folders | new_folders, properties)

    def append(
        self,
        rows: DataFrame,
        *,
        clustered: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``rows`` as new files. Existing files and other properties are unchanged."""
        current = self._published()
        self._advance(
            current, current.folders | self._write(rows, current, clustered), properties
        )

    def set_properties(self, properties: Mapping[str, Any]) -> None:
        """Publish a metadata-only version that merges ``properties`` into the current ones."""
        current = self._published()
        updated = replace(
            current,
            number=current.number + 1,
            properties=current.properties | dict(properties),
        )
        self._versions.write(updated.number, asdict(updated))

    def register(self) -> str:
        """Register the table as a catalog view and return its qualified name. Later writes refresh the view.

        The view excludes the job-internal columns listed in the ``hidden`` property.
        """
        current = self._published()
        hidden_columns = current.properties.get("hidden", [])
        schema = [
            column
            for column in StructType.fromJson(current.schema)
            if column.name not in hidden_columns
        ]
        if current.folders:
            exprs = {column.name: quoted(column.name) for column in schema}
            for column in (
                column for column in schema if column.name == current.partition_column
            ):
                exprs[column.name] = (
                    f"CAST({exprs[column.name]} AS {column.dataType.simpleString()})"
                )
            select_list = ", ".join(
                f"{expr} AS {quoted(name)}" for name, expr in exprs.items()
            )
            query = f"SELECT {select_list} FROM {self._files_in_sql(current)}"
        else:
            nulls = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
                for column in schema
            ]
            query = f"SELECT {', '.join(nulls)} WHERE false"
        create_view(
            self.spark, f"{self.warehouse.database(self.layer)}.{self.name}", query
        )
        return self.qualified_name

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders of failed or superseded writes that the last ``keep_versions`` versions do not reference.

        A retention job can delete them, but only while no write is running.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        latest = self._published().number
        retained_versions = [
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced = {
            folder for version in retained_versions for folder in version.folders
        }
        referenced_write_dirs = {folder.partition("/")[0] for folder in referenced}
        unused = []
        for write_dir in (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(_WRITE_PREFIX)
        ):
            if write_dir not in referenced_write_dirs:
                unused.append(write_dir)
            elif write_dir not in referenced:
                entries = Folder(self.spark, f"{self.path}/{write_dir}").names()
                unused += [
                    folder
                    for folder in _partition_folders(write_dir, entries)
                    if folder not in referenced
                ]
        return [f"{self.path}/{folder}" for folder in unused]

    def _published(self, number: int | None = None) -> Version:
        version = self.version(number)
        if not version.number:
            raise TableError(f"There is no table at {self.path}")
        return version

    def _scan(self, version: Version, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return align_to_stored_schema(self.spark.range(0).drop("id"), schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def _write(
        self, rows: DataFrame, layout: Version, clustered: bool
    ) -> dict[str, str]:
        rows = rows.to(StructType.fromJson(layout.schema))
        partition_columns = [layout.partition_column] if layout.partition_by else []
        if partition_columns == [_HIDDEN_PARTITION]:
            rows = rows.withColumn(_HIDDEN_PARTITION, layout.label())
        if partition_columns and not clustered:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            rows = rows.hint("rebalance", *partition_columns)
        writer = rows.write.partitionBy(partition_columns).option("compression", "zstd")
        write_dir, entries = self.warehouse.own_folders.fill_new(
            self.path, _WRITE_PREFIX, writer.parquet
        )
        return (
            _partition_folders(write_dir, entries)
            if partition_columns
            else {write_dir: _UNPARTITIONED_LABEL}
        )

    def _files_in_sql(self, version: Version) -> str:
        escaped_folders = [
            re.sub("[,}]", r"\\\g<0>", folder) for folder in sorted(version.folders)
        ]
        glob_pattern = f"{self.path}/{{{','.join(escaped_folders)}}}"
        return f"parquet.{quoted(glob_pattern)} WITH ('basePath' = {sql_string_literal(self.path)})"

    def _advance(
        self,
        current: Version,
        folders: dict[str, str],
        properties: Mapping[str, Any] | None,
    ) -> None:
        updated = replace(
            current,
            folders=folders,
            properties=current.properties | dict(properties or {}),
        )
        if updated != current:
            self._publish(replace(updated, number=current.number + 1))

    def _publish(self, version: Version) -> None:
        self._versions.write(version.number, asdict(version))
        if self.spark.catalog.tableExists(self.qualified_name):
            self.register()
