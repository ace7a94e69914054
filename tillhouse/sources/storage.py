"""Directory listings and small JSON metadata files on any Hadoop-compatible file system.

This is the only module that uses the Hadoop FileSystem API. It never reads or writes table rows.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.errors import TableError

_RECORD_NAME = "{:010d}.json"


class Folder:
    """A folder identified by a path or URI. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder has an entry with the given name."""
        return self._files.exists(self._path_class(self._path, name))

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def sizes_of(self, names: Collection[str]) -> dict[str, int]:
        """Return the size in bytes of each named file in the folder."""
        statuses = {
            status.getPath().getName(): status
            for status in self._files.listStatus(self._path)
        }
        return {
            name: status.getLen() for name, status in statuses.items() if name in names
        }

    def parquet_rows(self, name: str) -> int:
        """Return the row count from a Parquet file's footer."""
        reader_class = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(
            self._spark._jsc.hadoopConfiguration(), self._path_class(self._path, name)
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file. Raise ``TableError`` if it already exists."""
        temp_path = self._path_class(self._path, f".{uuid.uuid4().hex}.draft")
        target_path = self._path_class(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise TableError(f"{self.uri}/{name} was written by another job")

    def new_session_folder(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        subfolder = Folder(self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder._path)
        self._files.deleteOnExit(subfolder._path)
        return subfolder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        subfolder = self.new_session_folder(prefix)
        try:
            yield subfolder
        finally:
            self._files.delete(subfolder._path, True)
            self._files.cancelDeleteOnExit(subfolder._path)


class OwnedFolders:
    """Tracks the uniquely named folders that this run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def fill_new(
        self, parent: str, prefix: str, write_fn: Callable[[str], None]
    ) -> tuple[str, list[str]]:
        """Call ``write_fn`` to create a subfolder of ``parent``, and return its name and entry names."""
        name = f"{prefix}{uuid.uuid4().hex}"
        write_fn(f"{parent}/{name}")
        entries = Folder(self._spark, f"{parent}/{name}").names()
        self._made.update(
            [f"{parent}/{name}", *(f"{parent}/{name}/{entry}" for entry in entries)]
        )
        return name, entries

    def discard(self, unused_uris: Collection[str]) -> list[str]:
        """Delete the folders in ``unused_uris`` that this run created, and return the remaining URIs."""
        for uri in self._made.intersection(unused_uris):
            folder = Folder(self._spark, uri)
            folder._files.delete(folder._path, True)
        return [uri for uri in unused_uris if uri not in self._made]


class Journal:
    """An append-only log of immutable JSON records, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest record number, or 0. Binary search avoids listing the many records a stream writes."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._has(number),
        )

    def read(self, number: int) -> dict[str, Any]:
        """Read the record with the given number."""
        return self._folder.read_json(_RECORD_NAME.format(number))

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Append a record. Fails if the number already exists, which indicates a concurrent writer."""
        self._folder.create_json(_RECORD_NAME.format(number), record)

    def _has(self, number: int) -> bool:
        return self._folder.has(_RECORD_NAME.format(number))
