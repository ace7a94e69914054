"""Direct file I/O from tasks, on a mounted directory or any file system that Arrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """Return the local path for a Hadoop-style ``file:`` URI, or None for any other scheme."""
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else None
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    path = mounted_path(uri)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(quote(uri.replace("s3a:", "s3:", 1), ":/@"))
    )


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that readers never see a failed task's partial output."""
    filesystem, path = resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
