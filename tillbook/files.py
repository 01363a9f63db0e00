"""Single-file I/O on local disks, HDFS and object stores, for output that Spark's writers cannot produce."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from contextlib import suppress
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Client and root path of each remote file system, keyed by base URI.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Resolve a path as Spark would, returning a fully qualified URI that is unambiguous across nodes."""
    path = os.fspath(path).rstrip("/")
    default_fs = _default_file_system(spark)
    if uri_match := _URI_PATTERN.fullmatch(path):
        if uri_match["host"] or not default_fs.startswith(f"{uri_match['scheme']}:"):
            return path
        path = uri_match["path"]
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"a path on {default_fs} must be absolute: {path}")
    return default_fs.rstrip("/") + path


def get_uri_path(uri: str) -> str:
    """Return the path component of a URI, without the scheme and host."""
    return _URI_PATTERN.fullmatch(uri)["path"]


def literal(uri: str) -> str:
    """Escape glob characters so that Spark's readers treat the URI as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", uri)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{host or ''}"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + path


def info(uri: str) -> fs.FileInfo:
    """Return the file type, size and modification time of a path."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path)


def exists(uri: str) -> bool:
    return info(uri).type != fs.FileType.NotFound


def list_folder(uri: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a folder's entries keyed by relative path, excluding those that Spark treats as hidden."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    named_entries = ((entry.path[len(path) :].lstrip("/"), entry) for entry in entries)
    return {
        name: entry
        for name, entry in named_entries
        if not re.search(r"(^|/)[._]", name)
    }


def read_bytes(uri: str) -> bytes:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_bytes(uri: str, content: bytes) -> None:
    """Write a file atomically, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    try:
        filesystem.move(temp_path, path)
    except OSError:
        # HDFS rename does not overwrite. Accept a file of the same size written by an earlier attempt.
        filesystem.delete_file(temp_path)
        if info(uri).size != len(content):
            raise


class ManagedFolder:
    """A randomly named folder created on construction. These are the only folders this package deletes."""

    def __init__(self, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        self.uri = f"{parent}/{self.name}"
        filesystem, path = _resolve_filesystem(self.uri)
        filesystem.create_dir(path)

    def discard(self) -> None:
        """Delete the folder on a best-effort basis, since tasks of a failed job may still be writing to it."""
        filesystem, path = _resolve_filesystem(self.uri)
        with suppress(OSError):
            filesystem.delete_dir(path)
