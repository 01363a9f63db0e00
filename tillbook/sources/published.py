"""Versioned folders with atomic commits.

Spark writes each load or export to a new subfolder. A small versioned manifest in `_published` then lists
the subfolders that make up the content, and readers use the latest manifest. As a result, failed writes are
never visible, a job can read the table it is overwriting, and published files are never moved or deleted.
Each folder supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillbook import files

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer publishes a version during this write."""


@dataclass
class StagedWrite:
    """An uncommitted write to a subfolder. Set `record` to its manifest to mark it for publishing."""

    name: str
    uri: str
    previous: dict[str, Any] | None
    record: dict[str, Any] | None = None


class PublishedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.uri = files.qualify_path(spark, path)

    def _record_uri(self, version: int) -> str:
        return f"{self.uri}/_published/{version:08d}.json"

    @property
    def version(self) -> int:
        """The latest published version, or 0 if nothing has been published."""
        manifest_names = files.list_folder(f"{self.uri}/_published")
        return max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def record(self) -> dict[str, Any] | None:
        """Return the latest manifest, or None if nothing has been published."""
        version = self.version
        return (
            json.loads(files.read_bytes(self._record_uri(version))) if version else None
        )

    @contextmanager
    def draft(self) -> Iterator[StagedWrite]:
        """Stage a write in a new subfolder and publish it on exit. Discard it on failure or if `record` is unset."""
        version = self.version + 1
        folder = files.ManagedFolder(self.uri, f"{version:08d}")
        staged_write = StagedWrite(folder.name, folder.uri, self.record())
        try:
            yield staged_write
            if self.version >= version:
                raise ConcurrentWriteError(f"{self.uri} changed during the write")
        except Exception:
            folder.discard()
            raise
        if staged_write.record is None:
            folder.discard()
        else:
            files.write_bytes(
                self._record_uri(version), json.dumps(staged_write.record).encode()
            )


class Export(PublishedFolder):
    """A folder of report files in which each export replaces the previous one."""

    @property
    def folder(self) -> str | None:
        """The URI of the current export's folder, or None if nothing has been published."""
        manifest = self.record()
        return manifest and f"{self.uri}/{manifest['folder']}"

    def _keep(self, staged_write: StagedWrite, row_count: int, **metadata: Any) -> int:
        """Mark a staged write for publishing if it is non-empty, and return the row count."""
        if row_count:
            staged_write.record = {
                "folder": staged_write.name,
                "rows": row_count,
                **metadata,
            }
            log.info("%d rows exported to %s", row_count, staged_write.uri)
        return row_count
