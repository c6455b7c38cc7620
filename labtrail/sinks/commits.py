"""Commit log that tracks the active parts of a table updated by incremental loads or streams.

Each update writes its files to a new subdirectory, called a *part*, and then adds a small commit file::

    table/
        _commits/0000000002-monday.json    {"parts": ["data-9c1e..."], "notes": {}}
        data-4f07.../                      compacted into a later part; no longer visible to readers
        data-9c1e.../                      a regular directory of Parquet files

An interrupted run leaves the table unchanged. This module never deletes data:
`CommitLog.obsolete` lists what a retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import SparkSession

from labtrail.files import StoragePath


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Commit number 0 is the state before the first write."""

    number: int = 0
    parts: Sequence[str] = ()
    notes: Mapping[str, object] = field(default_factory=dict)


class CommitLog:
    """Reads and writes the commit files in a table's directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = StoragePath(spark, path)
        self._commits = self.location / "_commits"

    def latest(self) -> Commit:
        filename = self._commits.last_name("*.json") if self._commits.exists() else None
        if filename is None:
            return Commit()
        return Commit(
            int(filename.split("-")[0]),
            **json.loads((self._commits / filename).read_text()),
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return (
            self._commits.last_name(f"{'?' * 10}-{quote(label, safe='')}.json")
            is not None
        )

    def folder(self, part: str) -> str:
        return f"{self.location.path}/{part}"

    @staticmethod
    def new_part() -> str:
        """Generate a unique part name. The part is not visible to readers until it is committed."""
        return f"data-{uuid.uuid4().hex}"

    def commit(
        self,
        base_commit: Commit,
        parts: Sequence[str],
        label: str,
        metadata: Mapping[str, object],
    ) -> None:
        """Commit ``parts`` as the new snapshot, failing if ``base_commit`` is no longer the latest."""
        if self.latest().number != base_commit.number:
            raise RuntimeError(f"{self.location.path} was changed by another run")
        filename = f"{base_commit.number + 1:010d}-{quote(label, safe='')}.json"
        self._commits.create(
            filename, json.dumps({"parts": list(parts), "notes": dict(metadata)})
        )

    def obsolete(self) -> list[str]:
        """List superseded or uncommitted part directories. Call only while no writer is running."""
        active_parts = self.latest().parts
        return [
            self.folder(part)
            for part in self.location.names("data-*")
            if part not in active_parts
        ]
