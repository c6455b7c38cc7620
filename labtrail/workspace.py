"""Materialized intermediate tables that survive executor loss.

They are written under the shared directory configured in ``spark.checkpoint.dir``.
This module deletes only the directories that it allocated in the current process.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from labtrail.files import StoragePath
from labtrail.packing import write_compacted
from labtrail.session import changed_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a table is written. By default, they stay on disk until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_allocated_paths: set[str] = set()


def allocate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory and register it for cleanup."""
    path = f"{_get_scratch_root(spark)}/labtrail-{purpose}-{uuid.uuid4().hex}"
    _allocated_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory allocated by `allocate_scratch_path`."""
    if path not in _allocated_paths:
        raise ValueError(f"{path} is not a working folder of this run")
    StoragePath(spark, path).remove()
    _allocated_paths.remove(path)


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories allocated in the block. DataFrames that read them become invalid."""
    existing_paths = set(_allocated_paths)
    try:
        yield
    finally:
        for path in _allocated_paths - existing_paths:
            discard(spark, path)


class MaterializedStage:
    """A DataFrame materialized as a table, so that later steps can reuse it and lineage is truncated.

    ``rows`` reads the table. ``measures`` holds the values of the aliased aggregates that were
    passed in; they are observed during the write and need no extra pass. A ``packed`` table is written
    by `write_compacted`, which suits small rows.
    """

    def __init__(
        self, rows: DataFrame, purpose: str, *measures: Column, packed: bool = False
    ):
        self._spark = rows.sparkSession
        self._folder = allocate_scratch_path(self._spark, purpose)
        observation = Observation()
        observed = rows.observe(observation, *measures) if measures else rows
        with changed_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            if packed:
                write_compacted(observed, self._folder)
            else:
                observed.write.parquet(self._folder)
        self.measures = observation.get if measures else {}
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        discard(self._spark, self._folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it."""
    return MaterializedStage(rows, purpose, packed=True).rows


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_dir().name


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local sessions with no checkpoint directory. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="labtrail-", ignore_cleanup_errors=True)
