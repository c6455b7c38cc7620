"""Convert the source system's Parquet exports into datasets that any Spark job can read.

The exports store times of day in nanoseconds, which Spark's schema inference does not support.
Spark can read them as plain integers given an explicit schema, so this module inspects only one
file's footer and loads all rows through Spark's native parallel Parquet reader.
"""

import logging
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labtrail.files import StoragePath
from labtrail.outputs import check_apart, write_parquet
from labtrail.schemas import ID_COLUMNS

logger = logging.getLogger(__name__)

NANOS_PER_UNIT = {"ms": 1_000_000, "us": 1_000, "ns": 1}

# Spark has no unsigned integers and reads each as the next wider type.
SIGNED_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
}

# Rules filter audit rows by action and station; access rows are only queried by case.
CLUSTERING_KEYS = (("eventid", "eventcategory"), ("requisitionid",))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, converting each time-of-day column to a decimal string of nanoseconds."""
    source_schema = _read_footer_schema(spark, path)
    read_schema = pa.schema(
        [(field.name, _to_spark_compatible_type(field.type)) for field in source_schema]
    )
    df = spark.read.schema(
        from_arrow_schema(read_schema, prefer_timestamp_ntz=True)
    ).parquet(str(path))
    return df.withColumns(
        {
            field.name: (
                F.col(f"`{field.name}`").cast("bigint")
                * NANOS_PER_UNIT[field.type.unit]
            ).cast("string")
            for field in source_schema
            if pa.types.is_time(field.type)
        }
    )


def has_unsigned_ids(spark: SparkSession, path: str) -> bool:
    """Return whether all ID columns in an export are unsigned 64-bit integers."""
    return all(
        field.type == pa.uint64()
        for field in _read_footer_schema(spark, path)
        if field.name in ID_COLUMNS
    )


def cluster_rows(df: DataFrame) -> DataFrame:
    """Cluster by ``eventid`` if the column exists, otherwise by ``requisitionid``.

    The audit trail is skewed: one action code accounts for half of its rows. A rebalance lets
    Spark split an oversized partition across as many files as needed.
    """
    for columns in CLUSTERING_KEYS:
        if columns[0] in df.columns:
            sort_cols = [name for name in columns if name in df.columns]
            return df.hint("rebalance", columns[0]).sortWithinPartitions(*sort_cols)
    return df


def convert_file(
    spark: SparkSession, source: str, target: str, metadata: dict | None = None
) -> str:
    """Convert one export, overwriting existing output at ``target``, and return that path."""
    check_apart(spark, target, [source])
    output_dir = write_parquet(
        cluster_rows(read_export(spark, source)), target, metadata
    )
    logger.info("converted %s to %s", source, output_dir)
    return output_dir


def convert_files(
    spark: SparkSession, path_pairs: Iterable[tuple[str, str]]
) -> list[str]:
    """Convert the export for each (source, target) pair in ``path_pairs``."""
    path_pairs = list(path_pairs)
    if len({str(target).rstrip("/") for _, target in path_pairs}) < len(path_pairs):
        raise ValueError("each source needs a target of its own")
    for _, target in path_pairs:
        check_apart(spark, target, [source for source, _ in path_pairs])
    return [convert_file(spark, source, target) for source, target in path_pairs]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files under a path with their ``path``, ``length`` and ``modificationTime``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files.select("path", "length", "modificationTime")


def _read_footer_schema(spark: SparkSession, path: str) -> pa.Schema:
    first_file = list_files(spark, path).first()
    if first_file is None:
        raise FileNotFoundError(f"{path} holds no Parquet file")
    # A Parquet file ends with the footer, a 4-byte footer length and a 4-byte magic number.
    file = StoragePath(spark, first_file.path)
    footer = file.tail(int.from_bytes(file.tail(8)[:4], "little") + 8)
    return pq.read_schema(pa.BufferReader(footer))


def _to_spark_compatible_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_time(arrow_type):
        return pa.int64() if pa.types.is_time64(arrow_type) else pa.int32()
    return SIGNED_TYPES.get(arrow_type, arrow_type)
