"""Streaming readers for the source tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from labtrail import schemas
from labtrail.codes import LAB_TIMEZONE
from labtrail.files import StoragePath
from labtrail.session import get_shuffle_partitions
from labtrail.sources.convert import list_files
from labtrail.sources.tables import LabData, with_happened_at
from labtrail.workspace import allocate_scratch_path

SOURCE_BYTES_PER_STATE_STORE = 64 * 2**20


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: schemas.Layout,
    files_per_batch: int,
    zone: str = LAB_TIMEZONE,
) -> DataFrame:
    """Stream the Parquet extracts that arrive in ``input_dir`` and add ``happened_at``."""
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return with_happened_at(reader.parquet(str(input_dir)), zone)


def replay_as_stream(data: LabData, table_name: str, batches: int = 3) -> DataFrame:
    """Replay a stored source table in roughly ``batches`` micro-batches, to run a job on historical data.

    A table with enough files is streamed in place. Otherwise, it is first copied into smaller files.
    """
    df = data.table(table_name)
    input_dir = data.path(table_name)
    num_files = list_files(data.spark, input_dir).count()
    if num_files < batches:
        input_dir = allocate_scratch_path(data.spark, "extracts")
        rows_per_file = math.ceil(
            df.count() / (batches * data.spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(input_dir)
        num_files = list_files(data.spark, input_dir).count()
    return read_stream(
        data.spark,
        input_dir,
        dict(df.dtypes),
        math.ceil(num_files / batches),
        data.zone,
    )


def estimate_state_partitions(data: LabData, *table_names: str) -> int:
    """Estimate the state partition count for `replay_as_stream` from the table sizes and the number of cores.

    Each state store adds a fixed cost per batch, and Spark does not coalesce small streaming partitions.
    """
    total_bytes = sum(
        StoragePath(data.spark, data.path(name)).size() for name in table_names
    )
    target_partitions = max(
        data.spark.sparkContext.defaultParallelism,
        total_bytes // SOURCE_BYTES_PER_STATE_STORE,
    )
    return min(target_partitions, get_shuffle_partitions(data.spark))
