"""Write tables of IDs, codes and timestamps with low disk usage and low memory usage per task."""

from pyspark.sql import DataFrame

from labtrail.session import changed_settings

# These rows are about 15x larger in memory than in Parquet. With Spark's default 128 MB input splits,
# a task could not sort or aggregate them without spilling.
TASK_BYTES = 16 << 20


def write_compacted(df: DataFrame, path: str) -> None:
    """Compute ``df`` using small input splits and write it to a new Parquet directory.

    Uses Zstandard compression and INT64 timestamps, which all common tools can read. Unlike Spark's
    legacy INT96 format, INT64 timestamps have column statistics. Row groups are kept small so that
    downstream jobs can use equally small splits.
    """
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    settings = {
        "spark.sql.files.maxPartitionBytes": min(split_bytes, TASK_BYTES),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    with changed_settings(spark, settings):
        df.write.option("parquet.block.size", TASK_BYTES).parquet(
            path, compression="zstd"
        )
