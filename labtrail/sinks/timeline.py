"""The full log sorted by time, stored as a plain Parquet directory for replay and non-Spark readers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.operators import copies
from labtrail.outputs import write_parquet
from labtrail.schemas import EVENT_LOG
from labtrail.session import changed_settings, get_shuffle_partitions
from labtrail.sinks.log import TIME_ORDER
from labtrail.sources.tables import read_validated

# Spark pads part file numbers to five digits. Beyond that, file name order no longer matches task order.
MAX_FILES = 100_000


def write_timeline(log: DataFrame, path: str) -> str:
    """Write the log, overwriting existing output. Reading the files in name order yields rows in `TIME_ORDER`."""
    settings = {
        "spark.sql.shuffle.partitions": min(
            get_shuffle_partitions(log.sparkSession), MAX_FILES
        ),
        "spark.sql.files.maxRecordsPerFile": 0,
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    with changed_settings(log.sparkSession, settings):
        return write_parquet(copies.sort(log, *TIME_ORDER), path)


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_timeline`, adding a 1-based global row number as ``row_no``.

    Row numbers are derived from the file name and row index, so the log is neither sorted nor
    shuffled. Only the row counts of at most `MAX_FILES` files are summed and broadcast.
    """
    df = read_validated(spark, path, EVENT_LOG).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    file_offsets = (
        df.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("rows_before"))
    )
    return df.join(F.broadcast(file_offsets), "file_name").selectExpr(
        "rows_before + row_index + 1 AS row_no", *EVENT_LOG
    )
