"""Base classes for streaming jobs: directory layout, checkpoint recovery and state store configuration."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from labtrail.session import changed_settings
from labtrail.sinks.tables import KeyedTable
from labtrail.workspace import discard, allocate_scratch_path

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result under ``path`` on shared storage.

    When restarted with the same path, it resumes from the checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if ``every`` is a trigger interval like "1 minute".

        The number of state ``partitions`` is fixed on the first run and defaults to the shuffle partition count.
        """
        settings = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(*streams)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
        )
        with changed_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(*streams, partitions=partitions).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter: ...


class UpsertJob(StreamJob):
    """A streaming job that upserts the new values of each batch's changed keys."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._result = KeyedTable(spark, f"{self.path}/result", self.keys)

    def read(self) -> DataFrame:
        return self._result.read()

    @abstractmethod
    def _updates(self, *streams: DataFrame) -> DataFrame: ...

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        writer = self._updates(*streams).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._receive(batch_df, f"batch-{batch_id}")
        )

    def _receive(self, batch_df: DataFrame, label: str) -> None:
        if self._result.has(label):
            # A replayed batch is already committed, but it must still run for Spark to update its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._result.upsert(batch_df, label)


class MergeJob(UpsertJob):
    """A streaming job that merges each batch with stored rows to determine what changed."""

    @abstractmethod
    def _merge(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the result table, committing it after all other tables."""

    def _reduced(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the data that `_merge` needs."""
        return batch_df

    def _receive(self, batch_df: DataFrame, label: str) -> None:
        # Materialize the batch to allow repeated reads and adaptive query execution, which streams lack.
        batch_df = self._reduced(batch_df)
        scratch_path = allocate_scratch_path(self.spark, "batch")
        batch_df.write.parquet(scratch_path)
        if not self._result.has(label):
            self._merge(
                self.spark.read.schema(batch_df.schema).parquet(scratch_path), label
            )
        discard(self.spark, scratch_path)
