"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.schemas import Schema
from riskloom.sources.merge import DeduplicatedTable
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.table import ParquetTable


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under one folder.

    On restart, Spark replays any uncommitted micro-batch. ``store`` must therefore be idempotent,
    including when it is retried after a partial failure.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch to the job's output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as ``"1 minute"``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_no)

    def _daily_table(
        self, name: str, schema: Schema, key_columns: Sequence[str]
    ) -> DeduplicatedTable:
        path = f"{self.folder}/{name}"
        return DeduplicatedTable(
            self.spark,
            path,
            {**schema, "sent_on": "date"},
            ["sent_on"],
            key=key_columns,
        ).create()

    def _table(self, name: str, schema: Schema, **partition_types: str) -> ParquetTable:
        path = f"{self.folder}/{name}"
        return ParquetTable(
            self.spark, path, {**schema, **partition_types}, list(partition_types)
        ).create()
