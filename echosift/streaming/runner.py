"""Base classes for streaming jobs. Each job stores its checkpoint and result table in one output directory."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from echosift.session import default_settings, get_local_mode_settings
from echosift.sources.keyed_table import KeyedTable

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Writes a stream to a result table. A new job on the same output directory resumes from the checkpoint."""

    def __init__(self, stream: DataFrame, output: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output = output
        self.table_path = f"{output}/table"
        self.name = f"{type(self).__name__}-{uuid.uuid4().hex}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, e.g. ``"5 seconds"``. If unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(
            self.spark, STATE_STORE_SETTINGS | get_local_mode_settings(self.spark)
        ):
            writer = self._writer().queryName(self.name).trigger(**trigger)
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result table."""
        self.start().awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class AppendJob(StreamJob):
    """Appends the stream's rows to a Parquet table with exactly-once semantics."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(self.table_path)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self.table_path)


class BatchJob(StreamJob):
    """Passes each micro-batch of new or updated rows to `apply`. The last batch may be replayed after a restart."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the result table idempotently, skipping a ``batch_id`` that was already applied."""

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(
            self._read_and_apply
        )

    def _read_and_apply(self, batch: DataFrame, batch_id: int) -> None:
        # State is only committed once the batch is fully consumed, so read it even if it was already applied.
        batch.persist().count()
        try:
            self.apply(batch, batch_id)
        finally:
            batch.unpersist()


class UpsertJob(BatchJob):
    """Keeps a keyed table in sync with a streaming aggregate, upserting only the groups that each batch changes."""

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        key: Sequence[str],
        clustered_by: str | None = None,
    ):
        super().__init__(stream, output)
        self.table = KeyedTable(self.spark, self.table_path, key, clustered_by)

    def result(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.has_applied(batch_id):
            self.table.upsert(batch_id, self.changes(batch, batch_id))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch
