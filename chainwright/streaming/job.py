"""Base class and shared configuration for streaming jobs.

The jobs use no watermarks, because a late-arriving backup is still required for a restore. Each
micro-batch updates the stored tables idempotently, so restarting from the checkpoint neither
loses nor double-counts data.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# State is unbounded without watermarks, so keep it on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them on start."""
    missing_keys = STATE_STORE_SETTINGS.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of ``prepare``'s output into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.folder}/checkpoints/{type(self).__name__}"
            )
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
