"""Base class and shared configuration for streaming queries."""

import threading
from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Duplicates can arrive arbitrarily late, so state is unbounded and must be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


class StreamingJob(ABC):
    """A streaming query that stores its output and checkpoint under one directory.

    Restarting with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._output = f"{folder}/table"

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output of all committed batches."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option("checkpointLocation", self._checkpoint)
        conf = self._spark.conf
        # A query copies the session config on start. The caller's settings take precedence.
        with _start_lock, ExitStack() as cleanup:
            for name, value in _ROCKSDB_STATE_SETTINGS.items():
                if conf.get(name, None) is None:
                    conf.set(name, value)
                    cleanup.callback(conf.unset, name)
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input and block until the query terminates."""
        self.start(stream).awaitTermination()
