"""Base class for streaming jobs with idempotent writes and a checkpoint stored alongside their tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earmark.sources.folders import join_path

# Late data must never be dropped, so state is never evicted. RocksDB keeps it on disk instead of the heap, and
# changelog checkpointing uploads only the changes from each micro-batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains tables under ``root``.

    A job restarted on the same root resumes from its checkpoint. Spark replays any uncommitted micro-batch with the
    same rows and batch ID. Writes are versioned by that ID, which gives exactly-once results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to :meth:`store`."""
        return feed

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch. Versions start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if none is given."""
        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.root, "checkpoint"))
            .foreachBatch(lambda batch, batch_id: self.store(batch, batch_id + 1))
        )
        with _apply_state_defaults(self.spark):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data in ``feed`` and return the stored output."""
        query = self.start(feed)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    missing_settings = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
