"""Base class for streaming jobs, each with a directory for its tables and checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.session import session_settings
from eventlake.sources.files import partition_discovery_settings
from eventlake.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted on the same directory."""

    # Required source columns. No other columns are read.
    columns: ClassVar[list[str]]
    # Spark SQL settings that override the session's for this job's streaming query.
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``source`` without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its output table."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger ``interval`` such as ``"5 minutes"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.folder}/_progress/{type(self).__name__}"
        writer = self.writer(source.select(*self.columns))
        with session_settings(self.spark, self.settings):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def drain(self, source: DataFrame) -> None:
        """Process all available input, then stop."""
        with partition_discovery_settings(self.spark, self.folder):
            self.start(source).awaitTermination()


def foreach_batch_writer(
    source: DataFrame, process: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process`` on each micro-batch, then cleans up scratch data."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process(batch, batch_id)

    return source.writeStream.foreachBatch(process_batch)
