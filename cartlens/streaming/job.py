"""Base class for streaming jobs with checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``root`` directory.

    On restart, Spark replays the uncommitted batch with the same batch ID. Table versions are
    derived from that ID, so writes are idempotent: a replay skips any it already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which also determine the source columns read."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of prepared rows to the job's tables as ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, running until caught up."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
