"""Base class for streaming jobs: output directory, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trayledger.site import Site
from trayledger.storage.scratch import materialize, short_lived_tables


class StreamJob(ABC):
    """Maintains a result in a shared directory, and resumes if restarted on the same directory."""

    output_mode = "append"

    def __init__(self, site: Site, folder: str) -> None:
        self.site = site
        self.folder = folder

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce each micro-batch's rows."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Add columns that must be captured at read time, before the batch is materialized."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with a micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.select(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            self.apply(materialize(self.prepare(batch_df)), batch_id)
