"""Helpers for running micro-batch queries with idempotent writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trunkline.deliveries import BatchIdentifier

BatchHandler = Callable[[DataFrame, BatchIdentifier], object]

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_INTERVAL_SECONDS = 1
_MAX_ATTEMPTS_ON_CONFLICT = 5


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``every_seconds``, the query processes all available input and then stops.
    """

    checkpoint: str
    every_seconds: float | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure a stream writer with this checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, schedule: Schedule
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ``BatchIdentifier``.

    Spark replays any batch that was not committed to the checkpoint. A replay has the same rows and
    ``BatchIdentifier``, which tables use to detect and skip it. This also makes it safe to retry the
    handler after a commit conflict with another job.
    """

    def process_with_retries(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        for attempts_left in reversed(range(_MAX_ATTEMPTS_ON_CONFLICT)):
            try:
                handler(batch_df, BatchIdentifier(query_id, batch_number))
                return
            except FileExistsError:
                if not attempts_left:
                    raise

    return schedule.apply(stream.writeStream.foreachBatch(process_with_retries)).start()


def process_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all input available at the time of the call."""
    # The first call can return early because of a source poll that started before the input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
