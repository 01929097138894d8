"""Log the progress of each micro-batch and warn when the watermark drops late records."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)

_FINAL_EVENTS_TIMEOUT_SECONDS = 10


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log batch progress for the queries that start and terminate within this context."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, so exiting immediately would lose the logs for the final batches.
        listener.wait_for_all_to_end(_FINAL_EVENTS_TIMEOUT_SECONDS)
        spark.streams.removeListener(listener)


class ProgressLogger(StreamingQueryListener):
    """A listener that logs streaming query events, labeling each query's progress with its sink."""

    def __init__(self) -> None:
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def wait_for_all_to_end(self, timeout_seconds: float) -> None:
        with self._changed:
            self._changed.wait_for(lambda: not self._running, timeout_seconds)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("Query %s started.", event.id)
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"{progress.sink.description} batch {progress.batchId}"
        log.info(
            "%s: %d records in %d ms, %d rows of state, watermark %s.",
            batch_label,
            progress.numInputRows,
            progress.batchDuration,
            sum(state.numRowsTotal for state in progress.stateOperators),
            progress.eventTime.get("watermark"),
        )
        # Spark counts dropped rows after pre-aggregating by window, so this is a lower bound on late records.
        if num_dropped := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.warning(
                "%s: at least %d records came too late for their window.",
                batch_label,
                num_dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("Query %s %s.", event.id, "failed" if event.exception else "ended")
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()
