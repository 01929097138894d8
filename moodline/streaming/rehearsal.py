"""Recovery testing utilities: replay a retained stream in batches and inject writer failures."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from moodline.sources.files import FilePath
from moodline.sources.streams import Stream
from moodline.streaming.runner import BatchWriter


def replay_in_batches(
    envelopes: DataFrame, batch_number: Column, folder: str
) -> Iterator[Stream]:
    """Add envelopes to a stream in `batch_number` order, yielding the same stream after each batch.

    Run a job to completion after each yield to simulate a stop and restart. The envelopes are written
    once, and each batch is delivered by a single rename. Empty input yields an empty stream once.
    """
    spark = envelopes.sparkSession
    pending_dir = FilePath(spark, f"{folder}/pending")
    arrived_dir = FilePath(spark, f"{folder}/arrived")
    envelopes.withColumn("delivery", batch_number.cast("long")).write.partitionBy(
        "delivery"
    ).parquet(str(pending_dir))
    arrived_dir.make_folder()
    stream = Stream(str(arrived_dir), options={"recursiveFileLookup": "true"})
    batch_dirs = sorted(
        pending_dir.children(),
        key=lambda path: int(path.name.removeprefix("delivery=")),
    )
    if not batch_dirs:
        yield stream
    for batch_dir in batch_dirs:
        batch_dir.move_into(arrived_dir)
        yield stream


class FailOnceWriter:
    """A batch writer that raises once, after writing its first batch but before Spark commits it."""

    def __init__(self, writer: BatchWriter):
        self._writer = writer
        self.has_failed = False

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self._writer(batch_df, batch_id)
        if not self.has_failed:
            self.has_failed = True
            raise RuntimeError(f"Rehearsed failure after writing batch {batch_id}.")
