"""Helpers for starting checkpointed streaming queries, configuring their sinks and awaiting termination."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodline.plans.workspace import Journal, cached
from moodline.session import is_local, session_settings
from moodline.sources.catalog import data_folder, rejected_folder
from moodline.sources.files import SUCCESS_MARKER_OPTIONS, SINK_LOG, FilePath
from moodline.sources.streams import Stream, to_kafka
from moodline.sources.tables import repartition_by_date

Sink = Callable[[DataStreamWriter], DataStreamWriter]
BatchWriter = Callable[[DataFrame, int], None]

# Marks a plain table that a streaming query appends to.
_STREAMED = "_streamed"
_POLL_SECONDS = 1
_CORES_PER_STATE_PARTITION = 64
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def checkpoint_folder(job_folder: str, query_name: str = "") -> str:
    """Return the checkpoint location of a query under `job_folder`."""
    return f"{job_folder}/checkpoint/{query_name}".rstrip("/")


def start_checkpointed_query(
    stream_df: DataFrame, sink: Sink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query whose offsets, watermark and window state are restored from `checkpoint`."""
    spark = stream_df.sparkSession
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        sink(stream_df.writeStream)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the overrides are only needed inside this block.
    with session_settings(spark, _query_settings(spark, checkpoint)):
        return writer.start()


def append_files(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows exactly once using the file sink. Spark readers only see files from committed batches."""
    _require_own_checkpoint(stream_df.sparkSession, path, checkpoint)

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format(file_format).option("path", path).partitionBy(*partition_by)
        )

    return start_checkpointed_query(stream_df, configure_sink, checkpoint, interval)


def append_to_table(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    file_format: str = "json",
    partition_by: Sequence[str] = (),
    on_new_partition: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append rows exactly once to a plain folder that any engine can read and batch jobs can modify.

    Each batch is fully staged in the checkpoint folder, then moved into the table file by file. A replay
    reuses the staged output and moves only the remaining files. Unlike `append_files`, this requires atomic renames.
    """
    spark = stream_df.sparkSession
    _require_own_checkpoint(spark, path, checkpoint)
    table_dir = FilePath(spark, path)
    staging = Journal(spark, f"{checkpoint}/staged")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in (staged_batches := staging.finished()):
            # A stateful query must evaluate every partition of a batch to commit its state.
            batch_df.write.save(format="noop", mode="append")
        writer = (
            batch_df.write.format(file_format)
            .options(**SUCCESS_MARKER_OPTIONS)
            .partitionBy(*partition_by)
        )
        staged_dir = FilePath(spark, staging.write(batch_id, writer.save))
        has_new_partition = partition_by and not all(
            (table_dir / part.name).exists() for part in staged_dir.children()
        )
        (table_dir / _STREAMED).make_folder()
        staged_dir.move_files_into(table_dir)
        if has_new_partition and on_new_partition:
            on_new_partition()
        for stale_id in staged_batches.keys() - {batch_id}:
            staging.release(stale_id)

    table_dir.make_folder()
    return start_checkpointed_query(
        stream_df, lambda sink: sink.foreachBatch(commit_batch), checkpoint, interval
    )


def append_by_date(
    windows: DataFrame,
    folder: str,
    interval: str | None = None,
    file_format: str = "json",
    on_new_date: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append rows under `data/date=YYYY-MM-DD`, writing one file per date for each non-empty batch."""
    path = data_folder(folder)
    checkpoint = checkpoint_folder(folder)
    return append_to_table(
        repartition_by_date(windows),
        path,
        checkpoint,
        interval,
        file_format,
        ["date"],
        on_new_date,
    )


def quarantine(
    rejected_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append rejected records to `rejected/` so that they are not silently dropped."""
    return append_files(
        rejected_df,
        rejected_folder(folder),
        checkpoint_folder(folder, "rejected"),
        interval,
    )


def publish_stream(
    envelopes: DataFrame, sink: Stream, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish keyed records to a stream. A publish error fails the batch, which is retried on restart.

    Delivery is exactly-once for file sinks and at-least-once for Kafka topics.
    """
    if sink.is_kafka:
        return start_checkpointed_query(
            to_kafka(envelopes),
            lambda writer: writer.format("kafka").options(
                topic=sink.location, **sink.options
            ),
            checkpoint,
            interval,
        )
    timestamped_df = envelopes.withColumn("arrival_ts", F.current_timestamp())
    return append_files(
        timestamped_df, sink.location, checkpoint, interval, sink.format
    )


def write_nonempty_batches(
    stream_df: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `writer` for each non-empty micro-batch, with a batch id that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition, which a stateful query requires to commit its state.
        with cached(batch_df) as cached_df:
            if cached_df.count():
                writer(cached_df, batch_id)

    return start_checkpointed_query(
        stream_df,
        lambda sink: sink.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits shuffle partitions for queries with one state row per window.

    Every state partition writes files in every batch. These queries have few open windows and pre-aggregated
    input, so the session's shuffle partition count would produce thousands of empty files.
    """
    num_partitions = max(
        2, spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION
    )
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _query_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = {
        # Emit windows as soon as the watermark finalizes them, without waiting for more input.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        # Merge session windows before the shuffle, so a hot key sends few rows to the state store.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if is_local(spark):
        # Every state partition writes files in every batch, and extra partitions don't help in local mode.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        settings["spark.sql.shuffle.partitions"] = str(
            min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        )
    elif spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        # Use RocksDB because a backlog's state can exceed the heap. Checkpoint only each batch's changelog.
        settings[f"{_STATE_STORE}.providerClass"] = _ROCKSDB_PROVIDER
        settings[f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled"] = "true"
    if FilePath(spark, checkpoint).absolute().startswith("file:"):
        # Renames are already atomic on a mounted disk; the default manager forks processes for each one.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    return settings


def _require_own_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Reject a new checkpoint for existing streaming output, as it would skip batches or duplicate rows."""
    folder = FilePath(spark, path)
    has_batches = (folder / SINK_LOG).children() or (folder / _STREAMED).exists()
    if has_batches and not (FilePath(spark, checkpoint) / "offsets").exists():
        raise ValueError(
            f"{path} was written by a query with another checkpoint than {checkpoint}."
        )
