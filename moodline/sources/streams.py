"""Streams of keyed binary records, backed by a directory of Parquet envelopes or a Kafka topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.times import as_utc, instant
from moodline.schemas import ENVELOPE_SCHEMA
from moodline.sources.files import FilePath

# Target input size per task in each micro-batch. For Kafka, it is converted to a record count.
TASK_BYTES = 32 * 2**20
_RECORD_BYTES = 128
_BATCH_LIMITS = {"maxbytespertrigger", "maxfilespertrigger", "maxoffsetspertrigger"}


@dataclass(frozen=True)
class Stream:
    """A stream's location: a directory, or a topic if `format` is "kafka".

    `options` are passed to Spark's reader and writer, for example `maxBytesPerTrigger` to process a large
    backlog in bounded batches, or `kafka.bootstrap.servers`.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def in_batches(self, limit_options: Mapping[str, str]) -> "Stream":
        """Return this stream with the limits from `batch_limit_options`, unless it already sets a batch limit."""
        if _BATCH_LIMITS & {option.lower() for option in self.options}:
            return self
        return replace(self, options={**self.options, **limit_options})


def batch_limit_options(
    spark: SparkSession, num_tasks: int | None = None, task_bytes: int = TASK_BYTES
) -> dict[str, str]:
    """Return reader options that size micro-batches for `num_tasks` tasks, or the default parallelism.

    A restart then reprocesses at most one bounded batch. Files are never split across batches.
    """
    batch_bytes = (num_tasks or spark.sparkContext.defaultParallelism) * task_bytes
    return {
        "maxBytesPerTrigger": str(batch_bytes),
        "maxOffsetsPerTrigger": str(max(1, batch_bytes // _RECORD_BYTES)),
    }


def read_stream_earliest(spark: SparkSession, source: Stream) -> DataFrame:
    """Stream envelopes from all shards, starting at the earliest retained record."""
    if source.is_kafka:
        return _read_kafka_stream(spark, source, startingOffsets="earliest")
    return read_file_stream(
        spark, source.location, ENVELOPE_SCHEMA, source.format, source.options
    )


def read_stream_latest(
    spark: SparkSession, source: Stream, since: datetime | str
) -> DataFrame:
    """Stream envelopes from all shards that arrive at or after `since`, which must not change across restarts."""
    if source.is_kafka:
        since_millis = str(int(as_utc(since).timestamp() * 1000))
        start = {
            "startingTimestamp": since_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        envelopes_df = _read_kafka_stream(spark, source, **start)
    else:
        envelopes_df = read_stream_earliest(spark, source)
    return envelopes_df.filter(F.col("arrival_ts") >= instant(since))


def read_retained(spark: SparkSession, source: Stream) -> DataFrame:
    """Read all currently retained envelopes as a batch DataFrame."""
    reader = spark.read.format(source.format).options(**source.options)
    if source.is_kafka:
        return from_kafka(reader.option("subscribe", source.location).load())
    return reader.schema(ENVELOPE_SCHEMA).load(source.location)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory or a single file as a streaming DataFrame."""
    if FilePath(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**(options or {}))
        .load(path)
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the envelope schema. Sequence numbers are only unique within a shard."""
    return kafka_df.select(
        F.col("offset").alias("sequence_number"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").alias("data"),
        F.col("timestamp").alias("arrival_ts"),
    )


def to_kafka(envelopes_df: DataFrame) -> DataFrame:
    """Map envelopes to the key and value columns expected by the Kafka sink."""
    return envelopes_df.select(
        F.col("partition_key").alias("key"), F.col("data").alias("value")
    )


def _read_kafka_stream(spark: SparkSession, source: Stream, **start: str) -> DataFrame:
    options = {"subscribe": source.location, **start, **source.options}
    return from_kafka(spark.readStream.format("kafka").options(**options).load())
