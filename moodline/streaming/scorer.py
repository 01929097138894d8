"""Streaming job that scores posts from the raw stream and publishes them to the scored stream."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodline.functions import ColumnOrName
from moodline.functions.scores import FALLBACK_SCORE
from moodline.functions.times import as_utc
from moodline.models.interface import Model
from moodline.operators.inference import enrich_posts
from moodline.operators.records import (
    decode_records,
    encode_records,
    split_valid_records,
)
from moodline.schemas import RAW_SCHEMA, REJECTED_SCHEMA, SCORED_SCHEMA
from moodline.sources.files import FilePath
from moodline.sources.streams import (
    TASK_BYTES,
    Stream,
    batch_limit_options,
    read_stream_earliest,
    read_stream_latest,
)
from moodline.streaming.runner import checkpoint_folder, publish_stream, quarantine

_EARLIEST = "earliest"
_MARKER_FORMAT = "%Y%m%dT%H%M%S.%f"


def start_scorer(
    spark: SparkSession,
    model: Model,
    source: Stream,
    sink: Stream,
    folder: str,
    since: datetime | str | None = None,
    clock: ColumnOrName | None = None,
    fallback: float | None = FALLBACK_SCORE,
    schema: StructType = RAW_SCHEMA,
    interval: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> list[StreamingQuery]:
    """Score valid records from all shards and publish them keyed by id; quarantine invalid records.

    The first run reads from the earliest record, or from `since` (pass the current time to read only new
    records). Restarts ignore `since` and resume from the checkpoint, so no records are lost during downtime.
    A backlog is scored and committed in batches of `task_bytes` per task, so a restart rescores at most one batch.

    Published envelopes keep the shard and sequence number of their raw records. To pass additional post
    fields through, add them to `schema`.
    """
    since = first_start(spark, folder, since)
    source = source.in_batches(batch_limit_options(spark, model.tasks, task_bytes))
    envelopes = (
        read_stream_latest(spark, source, since)
        if since
        else read_stream_earliest(spark, source)
    )
    score_fn = partial(enrich_posts, model=model, clock=clock, fallback=fallback)
    return score_and_publish(envelopes, score_fn, sink, folder, schema, interval)


def score_and_publish(
    envelopes: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    sink: Stream,
    folder: str,
    schema: StructType = RAW_SCHEMA,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Score valid records and publish them to `sink`. `score_fn` must add `sentiment` and `processed_timestamp`."""
    valid_df, rejected_df = split_valid_records(decode_records(envelopes, schema))
    return [
        publish_scored(score_fn(valid_df), sink, folder, schema, interval),
        quarantine(rejected_df.select(*REJECTED_SCHEMA.names), folder, interval),
    ]


def publish_scored(
    scored_df: DataFrame,
    sink: Stream,
    folder: str,
    schema: StructType = RAW_SCHEMA,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish scored records keyed by id, with the shard and sequence number of their raw records."""
    header_cols = ["sequence_number", "shard_id"]
    payload_cols = dict.fromkeys([*schema.names, *SCORED_SCHEMA.names])
    envelopes = encode_records(
        scored_df.select(*header_cols, *payload_cols), headers=header_cols
    )
    return publish_stream(
        envelopes, sink, checkpoint_folder(folder, "publish"), interval
    )


def first_start(
    spark: SparkSession, folder: str, since: datetime | str | None
) -> datetime | None:
    """Return the first run's starting timestamp (None for earliest), persisted as a marker folder name."""
    markers = FilePath(spark, checkpoint_folder(folder, "first_start"))
    if not markers.children():
        (
            markers / (as_utc(since).strftime(_MARKER_FORMAT) if since else _EARLIEST)
        ).make_folder()
    marker_name = markers.children()[0].name
    return (
        None
        if marker_name == _EARLIEST
        else datetime.strptime(marker_name, _MARKER_FORMAT).replace(tzinfo=UTC)
    )
