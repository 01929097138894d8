"""Jobs that publish newly generated or archived posts to a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.models.interface import Model
from moodline.operators.inference import FALLBACK_TEXT, generate_text
from moodline.operators.records import encode_records, add_post_metadata
from moodline.schemas import RAW_SCHEMA
from moodline.sources.streams import Stream, read_file_stream
from moodline.streaming.runner import (
    append_files,
    await_all,
    checkpoint_folder,
    publish_stream,
    quarantine,
)


def start_generator(
    prompts_df: DataFrame,
    model: Model,
    sink: Stream,
    folder: str,
    fallback: str = FALLBACK_TEXT,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Generate one post per row of a prompt stream and publish the posts keyed by id.

    Posts are first committed to an outbox in `folder`. If publishing fails, a restart sends the same posts
    without calling the model again. Each envelope has its `prompt_id` as the sequence number and a
    `used_fallback` flag. Read `prompts_df` with `batch_limit_options` to limit repeated model calls on restart.
    """
    headers = ["sequence_number", "used_fallback"]
    posts_df = (
        add_post_metadata(
            generate_text(prompts_df, model, fallback=fallback), clock="written_at"
        )
        .withColumnRenamed("prompt_id", "sequence_number")
        .select(*headers, *RAW_SCHEMA.names)
    )
    outbox_dir = f"{folder}/outbox"
    outbox_query = append_files(
        posts_df, outbox_dir, checkpoint_folder(folder, "outbox"), interval
    )
    if interval is None:
        await_all(outbox_query)
    envelopes_df = encode_records(
        read_file_stream(prompts_df.sparkSession, outbox_dir, posts_df.schema),
        headers=headers,
    )
    return [
        outbox_query,
        publish_stream(
            envelopes_df, sink, checkpoint_folder(folder, "publish"), interval
        ),
    ]


def start_republisher(
    posts: DataFrame, sink: Stream, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Republish a stream of archived posts as keyed JSON records. Posts without an id are quarantined."""
    has_id = F.col("id").isNotNull()
    envelopes_df = encode_records(posts.filter(has_id))
    return [
        publish_stream(
            envelopes_df, sink, checkpoint_folder(folder, "publish"), interval
        ),
        quarantine(
            posts.filter(~has_id).withColumn("reject_reason", F.lit("missing_id")),
            folder,
            interval,
        ),
    ]
