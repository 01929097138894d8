"""Queries that run the streaming jobs over a dataset's retained streams and return their output tables.

Each call runs in a new directory under `spark.checkpoint.dir` and uses the stand-in models.
"""

from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from moodline.functions.times import HOUR, instant, period_number
from moodline.models.standin import StandInScorer, StandInWriter
from moodline.operators.records import decode_records, split_valid_records
from moodline.operators.windows import parse_windows
from moodline.plans.workspace import new_run_folder
from moodline.schemas import (
    ENVELOPE_SCHEMA,
    RAW_SCHEMA,
    REJECTED_SCHEMA,
    SCORED_SCHEMA,
    STORED_WINDOWS_SCHEMA,
    schema_of,
)
from moodline.sources.catalog import WINDOW_TABLE, Layout, data_folder, database_for
from moodline.sources.dataset import (
    read_table_stream,
    load_table,
    table_as_stream_source,
)
from moodline.sources.streams import Stream, batch_limit_options, read_retained
from moodline.sources.tables import (
    open_table,
    scan_raw_posts,
    scan_scored_posts,
    scan_stored_windows,
)
from moodline.streaming.aggregator import make_idempotent_writer, start_aggregator
from moodline.streaming.alerts import read_alerts, start_alerts
from moodline.streaming.archiver import archive_stream
from moodline.streaming.flow import start_sentiment_pipeline
from moodline.streaming.publishers import start_generator, start_republisher
from moodline.streaming.redrive import start_redrive
from moodline.streaming.rehearsal import FailOnceWriter, replay_in_batches
from moodline.streaming.runner import await_all
from moodline.streaming.scorer import start_scorer
from moodline.streaming.serving import (
    read_current_scores,
    read_live_windows,
    start_current_scores,
    start_live_windows,
)
from moodline.streaming.signals import SIGNALS
from moodline.streaming.watchdog import read_overdue_posts, start_watchdog

_STORED_WINDOW_COLUMNS = ["avg_sentiment", "date", "window_start", "window_end"]


def generate_and_publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and publish one post per prompt, and return the raw stream's records."""
    run_dir = new_run_folder(spark)
    sink = Stream(f"{run_dir}/raw_stream")
    prompts_df = read_table_stream(
        spark, data_dir, "post_prompts", **batch_limit_options(spark)
    )
    await_all(*start_generator(prompts_df, StandInWriter(), sink, run_dir))
    published_df = open_table(
        spark, sink.location, schema_of(*ENVELOPE_SCHEMA, used_fallback=BooleanType())
    )
    return decode_records(published_df, RAW_SCHEMA).select(
        F.col("sequence_number").alias("prompt_id"),
        "partition_key",
        *RAW_SCHEMA.names,
        "used_fallback",
    )


def republish_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scored archive to a new stream and return each payload with its decoded fields."""
    run_dir = new_run_folder(spark)
    sink = Stream(f"{run_dir}/scored_stream")
    await_all(
        *start_republisher(
            read_table_stream(spark, data_dir, "scored_posts"), sink, run_dir
        )
    )
    records_df = decode_records(read_retained(spark, sink), SCORED_SCHEMA)
    return records_df.select(
        "partition_key",
        F.col("data").cast("string").alias("payload"),
        *SCORED_SCHEMA.names,
    )


def score_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw stream from its earliest record and return the scored stream's records."""
    run_dir = new_run_folder(spark)
    sink = Stream(f"{run_dir}/scored_stream")
    await_all(
        *start_scorer(
            spark,
            StandInScorer(),
            table_as_stream_source(data_dir, "raw_stream"),
            sink,
            run_dir,
        )
    )
    return decode_records(read_retained(spark, sink), SCORED_SCHEMA).select(
        "partition_key", *SCORED_SCHEMA.names
    )


def score_stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    start_time: str = "2024-03-14 00:00:00",
    stop_time: str = "2024-03-14 01:00:00",
) -> DataFrame:
    """Start the scorer at the latest position, stop it, and restart it after the remaining records arrive."""
    run_dir = new_run_folder(spark)
    sink = Stream(f"{run_dir}/scored_stream")
    is_after_stop = F.col("arrival_ts") >= instant(stop_time)
    start_position = start_time
    for source in replay_in_batches(
        load_table(spark, data_dir, "raw_stream"), is_after_stop, run_dir
    ):
        await_all(
            *start_scorer(
                spark, StandInScorer(), source, sink, run_dir, since=start_position
            )
        )
        # Request the latest position again, as rerunning the command would; the saved position takes precedence.
        start_position = datetime.now(UTC)
    return decode_records(read_retained(spark, sink), SCORED_SCHEMA).select(
        "sequence_number", "id", "sentiment"
    )


def recover_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw records that the scorer rejects and return those republished as valid posts."""
    run_dir = new_run_folder(spark)
    sink = Stream(f"{run_dir}/mended_stream")
    _, rejected_df = split_valid_records(
        decode_records(read_table_stream(spark, data_dir, "raw_stream"), RAW_SCHEMA)
    )
    await_all(*start_redrive(rejected_df.select(*REJECTED_SCHEMA.names), sink, run_dir))
    records_df = decode_records(read_retained(spark, sink), RAW_SCHEMA)
    return records_df.select("sequence_number", "partition_key", *RAW_SCHEMA.names)


def archive_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream as JSON Lines and return the archived raw posts."""
    archive_dir = Layout(new_run_folder(spark)).raw
    await_all(
        *archive_stream(read_table_stream(spark, data_dir, "raw_stream"), archive_dir)
    )
    return scan_raw_posts(spark, data_folder(archive_dir))


def archive_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the scored stream as JSON Lines and return the archived scored posts."""
    archive_dir = Layout(new_run_folder(spark)).scored
    await_all(
        *archive_stream(
            read_table_stream(spark, data_dir, "scored_stream"), archive_dir
        )
    )
    return scan_scored_posts(spark, data_folder(archive_dir))


def aggregate_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scored stream per minute and return the finalized windows as stored."""
    run_dir = new_run_folder(spark)
    await_all(
        start_aggregator(
            spark, table_as_stream_source(data_dir, "scored_stream"), run_dir
        )
    )
    return scan_stored_windows(spark, data_folder(run_dir)).select(
        *_STORED_WINDOW_COLUMNS
    )


def aggregate_stream_with_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scored stream one arrival hour at a time, restarting after each. Late records are dropped."""
    run_dir = new_run_folder(spark)
    envelopes_df = load_table(spark, data_dir, "scored_stream")
    for source in replay_in_batches(
        envelopes_df, period_number("arrival_ts", HOUR), run_dir
    ):
        await_all(start_aggregator(spark, source, run_dir, with_counts=True))
    schema_with_counts = schema_of(*STORED_WINDOWS_SCHEMA, record_count=LongType())
    windows_df = parse_windows(
        scan_stored_windows(spark, data_folder(run_dir), schema_with_counts)
    )
    return windows_df.select(
        "window_start", "window_end", "record_count", "avg_sentiment"
    )


def hourly_windows_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly averages per batch, inject a failure after the first write, and restart without duplicates."""
    run_dir = new_run_folder(spark)
    source = table_as_stream_source(data_dir, "scored_stream")
    writer = FailOnceWriter(make_idempotent_writer(spark, data_folder(run_dir)))
    try:
        await_all(start_aggregator(spark, source, run_dir, HOUR, writer=writer))
    except StreamingQueryException:
        if not writer.has_failed:
            raise
        await_all(start_aggregator(spark, source, run_dir, HOUR, writer=writer))
    return scan_stored_windows(spark, data_folder(run_dir)).select(
        *_STORED_WINDOW_COLUMNS
    )


def sentiment_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw stream, timestamping scores by arrival time, and return the window table."""
    run_dir = new_run_folder(spark)
    source = table_as_stream_source(data_dir, "raw_stream")
    database = database_for(run_dir)
    stages = start_sentiment_pipeline(
        spark, source, StandInScorer(), run_dir, clock="arrival_ts", database=database
    )
    await_all(*stages)
    spark.catalog.refreshTable(f"{database}.{WINDOW_TABLE}")
    return spark.table(f"{database}.{WINDOW_TABLE}")


def stream_deduplicated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute averages of the scored stream after deduplicating redelivered records."""
    return _run_signal_query(spark, data_dir, "deduplicated")


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages of the scored stream over five-minute windows that slide every minute."""
    return _run_signal_query(spark, data_dir, "sliding")


def stream_hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed bursts of hashtag activity in the scored stream, with their size and sentiment."""
    return _run_signal_query(spark, data_dir, "bursts")


def stream_copy_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which duplicates of one text flood the scored stream, with the other posts' average."""
    return _run_signal_query(spark, data_dir, "floods")


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised and cleared as the scored stream's per-minute average falls and recovers."""
    run_dir = new_run_folder(spark)
    await_all(
        start_alerts(spark, table_as_stream_source(data_dir, "scored_stream"), run_dir)
    )
    return read_alerts(spark, run_dir)


def stream_unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that were not scored within five minutes."""
    run_dir = new_run_folder(spark)
    raw_stream = table_as_stream_source(data_dir, "raw_stream")
    scored_stream = table_as_stream_source(data_dir, "scored_stream")
    await_all(start_watchdog(spark, raw_stream, scored_stream, run_dir))
    return read_overdue_posts(spark, run_dir)


def stream_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of provisional per-minute averages maintained from the scored stream."""
    run_dir = new_run_folder(spark)
    await_all(
        start_live_windows(
            spark, table_as_stream_source(data_dir, "scored_stream"), run_dir
        )
    )
    return read_live_windows(spark, run_dir).drop("date")


def upsert_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current score of each post, seeded from the archive and upserted from the scored stream."""
    run_dir = new_run_folder(spark)
    archive_df = load_table(spark, data_dir, "scored_posts")
    await_all(
        start_current_scores(
            archive_df, table_as_stream_source(data_dir, "scored_stream"), run_dir
        )
    )
    return read_current_scores(spark, run_dir).select(
        "id", "sentiment", "processed_at", "source"
    )


def _run_signal_query(
    spark: SparkSession, data_dir: str, signal_name: str
) -> DataFrame:
    build_signal, start_query = SIGNALS[signal_name]
    signal_df = build_signal(read_table_stream(spark, data_dir, "scored_stream"))
    run_dir = new_run_folder(spark)
    await_all(start_query(signal_df, run_dir))
    return open_table(spark, data_folder(run_dir), signal_df.schema.toDDL()).select(
        *signal_df.columns
    )
