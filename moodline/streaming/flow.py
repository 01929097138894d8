"""End-to-end pipeline that scores, archives and aggregates posts into three SQL tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.functions import ColumnOrName
from moodline.functions.scores import FALLBACK_SCORE
from moodline.functions.times import instant
from moodline.models.interface import Model
from moodline.operators.inference import enrich_posts
from moodline.operators.records import decode_records, reject_reason
from moodline.operators.windows import ALLOWED_LATENESS, WINDOW_SECONDS
from moodline.schemas import RAW_SCHEMA, REJECTED_SCHEMA
from moodline.sources.catalog import WINDOW_TABLE, Layout, register_tables
from moodline.sources.streams import (
    Stream,
    batch_limit_options,
    read_file_stream,
    read_stream_earliest,
)
from moodline.streaming.aggregator import start_aggregator
from moodline.streaming.archiver import append_json_objects
from moodline.streaming.runner import (
    append_files,
    await_all,
    checkpoint_folder,
    quarantine,
)
from moodline.streaming.scorer import first_start, publish_scored

_VALID = "valid"


def start_sentiment_pipeline(
    spark: SparkSession,
    source: Stream,
    model: Model,
    root: str,
    seconds: int = WINDOW_SECONDS,
    clock: ColumnOrName | None = None,
    database: str = "moodline",
    interval: str | None = None,
    since: datetime | str | None = None,
    delay: str = ALLOWED_LATENESS,
    fallback: float | None = FALLBACK_SCORE,
) -> list[StreamingQuery]:
    """Register the tables under `root` and start the stages that populate them from the raw stream.

    The raw stream is read and parsed once, then stored partitioned by validation outcome so that downstream
    stages read only the partitions and columns they need. Scores are published once to a stream under `root`
    that feeds both the scored archive and the aggregator, which avoids duplicate inference costs. Each stage
    resumes from its own checkpoint. The tables are plain directories, so maintenance jobs can modify them.

    `since` and `fallback` work as in `start_scorer`, and `delay` is the watermark delay for `start_aggregator`.
    Records from before `since` are archived but not scored. Every payload excluded from the raw archive is
    quarantined in `scorer/rejected`.
    """
    layout = Layout(root)
    scorer_dir = f"{root}/scorer"
    outcome = F.col("outcome")
    scored_stream = Stream(layout.scored_stream)
    stages = []

    def add_stages(*queries: StreamingQuery) -> None:
        stages.extend(queries)
        if interval is None:
            # An available-now query determines its input at startup, so upstream stages must finish first.
            await_all(*queries)

    register_tables(spark, database, root)
    decoded_df = _with_outcome(read_stream_earliest(spark, source))
    decoded_dir = f"{root}/decoded"
    add_stages(
        append_files(
            decoded_df,
            f"{decoded_dir}/records",
            checkpoint_folder(decoded_dir),
            interval,
            "parquet",
            ["outcome"],
        )
    )

    records_df = read_file_stream(
        spark,
        f"{decoded_dir}/records",
        decoded_df.schema,
        options=batch_limit_options(spark, model.tasks),
    )
    posts_df = records_df.filter(outcome == _VALID)
    if since := first_start(spark, scorer_dir, since):
        posts_df = posts_df.filter(F.col("arrival_ts") >= instant(since))
    rejected_df = records_df.filter(outcome != _VALID).withColumn(
        "reject_reason", outcome
    )
    add_stages(
        publish_scored(
            enrich_posts(posts_df, model, clock=clock, fallback=fallback),
            scored_stream,
            scorer_dir,
            RAW_SCHEMA,
            interval,
        ),
        quarantine(rejected_df.select(*REJECTED_SCHEMA.names), scorer_dir, interval),
        append_json_objects(
            records_df.filter(outcome != "malformed"), layout.raw, interval
        ),
    )

    recover_partitions = partial(
        spark.catalog.recoverPartitions, f"{database}.{WINDOW_TABLE}"
    )
    aggregator = start_aggregator(
        spark,
        scored_stream,
        layout.aggregated,
        seconds,
        delay,
        interval=interval,
        on_new_date=recover_partitions,
    )
    return [
        *stages,
        aggregator,
        append_json_objects(
            read_stream_earliest(spark, scored_stream), layout.scored, interval
        ),
    ]


def _with_outcome(envelopes_df: DataFrame) -> DataFrame:
    decoded_df = decode_records(envelopes_df, RAW_SCHEMA)
    return decoded_df.withColumn(
        "outcome", F.coalesce(reject_reason(), F.lit(_VALID))
    ).drop("malformed")
