"""Scoring of archived posts: full runs, backfills of unscored posts and retries of suspect scores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.scores import is_trusted
from moodline.functions.times import format_processed, parse_time
from moodline.models.interface import Model
from moodline.operators.inference import enrich_posts, score_texts
from moodline.operators.records import is_scorable, split_valid_records
from moodline.plans.workspace import Journal, materialize
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA
from moodline.sources.catalog import data_folder
from moodline.sources.files import SUCCESS_MARKER_OPTIONS, FilePath
from moodline.sources.streams import TASK_BYTES, batch_limit_options, read_file_stream
from moodline.sources.tables import (
    open_table,
    parse_lines,
    scan_scored_posts,
    write_json_lines,
)
from moodline.streaming.runner import (
    append_files,
    await_all,
    checkpoint_folder,
    quarantine,
)


def score_archive(
    spark: SparkSession,
    raw_path: str,
    model: Model,
    output_dir: str,
    task_bytes: int = TASK_BYTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Score a "parquet" or "json" table of raw posts into `data/`; those without id or text go to `rejected/`.

    Inference can take days, so files are processed in micro-batches and an interrupted job resumes after
    the last committed batch. Failed calls keep their `error`. Both failed calls and non-numeric replies
    get a null sentiment, so they are not mistaken for neutral and `retry_scores` can pick them up.
    Every row is stored with the `model_name` that scored it.
    """
    posts, rejected = split_valid_records(
        _read_in_micro_batches(
            spark, raw_path, RAW_SCHEMA, model, task_bytes, file_format
        )
    )
    scored = (
        score_texts(posts, model, fallback=None)
        .withColumn("processed_timestamp", format_processed("reply.completed_at"))
        .select(
            *SCORED_SCHEMA.names,
            "reply.error",
            F.lit(getattr(model, "name", type(model).__name__)).alias("model_name"),
        )
    )
    return _write_and_await(scored, rejected, output_dir)


def rescore(
    spark: SparkSession,
    scored_path: str,
    model: Model,
    output_dir: str,
    task_bytes: int = TASK_BYTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Rescore a scored table into a new table, keeping each old score as `previous_sentiment`.

    Output layout and recovery are the same as in `score_archive`. Failures score 0.0, as on the live stream.
    """
    posts, rejected = split_valid_records(
        _read_in_micro_batches(
            spark, scored_path, SCORED_SCHEMA, model, task_bytes, file_format
        )
    )
    rescored = enrich_posts(
        posts.withColumn("previous_sentiment", F.col("sentiment")), model
    )
    return _write_and_await(rescored, rejected, output_dir)


def find_unscored_posts(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the latest version of each raw post whose id was never scored, breaking ties by text ascending.

    Both sides are deduplicated by id first, so a hot id cannot skew the anti join.
    """
    created_micros = F.unix_micros(parse_time("timestamp"))
    version = F.struct(
        created_micros.isNull().alias("undated"),
        (-created_micros).alias("age"),
        "text",
        "timestamp",
    )
    return (
        raw.filter(is_scorable())
        .select("id", version.alias("version"))
        .groupBy("id")
        .agg(F.min("version").alias("version"))
        .join(scored.select("id").distinct(), "id", "left_anti")
        .select("id", "version.timestamp", "version.text")
    )


def backfill_unscored_posts(
    raw: DataFrame, model: Model, scored_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Score the raw posts missing from a "parquet" or "json" table, append them to it, and return them."""
    spark = raw.sparkSession
    is_json = file_format == "json"
    scored = (
        scan_scored_posts(spark, scored_path)
        if is_json
        else open_table(spark, scored_path, SCORED_SCHEMA)
    )
    backfilled = materialize(
        enrich_posts(find_unscored_posts(raw, scored), model).select(
            *SCORED_SCHEMA.names
        )
    )
    if is_json:
        write_json_lines(backfilled, scored_path, mode="append")
    else:
        backfilled.write.parquet(scored_path, mode="append")
    return backfilled


def find_suspect_texts(scored: DataFrame) -> DataFrame:
    """Return each text with a null, zero or invalid score, and the `row_count` of affected rows."""
    is_suspect = F.col("sentiment").isNull() | ~is_trusted("sentiment")
    suspect_rows = scored.filter(F.col("text").isNotNull() & is_suspect)
    return suspect_rows.groupBy("text").agg(F.count("*").alias("row_count"))


def retry_scores(
    texts: DataFrame, model: Model, output_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Try each text up to `max_attempts` times for a numeric score; add `attempts`, `sentiment` and `resolved`.

    Each pass over the unresolved texts is checkpointed in `output_dir`, so an interrupted job resumes with
    the next pass. Texts that never get a numeric score are also written to `unresolved/`.
    """
    journal = Journal(texts.sparkSession, f"{output_dir}/attempts")
    has_score = F.col("sentiment").isNotNull()
    resolved, unresolved = [], texts
    for attempt in range(1, max_attempts + 1):
        scored = score_texts(
            unresolved.select(*texts.columns), model, fallback=None, attempt=attempt
        )
        results = scored.select(
            *texts.columns, F.lit(attempt).alias("attempts"), "sentiment"
        )
        checkpointed = journal.keep(attempt, results)
        resolved.append(checkpointed.filter(has_score))
        unresolved = checkpointed.filter(~has_score)
    unresolved_path = f"{output_dir}/unresolved"
    if not FilePath(texts.sparkSession, unresolved_path).is_complete():
        # Append mode also works if an interrupted run left the directory with no committed files.
        unresolved.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            unresolved_path, mode="append"
        )
    return reduce(DataFrame.union, resolved, unresolved).withColumn(
        "resolved", has_score
    )


def _read_in_micro_batches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    model: Model,
    task_bytes: int,
    file_format: str,
) -> DataFrame:
    """Read a table as a stream, with micro-batches sized to keep all of the model's tasks busy."""
    limit_options = batch_limit_options(spark, model.tasks, task_bytes)
    if file_format != "json":
        return read_file_stream(spark, path, schema, file_format, limit_options)
    lines = read_file_stream(
        spark,
        path,
        StructType().add("line", "string"),
        "text",
        {**limit_options, "lineSep": "\n"},
    )
    return parse_lines(lines, schema).filter("readable").select(*schema.names)


def _write_and_await(
    scored: DataFrame, rejected: DataFrame, output_dir: str
) -> DataFrame:
    await_all(
        append_files(
            scored, data_folder(output_dir), checkpoint_folder(output_dir, "data")
        ),
        quarantine(rejected, output_dir),
    )
    return open_table(scored.sparkSession, data_folder(output_dir), scored.schema)
