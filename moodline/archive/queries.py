"""The upkeep jobs run over a data set. They write to a new folder under `spark.checkpoint.dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructType

from moodline.archive import framing, ingest, loader, posts, windows
from moodline.operators.records import decode_records
from moodline.operators.windows import parse_windows
from moodline.plans.workspace import new_run_folder
from moodline.schemas import (
    RAW_SCHEMA,
    SCORED_SCHEMA,
    STORED_WINDOWS_SCHEMA,
    only,
    schema_of,
)
from moodline.sources.catalog import (
    create_database,
    data_folder,
    database_for,
    preview,
    register_tables,
    rejected_folder,
)
from moodline.sources.dataset import read_table_stream, load_table
from moodline.sources.streams import batch_limit_options
from moodline.sources.tables import scan_stored_windows, write_date_partitioned
from moodline.streaming.runner import await_all


def validate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw records and add a reject reason to those that cannot be scored."""
    records = ingest.route_raw_records(
        load_table(spark, data_dir, "raw_stream"), new_run_folder(spark)
    )
    return records.select("sequence_number", *RAW_SCHEMA.names, "reject_reason")


def scan_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posts from the landed raw files as JSON Lines."""
    return _scan_landed(spark, data_dir, "raw", RAW_SCHEMA)


def scan_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posts from the landed scored files as JSON Lines."""
    return _scan_landed(spark, data_dir, "scored", SCORED_SCHEMA)


def repair_archive_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed record with its position in its file, including records concatenated on one line."""
    recovered = framing.repair_framing(
        load_table(spark, data_dir, "archive_files"), new_run_folder(spark)
    )
    schema = only(SCORED_SCHEMA, "id", "text", "sentiment")
    return decode_records(recovered, schema).select(
        "file_id", "position", "stream_name", *schema.names
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, skipping duplicates, and return the ledger with one row per file."""
    folder = new_run_folder(spark)
    await_all(
        loader.start_loader(
            read_table_stream(
                spark, data_dir, "archive_files", **batch_limit_options(spark)
            ),
            folder,
        )
    )
    return loader.read_ledger(spark, folder).drop("digest", "batch_id")


def register_archive_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as JSON, register its tables in the catalog and return a summary of each."""
    root = new_run_folder(spark)
    tables = (
        load_table(spark, data_dir, name)
        for name in ("raw_posts", "scored_posts", "stored_windows")
    )
    posts.write_archive(*tables, root)
    register_tables(spark, database_for(root), root)
    return posts.summarize_tables(spark, database_for(root))


def preview_raw_posts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return up to `n` arbitrary raw posts from the archive."""
    load_table(spark, data_dir, "raw_posts").createOrReplaceTempView(
        "archived_raw_posts"
    )
    return preview(spark, "archived_raw_posts", n)


def preview_scored_posts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return up to `n` arbitrary scored posts from the archive."""
    load_table(spark, data_dir, "scored_posts").createOrReplaceTempView(
        "archived_scored_posts"
    )
    return preview(spark, "archived_scored_posts", n)


def partition_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the scored archive as a typed, deduplicated, date-partitioned table with counts in `copies`."""
    folder = new_run_folder(spark)
    database = database_for(folder)
    create_database(spark, database, f"{folder}/warehouse")
    scored = load_table(spark, data_dir, "scored_posts")
    table = posts.partition_by_day(
        scored, data_folder(folder), f"{database}.scored_posts_by_day"
    )
    return table.select(
        "id", "created_at", "text", "sentiment", "processed_at", "date", "copies"
    )


def minute_sentiment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored archive's average sentiment per minute to the window table and return it."""
    path = new_run_folder(spark)
    windows.append_batch_windows(load_table(spark, data_dir, "scored_posts"), path)
    return scan_stored_windows(spark, path).select(
        "avg_sentiment", "date", "window_start", "window_end"
    )


def backfill_windows_by_creation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly sentiment by post creation time, unaffected by scoring backlogs and duplicate scores."""
    path = new_run_folder(spark)
    windows.backfill(load_table(spark, data_dir, "scored_posts"), path)
    backfilled = scan_stored_windows(
        spark, path, schema_of(*STORED_WINDOWS_SCHEMA, post_count=LongType())
    )
    return backfilled.select(
        "window_start", "window_end", "date", "post_count", "avg_sentiment"
    )


def merge_recomputed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute averages recomputed from the archive into a copy of the window table."""
    path = new_run_folder(spark)
    write_date_partitioned(load_table(spark, data_dir, "stored_windows"), path)
    recomputed = windows.compute_batch_windows(
        load_table(spark, data_dir, "scored_posts")
    )
    return windows.merge_windows(recomputed, path).drop("date")


def compact_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed rows in the window table and flag conflicting averages."""
    folder = new_run_folder(spark)
    windows.compact(load_table(spark, data_dir, "stored_windows"), folder)
    schema = schema_of(
        *STORED_WINDOWS_SCHEMA, copies=LongType(), conflict=BooleanType()
    )
    return parse_windows(scan_stored_windows(spark, data_folder(folder), schema))


def _scan_landed(
    spark: SparkSession, data_dir: str, stream_name: str, schema: StructType
) -> DataFrame:
    folder = new_run_folder(spark)
    ingest.write_landed_files(
        load_table(spark, data_dir, "archive_files"), stream_name, data_folder(folder)
    )
    return ingest.load_json_lines(
        spark, data_folder(folder), schema, rejected_folder(folder)
    )
