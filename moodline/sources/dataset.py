"""Dataset readers. A dataset is a directory with each input table at `<name>.parquet` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from moodline import schemas
from moodline.sources.catalog import Layout, data_folder
from moodline.sources.files import FilePath
from moodline.sources.streams import Stream, read_file_stream, read_retained
from moodline.sources.tables import (
    scan_raw_posts,
    scan_scored_posts,
    scan_stored_windows,
)

TABLES = {
    "raw_stream": schemas.ENVELOPE_SCHEMA,
    "scored_stream": schemas.ENVELOPE_SCHEMA,
    "raw_posts": schemas.RAW_SCHEMA,
    "scored_posts": schemas.SCORED_SCHEMA,
    "stored_windows": schemas.STORED_WINDOWS_SCHEMA,
    "archive_files": schemas.ARCHIVE_FILES_SCHEMA,
    "model_replies": schemas.MODEL_REPLIES_SCHEMA,
    "post_prompts": schemas.PROMPTS_SCHEMA,
}
_PIPELINE_TABLE_READERS = {
    "raw_posts": lambda spark, layout: scan_raw_posts(spark, data_folder(layout.raw)),
    "scored_posts": lambda spark, layout: scan_scored_posts(
        spark, data_folder(layout.scored)
    ),
    "stored_windows": lambda spark, layout: scan_stored_windows(
        spark, data_folder(layout.aggregated)
    ),
    "scored_stream": lambda spark, layout: read_retained(
        spark, Stream(layout.scored_stream)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema. For the four pipeline tables, `data_dir` may be a pipeline root."""
    path = table_path(data_dir, name)
    if name in _PIPELINE_TABLE_READERS and not FilePath(spark, path).exists():
        layout = Layout(str(data_dir))
        if FilePath(spark, layout.scored).exists():
            return _PIPELINE_TABLE_READERS[name](spark, layout)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a streaming DataFrame: existing rows first, then any new files."""
    return read_file_stream(
        spark, table_path(data_dir, name), TABLES[name], options=options
    )


def table_as_stream_source(data_dir: str, name: str) -> Stream:
    """Wrap the `raw_stream` or `scored_stream` table as a stream source for jobs to consume."""
    return Stream(table_path(data_dir, name))
