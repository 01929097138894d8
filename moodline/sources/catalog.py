"""Register external tables so that SQL queries and dashboards can read the stored data by name."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodline.functions import sql_string
from moodline.functions.times import TIMESTAMP_FORMAT
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA, WINDOWS_SCHEMA
from moodline.session import session_settings
from moodline.sources.files import SINK_LOG, FilePath

RAW_TABLE = "raw_posts"
SCORED_TABLE = "scored_posts"
WINDOW_TABLE = "window_aggregates"


@dataclass(frozen=True)
class Layout:
    """Directory layout of the three pipeline stages under one root. Each stores its table in `data/`."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def aggregated(self) -> str:
        return f"{self.root}/aggregated"

    @property
    def scored_stream(self) -> str:
        """Path of the stream that feeds the scored and aggregated stages; not a stage itself."""
        return f"{self.root}/scored_stream"


def data_folder(stage_dir: str) -> str:
    """Return a stage's table directory, a sibling of `checkpoint/`."""
    return f"{stage_dir}/data"


def rejected_folder(stage_dir: str) -> str:
    """Return the directory where a stage quarantines invalid input."""
    return f"{stage_dir}/rejected"


def database_for(root: str) -> str:
    """Return a database name unique to `root`, to isolate runs that share a catalog."""
    return f"moodline_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex}"


def register_tables(spark: SparkSession, database: str, root: str) -> None:
    """Register the database and its raw, scored and window tables over the JSON directories under `root`.

    Calling it again changes no data and makes newly written files visible.
    """
    layout = Layout(root)
    create_database(spark, database, f"{root}/warehouse")
    create_external_table(
        spark, f"{database}.{RAW_TABLE}", RAW_SCHEMA, data_folder(layout.raw), "json"
    )
    create_external_table(
        spark,
        f"{database}.{SCORED_TABLE}",
        SCORED_SCHEMA,
        data_folder(layout.scored),
        "json",
    )
    create_external_table(
        spark,
        f"{database}.{WINDOW_TABLE}",
        WINDOWS_SCHEMA,
        data_folder(layout.aggregated),
        "json",
        partition_by="date",
        timestampFormat=TIMESTAMP_FORMAT,
        timeZone="UTC",
    )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    location_literal = sql_string(FilePath(spark, location).absolute())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location_literal}"
    )


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    **options: str,
) -> None:
    """Create an external table at `path` if it does not exist, then refresh it to pick up the current files."""
    name = _quote_identifier(table)
    table_dir = FilePath(spark, path)
    if spark.catalog.tableExists(name):
        _require_location(spark, name, table_dir)
    else:
        table_dir.make_folder()
        table_options = {**options, "path": table_dir.absolute()}
        # If Spark finds a streaming sink's metadata log here, it discards the declared schema and infers one.
        with session_settings(
            spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
        ):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING {file_format}"
                f" OPTIONS ({', '.join(f'{key} {sql_string(value)}' for key, value in table_options.items())})"
                + (
                    f" PARTITIONED BY ({_quote_identifier(partition_by)})"
                    if partition_by
                    else ""
                )
            )
    # Streaming sinks need no partition recovery: readers discover partitions from the sink's metadata log.
    if partition_by and not (table_dir / SINK_LOG).exists():
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def preview(
    spark: SparkSession, table: str, n: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return `n` arbitrary rows of a table, or the first `n` if `order_by` is given."""
    order_clause = (
        f" ORDER BY {', '.join(map(_quote_identifier, order_by))}" if order_by else ""
    )
    return spark.sql(
        f"SELECT * FROM {_quote_identifier(table)}{order_clause} LIMIT {int(n)}"
    )


def _require_location(spark: SparkSession, name: str, expected_dir: FilePath) -> None:
    location = (
        spark.sql(f"DESCRIBE EXTENDED {name}").filter("col_name = 'Location'").first()
    )
    if (
        location is None
        or FilePath(spark, location.data_type).absolute() != expected_dir.absolute()
    ):
        raise ValueError(
            f"Table {name} already exists and does not lie at {expected_dir}."
        )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
