"""Readers and writers for the raw post, scored post and window tables, stored as uncompressed JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.payloads import (
    JSON_WHITESPACE,
    get_leading_object,
    extract_object_fields,
    parse_leading_object,
    to_payload,
    decode_utf8,
)
from moodline.operators.windows import parse_windows
from moodline.plans.columns import with_once
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA, STORED_WINDOWS_SCHEMA
from moodline.sources.files import SINK_LOG, FilePath

_DATE_WRITERS = 8


def scan_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each non-blank `line` under `path`, with a `readable` flag and the parsed schema fields.

    A line is readable if it starts with a complete JSON object. A malformed line never affects other lines.
    """
    return parse_lines(
        spark.read.text(path, lineSep="\n").select(F.col("value").alias("line")), schema
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `line` column of a batch or streaming DataFrame, as described in `scan_lines`."""
    record = F.col("_record")
    return (
        lines_df.filter(F.btrim("line", F.lit(JSON_WHITESPACE)) != "")
        .transform(
            with_once, "_record", parse_leading_object(decode_utf8("line"), schema)
        )
        .withColumn("_record", get_leading_object(record))
        .withColumns(
            {"readable": record.isNotNull(), **extract_object_fields(record, schema)}
        )
        .drop("_record")
    )


def scan_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw posts from a JSON Lines directory."""
    return (
        scan_lines(spark, path, RAW_SCHEMA).filter("readable").select(*RAW_SCHEMA.names)
    )


def scan_scored_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read scored posts from a JSON Lines directory."""
    return (
        scan_lines(spark, path, SCORED_SCHEMA)
        .filter("readable")
        .select(*SCORED_SCHEMA.names)
    )


def scan_stored_windows(
    spark: SparkSession, path: str, schema: StructType = STORED_WINDOWS_SCHEMA
) -> DataFrame:
    """Read window aggregates as stored, with the bounds and partition date as strings."""
    return spark.read.schema(schema).json(path).select(*schema.names)


def scan_window_aggregates(spark: SparkSession, path: str) -> DataFrame:
    """Read window aggregates with typed bounds and date. Filtering on `date` prunes partitions."""
    return parse_windows(scan_stored_windows(spark, path))


def open_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table, returning an empty DataFrame if it has not been written yet."""
    if not FilePath(spark, path).exists():
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).format(file_format).load(path)


def write_json_lines(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write rows as JSON Lines in the wire format: all fields present, NaN and infinities unquoted."""
    require_no_sink_log(rows.sparkSession, path)
    rows.select(to_payload(rows.schema)).write.mode(mode).text(path, compression="none")


def write_date_partitioned(windows_df: DataFrame, path: str) -> None:
    """Append window aggregates as JSON to `date=YYYY-MM-DD` partitions, one new file per date."""
    require_no_sink_log(windows_df.sparkSession, path)
    repartition_by_date(windows_df).write.partitionBy("date").json(
        path, mode="append", compression="none"
    )


def repartition_by_date(windows_df: DataFrame) -> DataFrame:
    """Repartition windows by date so that each output partition gets one file.

    The number of windows per date is bounded regardless of post volume, so there are no hot partitions and
    a few tasks can write years of data.
    """
    return windows_df.repartition(_DATE_WRITERS, "date")


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    Existing files stay in place until every task has succeeded, so an executor failure causes no data loss.
    """
    require_no_sink_log(rows.sparkSession, path)
    writer = rows.write.format(file_format).partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").save(path, mode="overwrite")


def write_batch(
    rows: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a micro-batch to `batch_id=N` partitions, nested under the `partition_by` partitions.

    The write is idempotent: a replayed batch overwrites its own partitions without affecting other batches.
    """
    batch_df = rows.withColumn("batch_id", F.lit(batch_id))
    replace_partitions(batch_df, path, [*partition_by, "batch_id"], file_format)


def require_no_sink_log(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if `path` contains a streaming file sink's metadata log."""
    if (FilePath(spark, path) / SINK_LOG).exists():
        raise ValueError(
            f"{path} belongs to a streaming query; readers would not see batch writes to it."
        )
