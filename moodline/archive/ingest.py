"""Ingest raw records and landed files, quarantining invalid data for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.operators.records import decode_records, is_scorable, reject_reason
from moodline.schemas import RAW_SCHEMA
from moodline.sources.tables import open_table, scan_lines


def route_raw_records(envelopes: DataFrame, path: str) -> DataFrame:
    """Write valid records to `outcome=valid`, and the rest to `outcome=rejected` with a reason and payload.

    Both partitions are written in a single pass and commit, so each record ends up in exactly one. Returns
    both partitions as one table.
    """
    records = decode_records(envelopes, RAW_SCHEMA).select(
        "sequence_number",
        *RAW_SCHEMA.names,
        reject_reason().alias("reject_reason"),
        F.when(~is_scorable(), F.col("data")).alias("data"),
        F.when(is_scorable(), "valid").otherwise("rejected").alias("outcome"),
    )
    records.write.partitionBy("outcome").parquet(path)
    return open_table(envelopes.sparkSession, path, records.schema)


def write_landed_files(files: DataFrame, stream_name: str, path: str) -> None:
    """Write the contents of one stream's landed files as newline-terminated text files."""
    contents = files.filter(
        (F.col("stream_name") == stream_name) & F.col("content").isNotNull()
    )
    contents.select("content").write.text(path)


def load_json_lines(
    spark: SparkSession, path: str, schema: StructType, rejected_path: str
) -> DataFrame:
    """Load records from a JSON Lines folder, writing malformed lines to `rejected_path`."""
    lines = scan_lines(spark, path, schema)
    lines.filter(~F.col("readable")).select("line").write.text(rejected_path)
    return lines.filter("readable").select(*schema.names)
