"""Archive a stream as JSON Lines for backup and SQL queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodline.functions.payloads import remove_line_breaks
from moodline.operators.records import decode_records
from moodline.sources.catalog import data_folder
from moodline.streaming.runner import append_to_table, checkpoint_folder, quarantine


def archive_stream(
    envelopes_df: DataFrame, job_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Write each payload that is a single JSON object as a line in `data/`, and quarantine the rest in `rejected/`.

    Payloads are validated but not reserialized, which preserves unknown fields and the producer's formatting.
    Each output has its own query, so nothing is cached and each commits exactly once.
    """
    valid_df, malformed_df = split_json_objects(envelopes_df)
    return [
        append_json_objects(valid_df, job_dir, interval),
        quarantine(malformed_df, job_dir, interval),
    ]


def split_json_objects(envelopes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into those containing a single JSON object and malformed ones with a `reject_reason`."""
    decoded_df = decode_records(envelopes_df, StructType())
    malformed_df = decoded_df.filter("malformed").withColumn(
        "reject_reason", F.lit("malformed")
    )
    return decoded_df.filter(~F.col("malformed")).drop("malformed"), malformed_df.drop(
        "malformed"
    )


def append_json_objects(
    valid_df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append payloads that are known to be JSON objects to `data/`, one per line, without parsing them."""
    lines_df = valid_df.select(
        remove_line_breaks(F.col("data").cast("string")).alias("line")
    )
    return append_to_table(
        lines_df,
        data_folder(job_dir),
        checkpoint_folder(job_dir, "data"),
        interval,
        "text",
    )
