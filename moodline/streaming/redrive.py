"""Repair and republish quarantined raw records that have a misnamed field or a missing id."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from moodline.operators.records import encode_records, is_scorable
from moodline.plans.columns import with_once
from moodline.schemas import RAW_SCHEMA, schema_of
from moodline.sources.streams import Stream
from moodline.streaming.runner import checkpoint_folder, publish_stream, quarantine

FieldAliases = Mapping[str, Sequence[str]]

# Alternative field names used by producers. Profiling the payload fields reveals new ones.
DEFAULT_FIELD_ALIASES: FieldAliases = {
    "id": ["ID"],
    "timestamp": ["created_at"],
    "text": ["Text"],
}

# The partition key that producers use for a post with a null id.
NULL_KEY_SENTINEL = "None"


def start_redrive(
    rejected_df: DataFrame,
    sink: Stream,
    job_dir: str,
    aliases: FieldAliases = DEFAULT_FIELD_ALIASES,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Repair records streamed from the scorer's quarantine and republish them as valid raw posts.

    Records keep their shard and sequence number. Unrecoverable records are written to `rejected/` in `job_dir`.
    """
    headers = ["sequence_number", "shard_id"]
    records_df = repair_records(rejected_df, aliases)
    envelopes_df = encode_records(
        records_df.filter(is_scorable()).select(*headers, *RAW_SCHEMA.names),
        headers=headers,
    )
    return [
        publish_stream(
            envelopes_df, sink, checkpoint_folder(job_dir, "publish"), interval
        ),
        quarantine(
            records_df.filter(~is_scorable()).select(*rejected_df.columns),
            job_dir,
            interval,
        ),
    ]


def repair_records(
    rejected_df: DataFrame, aliases: FieldAliases = DEFAULT_FIELD_ALIASES
) -> DataFrame:
    """Add the raw post fields, coalescing each with its aliases. The id falls back to the partition key.

    Malformed payloads are not parsed, because truncated text would be scored as if it were complete.
    """
    candidates = {field: [field, *aliases.get(field, ())] for field in RAW_SCHEMA.names}
    json_keys = [name for field in RAW_SCHEMA.names for name in candidates[field]]
    # JSON parsing is case-sensitive ("id" vs. "ID") but column resolution is not, so cast to positional names.
    slot_names = {name: f"slot_{index}" for index, name in enumerate(json_keys)}
    payload = F.when(
        F.col("reject_reason") != "malformed", F.col("data").cast("string")
    )
    parsed = F.from_json(payload, _string_schema(json_keys)).cast(
        _string_schema(slot_names.values())
    )
    fields = {
        field: F.coalesce(*(f"_found.{slot_names[name]}" for name in candidates[field]))
        for field in candidates
    }
    fields["id"] = F.coalesce(
        fields["id"], F.nullif("partition_key", F.lit(NULL_KEY_SENTINEL))
    )
    return with_once(rejected_df, "_found", parsed).withColumns(fields).drop("_found")


def _string_schema(field_names: Iterable[str]) -> StructType:
    return schema_of(**dict.fromkeys(field_names, StringType()))
