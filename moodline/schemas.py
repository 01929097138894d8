"""Explicit schemas. Schemas are never inferred from data, and every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the keyword fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def only(schema: StructType, *names: str) -> StructType:
    """Project a schema to the named fields, so that a JSON parser can skip the others."""
    return StructType([schema[name] for name in names])


# One stream record. `data` is expected to hold a RAW or SCORED post as one UTF-8 JSON object.
ENVELOPE_SCHEMA = schema_of(
    sequence_number=LongType(),
    shard_id=StringType(),
    partition_key=StringType(),
    data=BinaryType(),
    arrival_ts=TimestampType(),
)

# A quarantined record, with its original payload bytes.
REJECTED_SCHEMA = schema_of(*ENVELOPE_SCHEMA, reject_reason=StringType())

# Timestamps are strings because producers use several formats and some values cannot be parsed.
RAW_SCHEMA = schema_of(id=StringType(), timestamp=StringType(), text=StringType())
SCORED_SCHEMA = schema_of(
    *RAW_SCHEMA, sentiment=DoubleType(), processed_timestamp=StringType()
)

# The stored and typed forms of a window. `date` is the partition column.
STORED_WINDOWS_SCHEMA = schema_of(
    window_start=StringType(),
    window_end=StringType(),
    avg_sentiment=DoubleType(),
    date=StringType(),
)
WINDOWS_SCHEMA = schema_of(
    window_start=TimestampType(),
    window_end=TimestampType(),
    avg_sentiment=DoubleType(),
    date=DateType(),
)

PROMPTS_SCHEMA = schema_of(
    prompt_id=LongType(), system_prompt=StringType(), user_prompt=StringType()
)

# One file as written by the delivery service; `content` is expected to be JSON Lines.
ARCHIVE_FILES_SCHEMA = schema_of(
    file_id=LongType(),
    stream_name=StringType(),
    delivered_at=TimestampType(),
    content=StringType(),
)

# The call log of a bulk scoring run. Rows that share a `call_id` are duplicates.
MODEL_REPLIES_SCHEMA = schema_of(
    call_id=LongType(),
    post_id=StringType(),
    model_name=StringType(),
    requested_at=TimestampType(),
    completed_at=TimestampType(),
    choices=ArrayType(StringType()),
    error_code=StringType(),
    token_usage=schema_of(prompt_tokens=IntegerType(), completion_tokens=IntegerType()),
)
