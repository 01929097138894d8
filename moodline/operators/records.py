"""Metadata, encoding, decoding and validation for post records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions import ColumnOrName, as_column
from moodline.functions.payloads import (
    extract_field_types,
    extract_object_fields,
    parse_field_types,
    parse_single_object,
    get_single_object,
    to_payload,
    decode_utf8,
)
from moodline.functions.times import format_created
from moodline.plans.columns import with_once
from moodline.schemas import only


def add_post_metadata(
    texts: DataFrame,
    text: ColumnOrName = "text",
    id: ColumnOrName | None = None,
    clock: ColumnOrName | None = None,
) -> DataFrame:
    """Convert texts to raw posts by adding an `id` and a creation `timestamp`.

    These default to a random UUID and the current time, so materialize the result before reusing it.
    """
    return texts.withColumns(
        {
            "id": F.expr("uuid()") if id is None else as_column(id).cast("string"),
            "timestamp": format_created(
                F.current_timestamp() if clock is None else clock
            ),
            "text": as_column(text),
        }
    )


def encode_records(
    posts: DataFrame, key_col: str = "id", headers: Sequence[str] = ()
) -> DataFrame:
    """Encode posts as envelopes with `key_col` as the partition key.

    The `headers` columns pass through, and all other columns are serialized as JSON into `data`.
    """
    payload_schema = only(
        posts.schema, *(name for name in posts.columns if name not in headers)
    )
    return posts.select(
        *headers,
        F.col(key_col).cast("string").alias("partition_key"),
        to_payload(payload_schema).cast("binary").alias("data"),
    )


def decode_records(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Parse `data` into the schema's fields, setting `malformed` if it is not a single UTF-8 JSON object.

    Missing fields are null, as are all fields of a malformed record. Unknown fields are dropped.
    """
    record = F.col("_record")
    return (
        with_once(
            envelopes, "_record", parse_single_object(decode_utf8("data"), schema)
        )
        .withColumn("_record", get_single_object(record))
        .withColumns(
            {**extract_object_fields(record, schema), "malformed": record.isNull()}
        )
        .drop("_record")
    )


def explode_fields(envelopes: DataFrame) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field, with `field_name` and `json_type`."""
    return (
        with_once(envelopes, "_entries", parse_field_types(decode_utf8("data")))
        .withColumn("_entries", F.map_entries(get_single_object(F.col("_entries"))))
        .select(*envelopes.columns, F.inline(extract_field_types(F.col("_entries"))))
    )


def reject_reason() -> Column:
    """Return the reason a decoded record cannot be scored, or null if it can. Empty ids and texts are valid."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("id").isNull(), "missing_id")
        .when(F.col("text").isNull(), "missing_text")
    )


def is_scorable() -> Column:
    """Return a predicate that is true when both `id` and `text` are non-null."""
    return F.col("id").isNotNull() & F.col("text").isNotNull()


def split_valid_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into scorable records and rejected records with a `reject_reason`.

    Accepts decoded records or stored posts. Stored posts are never treated as malformed.
    """
    if "malformed" not in records.columns:
        records = records.withColumn("malformed", F.lit(False))
    rejected = records.filter(~is_scorable()).withColumn(
        "reject_reason", reject_reason()
    )
    return records.filter(is_scorable()).drop("malformed"), rejected.drop("malformed")
