"""Recover JSON records concatenated on a single line, where JSON readers parse only the first."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType

from moodline.functions.payloads import JSON_WHITESPACE, remove_line_breaks
from moodline.plans.workspace import materialize
from moodline.schemas import schema_of
from moodline.sources.catalog import data_folder, rejected_folder

# `split_json_objects` runs in Python workers. Pickle by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FRAGMENTS_TYPE = ArrayType(schema_of(position=IntegerType(), data=StringType()))
_NOT_SPACE = re.compile(f"[^{JSON_WHITESPACE}]")


def split_json_objects(content: str) -> Iterator[tuple[int | None, str]]:
    """Yield `(position, text)` per JSON object (1-based), and `(None, text)` for a line's unparsed remainder."""
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
    position = 0
    for line in content.split("\n"):
        end = 0
        while next_value := _NOT_SPACE.search(line, end):
            start = next_value.start()
            try:
                value, end = decode(line, start)
            except (ValueError, RecursionError):
                value = None
            if not isinstance(value, dict):
                yield None, line[start:]
                break
            position += 1
            yield position, line[start:end]


def extract_file_fragments(files: DataFrame) -> DataFrame:
    """Explode landed files into one row per JSON object or unparsed fragment (null `position`), with no shuffle.

    Uses a UDF because object boundaries depend on nesting and quoting, and no built-in function exposes them.
    """
    arrow_type = to_arrow_type(_FRAGMENTS_TYPE)

    @F.arrow_udf(_FRAGMENTS_TYPE)
    def split(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(split_json_objects(content or ""))
                for content in contents.to_pylist()
            ],
            arrow_type,
        )

    return files.select(
        "file_id", "stream_name", F.inline(split(F.make_valid_utf8("content")))
    )


def get_recovered_records(fragments: DataFrame) -> DataFrame:
    """Return each recovered object as a single `line`, otherwise unchanged, with its `stream_name`."""
    recovered = fragments.where(F.col("position").isNotNull())
    return recovered.select(
        "stream_name", remove_line_breaks(F.col("data")).alias("line")
    )


def get_unparsed_fragments(fragments: DataFrame) -> DataFrame:
    """Return text that did not parse as a JSON object as `leftover`, with its source file and stream."""
    unparsed = fragments.where(F.col("position").isNull())
    return unparsed.select("file_id", "stream_name", F.col("data").alias("leftover"))


def repair_framing(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite landed files as valid JSON Lines and return the recovered objects.

    Writes objects unchanged to `data/stream_name=...`, and unparsed text with its `file_id` to `rejected/`.
    """
    fragments = materialize(extract_file_fragments(files))
    get_recovered_records(fragments).write.partitionBy("stream_name").text(
        data_folder(folder)
    )
    get_unparsed_fragments(fragments).write.parquet(rejected_folder(folder))
    return fragments.where(F.col("position").isNotNull())
