"""Strict JSON parsing and serialization on top of Spark's lenient `from_json` and `to_json`.

By default, `from_json` accepts single quotes and `+INF`, ignores content after the first value, reformats
numbers read as strings and parses the string "NaN" as a number, while `to_json` drops nulls and writes NaN
as a string. To parse strictly, every unquoted number is first converted to a sentinel-prefixed string, and
all fields are read as strings. This preserves each token's original text, and a type mismatch cannot fail
the whole record.

Parsing takes two steps. A `parse_...` function returns a raw result, which the caller evaluates once per
row. The matching `get_..._object` function then extracts the object, or null if the input was malformed.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from moodline.functions import ColumnOrName, as_column
from moodline.functions.scores import is_finite
from moodline.schemas import schema_of

JSON_WHITESPACE = " \t\r\n"

# Sentinels are randomized per process, so producers cannot inject them into a payload.
_SENTINEL_TOKEN = secrets.token_hex(12)
_SYNTAX_ERROR, _ITEMS, _END, _NUMBER = (
    f"_{name}_{_SENTINEL_TOKEN}" for name in ("error", "items", "end", "number")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _SYNTAX_ERROR,
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
# Captures everything up to the next number outside a string, then the number if it is a complete value. In
# Java, a greedy character class inside an atomic group is several times faster than a possessive one.
_NEXT_NUMBER = (
    r'\G((?>"[^"\\]*(?>\\.[^"\\]*)*+"|[^"\-0123456789NI]+)*+)'
    r"(NaN|-?Infinity|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
)


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object. Pass the result to `get_single_object`, then `extract_object_fields`."""
    return _parse_single_value(text, _to_string_schema(schema).add(_END, StringType()))


def parse_field_types(text: Column) -> Column:
    """Parse exactly one JSON object, for use with `get_single_object` and then `extract_field_types`.

    Every string literal is first prefixed with "s". The first character of each value then identifies its
    JSON type, which distinguishes "5" from 5.
    """
    return _parse_single_value(
        F.regexp_replace(text, _STRING_LITERAL, '"s$1"'),
        MapType(StringType(), StringType()),
    )


def get_single_object(parsed: Column) -> Column:
    """Return the parsed object, or null if it was malformed or followed by anything but whitespace."""
    items = parsed[_ITEMS]
    is_single_object = (
        parsed[_SYNTAX_ERROR].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_END].isNotNull()
    )
    return F.when(is_single_object, F.get(items, 0))


def parse_leading_object(text: Column, schema: StructType) -> Column:
    """Parse the leading JSON object, as JSON Lines readers do. Pass the result to `get_leading_object`."""
    return F.from_json(
        _mark_numbers(text),
        _to_string_schema(schema).add(_SYNTAX_ERROR, StringType()),
        _STRICT_JSON_OPTIONS,
    )


def get_leading_object(parsed: Column) -> Column:
    """Return the parsed object, or null if the input does not start with a complete object."""
    return F.when(parsed[_SYNTAX_ERROR].isNull(), parsed)


def extract_object_fields(record: Column, schema: StructType) -> dict[str, Column]:
    """Return the fields of a parsed object, cast to their schema types and keyed by name.

    A string field holds the JSON text of any non-string value, with numbers in their original format. A
    numeric field is null unless the value was an unquoted number, which includes NaN and +/-Infinity.
    """
    return {
        field.name: _cast_field(record[field.name], field.dataType) for field in schema
    }


def extract_field_types(entries: Column) -> Column:
    """Return an array of (field_name, json_type) from the map entries of an object with prefixed strings.

    For duplicate keys, the last value is used.
    """
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, index + 2, F.size(entries)), entry["key"]
        )

    def to_field_type(entry: Column) -> Column:
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(
            name.alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(entries)
    deduplicated = F.when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    return F.transform(deduplicated, to_field_type)


def to_payload(schema: StructType) -> Column:
    """Serialize the schema's columns as single-line JSON, keeping nulls and leaving NaN and infinities unquoted."""
    payload = F.to_json(
        F.struct(*schema.names), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    double_columns = [field.name for field in schema if _is_double(field.dataType)]
    if not double_columns:
        return payload
    # Quotes inside string values are escaped, so this pattern can only match an actual field.
    names_pattern = "|".join(rf"\Q{name}\E" for name in double_columns)
    unquoted = F.regexp_replace(
        payload, f'([{{,]"(?:{names_pattern})":)"(NaN|-?Infinity)"', "$1$2"
    )
    any_non_finite = F.array_contains(
        F.array(*(is_finite(name) for name in double_columns)), False
    )
    return F.when(any_non_finite, unquoted).otherwise(payload)


def remove_line_breaks(valid_json: Column) -> Column:
    """Remove line breaks from valid JSON. They can only occur between tokens, so values are unaffected."""
    return F.replace(
        F.replace(valid_json, F.lit("\n"), F.lit("")), F.lit("\r"), F.lit("")
    )


def _parse_single_value(text: Column, value_type: DataType) -> Column:
    """Parse the text as an array element followed by an end sentinel, so trailing content can be detected."""
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS}":['), _mark_numbers(text), F.lit(f',{{"{_END}":""}}]}}')
    )
    wrapper_schema = schema_of(
        **{_ITEMS: ArrayType(value_type), _SYNTAX_ERROR: StringType()}
    )
    return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_double(data_type: DataType) -> bool:
    return isinstance(data_type, DoubleType)


def _to_string_schema(schema: StructType) -> StructType:
    return schema_of(**dict.fromkeys(schema.names, StringType()))


def _mark_numbers(text: Column) -> Column:
    """Quote numbers with a sentinel prefix. Stops at the first invalid token, which the parser then rejects."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER}$2"')


def _cast_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return F.when(
            value.startswith(_NUMBER),
            F.substr(value, F.lit(len(_NUMBER) + 1)).try_cast(data_type),
        )
    unmarked = F.regexp_replace(value, f'^{_NUMBER}|"{_NUMBER}([^"]*)"', "$1")
    text = F.when(value.contains(_NUMBER), unmarked).otherwise(value)
    is_nested = isinstance(data_type, ArrayType | MapType | StructType)
    return F.from_json(text, data_type) if is_nested else text.try_cast(data_type)


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
