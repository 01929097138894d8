"""Test post encoding, decoding and validation. Malformed and wrongly typed payloads are synthetic."""

import json
import math
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodline.archive.ingest import load_json_lines
from moodline.operators.records import (
    decode_records,
    encode_records,
    explode_fields,
    split_valid_records,
    add_post_metadata,
)
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    make_envelope_df,
    make_df,
    rows,
    read_stored_lines,
)

INVALID_JSON_NUMBERS = [
    "+INF",
    "-INF",
    "INF",
    "+Infinity",
    "-NaN",
    "+1",
    "01",
    "1.",
    ".5",
    "1e",
    "1 2",
]

# Synthetic valid and invalid payloads, each paired with its expected rejection reason (None if valid).
REJECTION_REASON_CASES = [
    ('{"id":"a","timestamp":"2024-01-01T00:00:00","text":"ok"}', None),
    ('{"id":"","text":""}', None),
    ('{"id":7,"text":5}', None),
    ('\n {"id":"c",\r\n"text":"ok","lang":{"a":1,"a":2}} \n', None),
    ('{"id":"a","text":"ok","_corrupt_record":"x"}', None),
    ('{"id":"e",', "malformed"),
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ('"ping"', "malformed"),
    ('[{"id":"f","text":"ok"}]', "malformed"),
    (b'{"id":"a","text":"\xff"}', "malformed"),
    ("{'id':'a','text':'ok'}", "malformed"),
    ('{"id":"a","text":"ok",}', "malformed"),
    ('{"id":"a","text":"line\n, "x":1}', "malformed"),
    ('{"id":"a","text":"ok","other":"\\q"}', "malformed"),
    ('{"id":"a","text":"ok"} and more', "malformed"),
    ('{"id":"a","text":"ok"}{"id":"b","text":"ok"}', "malformed"),
    ('{"id":"a","text":"ok"},{"id":"b","text":"ok"}', "malformed"),
    ('{"id":"a","text":"ok"},null]}', "malformed"),
    ('{"id":"a","text":"ok"}],"more":[1', "malformed"),
    ('{"id":"b","text":"t"},{"_moodline_end":""}]} junk', "malformed"),
    *(
        (f'{{"id":"a","text":"ok","n":{number}}}', "malformed")
        for number in INVALID_JSON_NUMBERS
    ),
    ('{"id":"a","text":"ok",1:2}', "malformed"),
    ('{"id":"+INF","text":"-INF \\" +Infinity"}', None),
    ("{}", "missing_id"),
    ('{"ID":"a","text":"ok","client":{"id":"b"}}', "missing_id"),
    ('{"id":"a","id":null,"text":"ok"}', "missing_id"),
    ('{"id":"g"}', "missing_text"),
    ('{"id":"h","text":null}', "missing_text"),
]


def test_each_record_is_valid_or_rejected_with_first_matching_reason(spark):
    envelopes_df = make_envelope_df(
        spark, [payload for payload, _ in REJECTION_REASON_CASES]
    )
    valid_df, rejected_df = split_valid_records(
        decode_records(envelopes_df, RAW_SCHEMA)
    )
    outcomes = [(seq_num, None) for (seq_num,) in rows(valid_df, "sequence_number")]
    outcomes += rows(rejected_df, "sequence_number", "reject_reason")
    assert sorted(outcomes) == [
        (seq_num, reason) for seq_num, (_, reason) in enumerate(REJECTION_REASON_CASES)
    ]
    assert set(
        rows(rejected_df.filter("reject_reason = 'malformed'"), *RAW_SCHEMA.names)
    ) == {(None, None, None)}


def test_string_fields_decode_non_string_values_as_json_text(spark):
    payloads = [
        '{"id":17984100021419}',
        '{"id":true}',
        '{"id":[1,"b"]}',
        '{"id":"first","id":"last"}',
    ]
    ids = rows(
        decode_records(make_envelope_df(spark, payloads), RAW_SCHEMA).orderBy(
            "sequence_number"
        ),
        "id",
    )
    assert ids == [("17984100021419",), ("true",), ('[1,"b"]',), ("last",)]


def test_string_fields_preserve_numeric_literals_verbatim(spark):
    literals = [
        "NaN",
        "-Infinity",
        "1e3",
        "-0",
        "1.50",
        "12345678901234567890.5",
        '[1E+2,{"a":NaN},"3"]',
    ]
    decoded_df = decode_records(
        make_envelope_df(spark, [f'{{"id": {value} }}' for value in literals]),
        RAW_SCHEMA,
    )
    assert [
        id for (id,) in rows(decoded_df.orderBy("sequence_number"), "id")
    ] == literals


def test_every_json_line_is_loaded_or_quarantined(spark, tmp_path):
    valid_lines = [
        '{"id":1e3,"sentiment":{"x":1,"x":2}}',
        '{"id":"b","sentiment":-0.0} +INF',
    ]
    malformed_lines = [
        f'{{"id":"c","sentiment":{number}}}' for number in INVALID_JSON_NUMBERS
    ]
    (tmp_path / "landed.json").write_text("\n".join(valid_lines + malformed_lines))
    loaded_df = load_json_lines(
        spark, str(tmp_path / "landed.json"), SCORED_SCHEMA, str(tmp_path / "rejected")
    )
    assert (
        repr(sorted(rows(loaded_df, "id", "sentiment")))
        == "[('1e3', None), ('b', -0.0)]"
    )
    assert read_stored_lines(tmp_path / "rejected") == sorted(malformed_lines)


def test_only_unquoted_numbers_decode_as_scores(spark):
    expected = {
        "7": 7.0,
        "-0.1": -0.1,
        "1e1": 10.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        '"7.5"': None,
        '"NaN"': None,
        "true": None,
        "[1]": None,
        "null": None,
        '{"x":1,"x":2}': None,
        "1e999": math.inf,
        '1,"sentiment":"high"': None,
    }
    payloads = [
        f'{{"sentiment":{value},"id":{json.dumps(value)}}}' for value in expected
    ]
    decoded_df = decode_records(make_envelope_df(spark, payloads), SCORED_SCHEMA)
    assert_same_rows(rows(decoded_df, "id", "sentiment"), expected.items(), tolerance=0)


def test_explode_fields_reports_json_type_of_last_value_per_key(spark):
    payloads = [
        r'{"a":1,"a":"5","A":NaN,"":null,"q\"":[],"o":{"a":true},"b":false}',
        '{"a":1} {}',
        "[{}]",
    ]
    expected = {
        "a": "string",
        "A": "number",
        "": "null",
        'q"': "array",
        "o": "object",
        "b": "boolean",
    }
    fields_df = explode_fields(make_envelope_df(spark, payloads))
    assert_same_rows(rows(fields_df, "field_name", "json_type"), expected.items())


optional_text = (
    st.none()
    | st.text()
    | st.sampled_from([',"sentiment":"NaN"', "\\", "\u2028\r\n\x00"])
)
scored_posts = st.tuples(
    st.text(), optional_text, optional_text, st.none() | st.floats(), optional_text
)


@settings(max_examples=15, deadline=None, database=None)
@given(posts=st.lists(scored_posts, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, posts):
    envelopes_df = encode_records(make_df(spark, posts, SCORED_SCHEMA))
    decoded_rows = rows(
        decode_records(envelopes_df, SCORED_SCHEMA),
        "partition_key",
        "data",
        *SCORED_SCHEMA.names,
    )
    assert_same_rows([row[2:] for row in decoded_rows], posts, tolerance=0)
    assert_same_rows(
        [tuple(json.loads(data).values()) for _, data, *_ in decoded_rows],
        posts,
        tolerance=0,
    )
    assert all(key == id and b"\n" not in data for key, data, id, *_ in decoded_rows)


def test_headers_are_excluded_from_payload(spark):
    posts_df = make_df(spark, [(5, 7, None)], "origin long, id int, text string")
    envelopes_df = encode_records(posts_df, headers=["origin"])
    assert rows(envelopes_df) == [(5, "7", b'{"id":7,"text":null}')]


def test_add_post_metadata_assigns_unique_uuid4_to_duplicate_texts(spark):
    ids = [
        id
        for (id,) in rows(
            add_post_metadata(spark.range(500).withColumn("text", F.lit("same"))), "id"
        )
    ]
    assert len(set(ids)) == 500
    assert all(str(uuid.UUID(id)) == id and uuid.UUID(id).version == 4 for id in ids)


def test_add_post_metadata_uses_provided_id_and_timestamp_columns(spark):
    texts_df = make_df(
        spark, [(1, "hello", at(3.25))], "key long, body string, written timestamp"
    )
    posts_df = add_post_metadata(texts_df, text="body", id="key", clock="written")
    assert rows(posts_df, *RAW_SCHEMA.names) == [
        ("1", "2024-01-01T00:00:03.250000", "hello")
    ]
