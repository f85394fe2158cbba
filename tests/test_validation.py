"""Raw records are converted or rejected exactly as the schema specifies. The corrupt records here are synthetic."""

import json
from decimal import Decimal

import pytest

from playmart.audits.json_shapes import infer_key_types
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA, Field
from playmart.sources import jsonpaths
from playmart.sources.validation import validate_records
from tests.building import make_raw_records_df, collect_sorted

VALID_RECORDS = {
    '{"userId": "39"}': {"user_id": 39},
    '{"userId": ""}': {},
    '{"userid": 5, "extra": 1}': {},
    '{"location": "", "song": null}': {"location": ""},
    '{"registration": 1540919166796.0}': {"registration": 1540919166796},
    '{"ts": 1.604220456864E12}': {"ts": 1604220456864},
    '{"sessionId": 9.007199254740993e15}': {"session_id": 9007199254740993},
    '{"userId": -9223372036854775808}': {"user_id": -(2**63)},
    '{"status": 2.5, "itemInSession": "-2.5"}': {"status": 3, "item_in_session": -3},
    '{"status": 32767.4}': {"status": 32767},
    '{"length": 200.0000005}': {"length": Decimal("200.000001")},
    '{"length": 200.00000049999999999999}': {"length": Decimal(200)},
    f'{{"status": 0.4{"9" * 40}, "length": 1.0000004{"9" * 40}}}': {
        "status": 0,
        "length": 1,
    },
    '{"length": "0e999999", "ts": "1e-999999999"}': {"length": 0, "ts": 0},
    '{"song": 1.50, "artist": 1e3, "page": true}': {
        "song": "1.50",
        "artist": "1e3",
        "page": "true",
    },
    '{"song": "7 \\"x\\" 1.0", "artist": [1, "a"]}': {
        "song": '7 "x" 1.0',
        "artist": '[1,"a"]',
    },
    '{"song": [1e999], "artist": {"a": [-0.10, "2"]}}': {
        "song": "[1e999]",
        "artist": '{"a":[-0.10,"2"]}',
    },
    f'{{"song": {"7" * 1100}, "status": 1.{"0" * 1100}, "ts": 5}}': {
        "song": "7" * 1100,
        "status": 1,
        "ts": 5,
    },
    '{"level": "\\u00e9\\u00e9\\u00e9\\ud83c\\udfb5"}': {"level": "ééé\U0001f3b5"},
    ' \r\n{\r\n "so\\u006eg": "null"\r\n}\r\n': {"song": "null"},
}
INVALID_RECORDS = {
    '{"userId": "abc"}': [("user_id", "invalid_value", "abc")],
    '{"userId": " 5"}': [("user_id", "invalid_value", " 5")],
    '{"userId": "5\\n"}': [("user_id", "invalid_value", "5\n")],
    '{"userId": "+5"}': [("user_id", "invalid_value", "+5")],
    '{"userId": "05"}': [("user_id", "invalid_value", "05")],
    '{"userId": 9223372036854775808}': [
        ("user_id", "invalid_value", "9223372036854775808")
    ],
    '{"status": 32767.5}': [("status", "invalid_value", "32767.5")],
    '{"status": true}': [("status", "invalid_value", "true")],
    '{"length": 9999.9999995}': [("length", "invalid_value", "9999.9999995")],
    '{"length": "NaN"}': [("length", "invalid_value", "NaN")],
    '{"ts": 1e999999999}': [("ts", "invalid_value", "1e999999999")],
    '{"level": "éééééé"}': [("level", "too_long", "éééééé")],
    '{"gender": "MF", "ts": []}': [
        ("gender", "too_long", "MF"),
        ("ts", "invalid_value", "[]"),
    ],
}
INVALID_JSON_RECORDS = [
    "{cut",
    "{} {}",
    "{},{}",
    "{}] x",
    "{'a': 1}",
    '{"a": NaN}',
    "\f",
]
MALFORMED_RECORDS = [*INVALID_JSON_RECORDS, "null", "[{}]", '"{}"', '{"a": 1, "a": 1}']
BLANK_RECORDS = ["", " \t\r\n"]


@pytest.fixture(scope="module")
def checked(spark):
    raw_df = make_raw_records_df(
        spark, [*VALID_RECORDS, *INVALID_RECORDS, *MALFORMED_RECORDS, *BLANK_RECORDS]
    )
    return {
        row.raw_record: row for row in validate_records(raw_df, EVENT_SCHEMA).collect()
    }


@pytest.mark.parametrize("record", VALID_RECORDS, ids=lambda record: record[:80])
def test_valid_record_is_converted(checked, record):
    row = checked[record]
    assert (row.verdict, row.faults) == ("accepted", None)
    assert {
        name: row[name] for name in EVENT_SCHEMA.names if row[name] is not None
    } == VALID_RECORDS[record]


@pytest.mark.parametrize("record", INVALID_RECORDS)
def test_every_invalid_value_is_reported(checked, record):
    assert checked[record].verdict == "rejected"
    assert checked[record].faults == INVALID_RECORDS[record]


@pytest.mark.parametrize("record", MALFORMED_RECORDS)
def test_record_is_malformed_unless_single_valid_json_object(checked, record):
    assert checked[record].faults == [(None, "malformed_json", None)]


@pytest.mark.parametrize("record", BLANK_RECORDS)
def test_blank_record_is_skipped(checked, record):
    assert checked[record].verdict == "blank"


def test_long_string_is_not_truncated(spark):
    title = '9 "\\' * 200_000
    [row] = validate_records(
        make_raw_records_df(spark, [json.dumps({"title": title, "year": 1999})]),
        SONG_SCHEMA,
    ).collect()
    assert (row.title, row.year) == (title, 1999)


def test_json_paths_map_to_columns_by_position(spark):
    raw_df = make_raw_records_df(
        spark, ['{"a": {"b.c": [5, {"d\\\\": "x"}]}, "A": null}', "not json"]
    )
    paths = [
        "$.a['b.c'][1]['d\\']",
        "$['a']['b.c'][0]",
        "$.A",
        "$.a.b.c",
        "$.a[0]",
        "a",
        "$.a[",
        None,
    ]
    fields = [Field(f"column_{i}") for i in range(len(paths))]
    assert collect_sorted(jsonpaths.project_fields(raw_df, fields, paths)) == [
        ("a.json", 0, "x", "5", *[None] * 6)
    ]


def test_json_paths_are_case_sensitive_and_can_repeat(spark):
    fields = [Field("one"), Field("two", "int"), Field("three", "decimal(10,6)")]
    projected_df = jsonpaths.project_fields(
        make_raw_records_df(spark, ['{"id": 1.50, "ID": 2}']),
        fields,
        ["$.id", "$['ID']", "$.id"],
    )
    assert collect_sorted(projected_df) == [("a.json", 0, "1.50", 2, Decimal("1.5"))]


@pytest.mark.parametrize(
    "paths", [SONG_SCHEMA.default_paths[1:], ["title", *SONG_SCHEMA.default_paths[1:]]]
)
def test_invalid_json_path_list_is_rejected(spark, paths):
    with pytest.raises(ValueError, match="JSON paths"):
        validate_records(make_raw_records_df(spark, []), SONG_SCHEMA, paths)


def test_type_inference_uses_numeric_literal_format(spark):
    record = f'{{"whole": 5.0, "power": 1e2, "big": {10**25}, "huge": {10**50}, "big_whole": {10**25}.0, "none": null}}'
    inferred_types = infer_key_types(
        {"log": make_raw_records_df(spark, [record])}
    ).select("json_key", "inferred_type")
    assert dict(inferred_types.collect()) == {
        "whole": "fraction",
        "power": "fraction",
        "big": "integer",
        "huge": "integer",
        "big_whole": "fraction",
        "none": "string",
    }
