"""Tests for strict JSON parsing and lossless editing. All malformed records are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.custom.json_records import parse_json_object
from eventlens.functions import json_text
from eventlens.jobs.contacts import with_incremented_tel
from tests.support import create_dataframe, physical_plan, rows_of

INVALID_JSON = [
    None,
    "",
    '{"a": "x"',
    '{"a": "x"} trailing',
    '{"a": "x"}]',
    '{"a": "x"}, {"a": "y"}',
    '{"a": "x",}',
    "{'a': 'x'}",
    '{a: "x"}',
    '{"a": "x", "b": NaN}',
    '{"a": "x", "b": 01}',
    '{"a": "x", "b": "raw\ttab"}',
    '{"a": "x", "b": "\\q"}',
    '{"a": "x" /* comment */}',
    '\ufeff{"a": "x"}',
]
NON_OBJECT_JSON = ['[{"a": "x"}]', '"a"', "null", "5"]

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
MEMBER_NAMES = st.text() | st.just("tel")
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | FINITE_FLOATS | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(MEMBER_NAMES, inner, max_size=3),
    max_leaves=6,
)


def read(spark, texts, **fields):
    """Return a mapping from each JSON string to its extracted field values."""
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return {
        row[0]: row[1:]
        for row in rows_of(json_text.with_json_fields(df, "text", **fields))
    }


def test_invalid_and_non_object_json_yield_null_fields(spark):
    actual = read(
        spark,
        INVALID_JSON + NON_OBJECT_JSON,
        a=json_text.text_at("$.a"),
        ok=json_text.is_object(),
    )
    assert set(actual.values()) == {(None, False)}
    assert all(
        parse_json_object(text) is None for text in INVALID_JSON + NON_OBJECT_JSON
    )


def test_text_at_preserves_scalar_text_and_returns_null_for_containers(spark):
    literals = ["1.50", "1e3", "-0", "0", "12", "1E+400", "9" * 60, "true"]
    cases = {literal: literal for literal in literals} | {
        '""': "",
        '" \\u00e9\\n\\"|1 "': ' é\n"|1 ',
        '"{\\"b\\": 1}"': '{"b": 1}',
        "null": None,
        "{}": None,
        "[1]": None,
    }
    texts = {
        f' {{"A": 7, "n": "2|", "a": {{"b": {literal}}}}}\n': expected
        for literal, expected in cases.items()
    }
    actual = read(spark, texts, b=json_text.text_at("$.a.b"))
    assert actual == {text: (expected,) for text, expected in texts.items()}


def test_typed_fields_accept_only_matching_json_types(spark):
    expected = {
        '{"a": 7}': (None, 7, None, False),
        '{"a": "7"}': ("7", None, None, False),
        '{"a": 7.0}': (None, None, None, False),
        '{"a": 2147483648}': (None, None, None, False),
        '{"a": true}': (None, None, True, False),
        '{"a": null}': (None, None, None, True),
        '{"b": 1}': (None, None, None, True),
        '{"a": 1, "a": 2}': (None, 2, None, False),
    }
    fields = {
        "string": json_text.string_at("$.a"),
        "integer": json_text.integer_at("$.a", "int"),
        "flag": json_text.boolean_at("$.a"),
        "missing": json_text.is_missing_at("$.a"),
    }
    assert read(spark, expected, **fields) == expected


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark):
    df = spark.range(5).select(F.col("id").cast("string").alias("text"))
    parsed_df = json_text.with_json_fields(
        df, "text", a=json_text.string_at("$.a"), b=json_text.integer_at("$.b")
    )
    assert physical_plan(parsed_df.where("a = 'x' AND b > 1")).count("parseJson") == 1


def edited(spark, texts):
    df = create_dataframe(
        spark, [(seq, seq, text) for seq, text in enumerate(texts)], "contacts"
    )
    return [
        text
        for _, text in sorted(rows_of(with_incremented_tel(df).select("seq", "edited")))
    ]


def test_edit_updates_only_top_level_field(spark):
    cases = {
        '{"x": 1.50, "tel" : -1}': '{"x": 1.50, "tel":0}',
        '{"a": {"tel": 5.0}, "tel": 1, "z": ["tel", "|", 1e400]}': (
            '{"a":{"tel":5.0},"tel":2,"z":["tel","|",1e400]}'
        ),
        '{"a": {"tel": 5}, "t\\u0065l": 1}': '{"a":{"tel":5},"tel":2}',
        '{"a\\"tel": 5, "tel": 1}': '{"a\\"tel":5,"tel":2}',
        '{"tel": 9223372036854775807}': None,
        '{"tel": "1"}': None,
        '{"a": {"tel": 1}}': None,
    }
    assert edited(spark, cases) == list(cases.values())


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.text(), JSON_VALUES, max_size=3), min_size=15, max_size=15
    ),
    st.booleans(),
)
def test_edit_preserves_all_other_values(spark, records, ensure_ascii):
    records = [{**record, "inner": {"tel": 3}, "tel": 41} for record in records]
    results = edited(
        spark, [json.dumps(record, ensure_ascii=ensure_ascii) for record in records]
    )
    for record, result in zip(records, results, strict=True):
        expected = json.dumps({**record, "tel": 42}, sort_keys=True)
        assert json.dumps(json.loads(result), sort_keys=True) == expected
