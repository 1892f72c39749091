"""Tests for JSON validation, parsing and serialization. The malformed inputs are synthetic."""

import json

from pyspark.sql import functions as F

from pulsemart.functions.json_text import (
    is_valid_json,
    parse_if_valid,
    parse_variant,
    serialize_json,
    cast_variant,
)

DOCUMENT = '{"a": [1, {"b": "x\\"]}"}], "n": 2.5e0, "s": "é"}'
SCHEMA = "struct<n double, s string>"


def test_parses_only_fully_valid_json(spark):
    invalid = [DOCUMENT[:end] for end in range(len(DOCUMENT))]
    invalid += [
        DOCUMENT + suffix
        for suffix in (
            "x",
            ",",
            "]",
            "}",
            "]}",
            ",1",
            ',"b":2',
            DOCUMENT,
            f",{DOCUMENT}",
        )
    ]
    invalid += [
        None,
        " ",
        "{'n': 1}",
        '{"n": NaN}',
        '{"n": 01}',
        '{"n": 1,}',
        "{n: 1}",
        '{"other": "a\nb"}',
    ]
    invalid += [
        '{"n":5}],"x":[1',
        '1,"x":2',
        '1},"x":{"y":2',
        '1},"found":{"y":2',
        "1}}",
        "1],[2",
        '1,"x"]',
    ]
    valid = [
        DOCUMENT,
        f"\n {DOCUMENT}\t",
        json.dumps(json.loads(DOCUMENT), indent=2),
        "{}",
        "[]",
        "null",
        "7",
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in invalid + valid], "text string"
    )
    text = F.col("text")
    for is_parsed in (
        is_valid_json(text),
        parse_variant(text).isNotNull(),
        parse_if_valid(text, SCHEMA).isNotNull(),
    ):
        assert [row.text for row in texts_df.filter(is_parsed).collect()] == valid


def test_accepts_deeply_nested_unused_field(spark):
    text = F.lit('{"unused": ' + "[" * 20_000 + "]" * 20_000 + ', "n": 5}')
    assert spark.range(1).select(
        is_valid_json(text), parse_if_valid(text, SCHEMA)["value"]["n"]
    ).first() == (True, 5.0)


def test_type_mismatch_nulls_only_the_affected_value(spark):
    text = F.lit('[{"n": [1], "s": "kept"}, 7, null, {"n": 2, "N": 3}]')
    schema = f"array<{SCHEMA}>"
    parsed_cols = [
        parse_if_valid(text, schema)["value"],
        cast_variant(parse_variant(text), schema),
    ]
    for elements in spark.range(1).select(*parsed_cols).first():
        assert elements == [(None, "kept"), None, None, (2.0, None)]


def test_serialization_keeps_nulls_and_formats_nested_timestamps_as_iso(spark):
    value = F.expr(
        """named_struct('day', DATE '2025-06-20', 'none', int(NULL),
                                   'list', array(named_struct('at', TIMESTAMP_NTZ '2025-03-30 01:30:00.9')))"""
    )
    assert json.loads(spark.range(1).select(serialize_json(value)).first()[0]) == {
        "day": "2025-06-20",
        "none": None,
        "list": [{"at": "2025-03-30T01:30:00"}],
    }
