"""Tests for JSON Lines parsing. All malformed input is synthetic."""

import json
import math
import random

import pytest
from pyspark.errors import PySparkException

from stridelake.reports.quality import detect_schema_drift
from stridelake.sources.records import classify_lines, read_records
from stridelake.sources.schemas import (
    ACCELEROMETER,
    CUSTOMER,
    LINES_SCHEMA,
    STEP_TRAINER,
)
from tests.support import assert_same_rows, make_df, physical_plan

MALFORMED_JSON_LINES = [
    *("null", "7", '"{}"', "[]", '[{"x":1}]', "text", '{"x":1', '{"x":"1}', '﻿{"x":1}'),
    *(
        '{"x":1} x',
        '{"x":1}{"x":2}',
        '{"x":1},{"x":2}',
        '{"x":1}}',
        '{"x":1},',
        '{"x":1}//',
    ),
    *('{"x":1}]', '{"x":1},0]', '{"x":1},"entries":{"x":2}', 'null,"entries":{"x":2}'),
    *(
        "{'x':1}",
        "{x:1}",
        '{"x":1,}',
        '{"x":[1,]}',
        '{"x":NaN}',
        '{"x":Infinity}',
        '{"x":tru}',
    ),
    *('{"x":01}', '{"x":+1}', '{"x":1.}', '{"x":.5}', '{"a":{"b":01},"x":1}'),
    *('{"user":"\\q"}', '{"user":"\\q,"x":1}', '{"other":"\\q"}', '{"user":"a\tb"}'),
]


def make_lines_df(spark, raw_lines):
    return make_df(
        spark, [("f", i, 0, text) for i, text in enumerate(raw_lines)], LINES_SCHEMA
    )


def parse_column_values(spark, source, column, key, values, **options):
    """Parse each raw JSON value under ``key`` and map it to the resulting ``column`` value."""
    lines_df = make_lines_df(spark, [f'{{"{key}":{value}}}' for value in values])
    records_df = read_records(lines_df, source, keep=["line_no"], **options)
    return {values[row.line_no]: row[column] for row in records_df.collect()}


def is_strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_malformed_lines_produce_no_records_or_schema_drift(spark):
    lines_df = make_lines_df(spark, MALFORMED_JSON_LINES)
    assert read_records(lines_df, ACCELEROMETER, keep=["raw_line"]).collect() == []
    assert detect_schema_drift({ACCELEROMETER: lines_df}).collect() == []


def test_read_records_matches_strict_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    valid_lines = [
        '{"user":"a\\"}","x":-1.5e3}',
        ' {"m":{"t":[1,{},"b"]},"y":null} ',
        '{"z":true}',
    ]
    fuzzed_lines = []
    for _ in range(20_000):
        text = rng.choice(valid_lines)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            char = rng.choice([*'{}[]",:\\ \t0e.-x', ""])
            text = text[:pos] + char + text[pos + rng.choice([0, 1]) :]
        fuzzed_lines.append(text)
    records_df = read_records(
        make_lines_df(spark, fuzzed_lines), ACCELEROMETER, keep=["raw_line"]
    )
    expected = set(filter(is_strict_object, fuzzed_lines))
    assert len(expected) > 300
    assert {row.raw_line for row in records_df.collect()} == expected


@pytest.mark.parametrize(
    ("source", "column", "key", "expected"),
    [
        (
            ACCELEROMETER,
            "timestamp_ms",
            "timestamp",
            {"7": 7, '"7"': 7, "-0": 0, '"\\u0037"': 7, str(-(2**63)): -(2**63)}
            | dict.fromkeys(
                [str(2**63), "7.0", "7e0", '"07"', '" 7"', '"7\\n"', '"+7"', '""']
            )
            | dict.fromkeys(["true", "[7]", '{"value":7}', "null"]),
        ),
        (
            STEP_TRAINER,
            "distancefromobject",
            "distanceFromObject",
            {str(2**31 - 1): 2**31 - 1, '"-1"': -1, str(2**31): None},
        ),
        (
            ACCELEROMETER,
            "x",
            "x",
            {
                "1": 1.0,
                '"-2.5e-3"': -0.0025,
                "0.30000000000000004": 0.1 + 0.2,
                "1e999": math.inf,
            }
            | {'-1e999,"inner":{}': -math.inf, '12345678.9,"inner":{"x":2}': 12345678.9}
            | dict.fromkeys(['"NaN"', '"Infinity"', '"1d"', '"0x1p3"', '".5"', '"n/a"'])
            | {'"\\"Infinity\\""': None},
        ),
        (
            CUSTOMER,
            "phone",
            "phone",
            {
                '" A\\u00e9\\n"': " Aé\n",
                '""': "",
                "555": "555",
                "true": "true",
                "null": None,
            }
            | {'"null"': "null", '{"a": [1, "b c"]}': '{"a":[1,"b c"]}'}
            | {
                text: text
                for text in ["5551234567.0", "1.10", "1e3", "-0", '{"phone":1}']
            }
            | {'"\\"phone\\":1,"': '"phone":1,'}
            | {text: text for text in ["1e400", '[1.50,{"a":-0},"1.50",1E+2]']}
            | {
                '"\\"Infinity\\""': '"Infinity"',
                '"[1.50, 2]"': "[1.50, 2]",
                '"0"': "0",
            },
        ),
    ],
)
def test_values_are_cast_to_column_type_or_null(spark, source, column, key, expected):
    assert parse_column_values(spark, source, column, key, list(expected)) == expected


def test_nested_key_with_same_name_is_ignored(spark):
    phone_by_line = {
        '{"extra":{"phone":1.50},"phone":"1.5"}': "1.5",
        '{"extra":{"phone":2},"phone":5551234567.0}': "5551234567.0",
        '{"note":"\\"phone\\":1.0","\\u0070hone":1.00}': "1.00",
    }
    records_df = read_records(
        make_lines_df(spark, phone_by_line), CUSTOMER, keep=["raw_line"]
    )
    assert dict(records_df.select("raw_line", "phone").collect()) == phone_by_line


def test_numeric_column_can_be_read_as_text(spark):
    column = "sharewithresearchasofdate"
    expected = {"0": "0", '""': "", '" "': " ", "null": None}
    expected["[ 1700000000000.0 ]"] = "[1700000000000.0]"
    key = "shareWithResearchAsOfDate"
    assert (
        parse_column_values(
            spark, CUSTOMER, column, key, list(expected), as_text=[column]
        )
        == expected
    )


def test_classify_lines_assigns_first_matching_status(spark):
    expected = {
        "": "blank",
        " \t": "blank",
        " ": "malformed",
        '{"x":"n/a"': "malformed",
        "{}": "no_known_key",
        '{"User":"a","inner":{"x":1}}': "no_known_key",
        '{"x":" "}': "unfit_value",
        '{"user":"a","timestamp":1.5}': "unfit_value",
        '{"x":null}': "ok",
        '{"\\u0078":null}': "ok",
        '{"x":"","user":[],"_error":"x"}': "ok",
    }
    classified_df = classify_lines(make_lines_df(spark, expected), ACCELEROMETER)
    assert dict(classified_df.select("raw_line", "status").collect()) == expected


def test_fail_fast_raises_on_malformed_lines_but_skips_blank_lines(spark):
    assert (
        read_records(
            make_lines_df(spark, ["{}", " "]), CUSTOMER, fail_fast=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="not one JSON object"):
        read_records(
            make_lines_df(spark, ["{}", "{"]), CUSTOMER, fail_fast=True
        ).count()


def test_schema_drift_distinguishes_types_and_counts_duplicate_keys_once(spark):
    raw_lines = [
        '{"x":1,"x":2,"n":{"x":1,"x":[]}}',
        json.dumps({"x": "1", ' "K" ': '\\"' * 50_000}),
    ]
    drift_df = detect_schema_drift({ACCELEROMETER: make_lines_df(spark, raw_lines)})
    assert_same_rows(
        drift_df.select("json_key", "json_type", "declared", "records"),
        [
            ("x", "number", True, 1),
            ("x", "string", True, 1),
            ("n", "object", False, 1),
            (' "K" ', "string", False, 1),
        ],
    )


def test_json_is_parsed_once_when_filtering_on_multiple_columns(sample):
    records_df = sample.delivered(ACCELEROMETER).filter(
        "x > 0 AND timestamp_ms IS NOT NULL"
    )
    assert physical_plan(records_df).count("from_json") == 1
