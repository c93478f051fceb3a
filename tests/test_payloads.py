"""Test payload parsing and serialization. The corrupted payloads here are synthetic."""

import json
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from fallwatch.functions.payload import (
    base64_text,
    field_types,
    is_json_object,
    json_skeleton,
)
from fallwatch.functions.scores import format_score
from fallwatch.operators.changes import with_envelope_fields
from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.enrichment import ENRICHED_SCHEMA, from_messages, to_messages
from fallwatch.operators.risk import with_risk_fields, with_typed_event
from fallwatch.plans.views import register_views
from fallwatch.schemas import ENVELOPE_SCHEMA
from tests.builders import make_addition, as_bytes, b64, make_df, person, record
from tests.compare import assert_rows_equal, to_sorted_tuples


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def make_records_with_offsets(spark, payloads):
    return make_df(
        spark,
        (record(payload, offset=offset) for offset, payload in enumerate(payloads)),
    )


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        row[1] for row in sorted(df.select("place", function(F.col("text"))).collect())
    ]


def test_parses_risk_fields(spark):
    cases = [
        ('{"customer":" A@x ","score":-4}', " A@x ", -4.0),
        ('{"customer":"a","score":"7.0"}', "a", None),
        ('{"score":{"n":[1]},"customer":"a"}', "a", None),
        ('{"customer":"a","score":"NaN"}', "a", math.nan),
        ('{"customer":"a","score":"-Infinity"}', "a", -math.inf),
        ('{"customer":"a","score":1e+50}', "a", math.inf),
        ('{"customer":"a","Score":2.0}', "a", None),
        ('{"score":0.0,"customer":"a","score":4.5}', "a", 4.5),
        ('{"score":4.5,"score":"7.0"}', None, None),
        ('{"score":4.5,"sc\\u006Fre":[]}', None, None),
        ('{"score":"7.0","score":4.5,"more":{"score":"7.0"}}', None, 4.5),
        *(
            (f'{{"score":"{token}"}}', None, None)
            for token in ("+Infinity", "-INF", "+INF", "nan")
        ),
        *(
            (f'{{"customer": {literal} }}', literal, None)
            for literal in ("1.50", "-0", "1e999", '[1.0, {"a": "]\\""}]')
        ),
        ('{"customer":1.50,"customer":"2.50","more":{"customer":3.50}}', "2.50", None),
        ('{"customer":42,"score":1,"riskDate":"soon"}', "42", 1.0),
        ('{"customer":"\\u00e9\\ud83d\\ude00"}', "é😀", None),
        (b'{"customer":"caf\xe9"}', "caf�", None),
        ('{"remark":"' + "slow " * 20_000 + '","customer":"a"}', "a", None),
        *(
            (malformed, None, None)
            for malformed in (None, "", " ", "null", '[{"customer":"a"}]', b"\xff\xfe")
        ),
    ]
    parsed_df = with_typed_event(
        make_records_with_offsets(spark, [case[0] for case in cases])
    )
    assert_rows_equal(
        parsed_df.select("msg_offset", "customer", "score"),
        [(offset, *case[1:]) for offset, case in enumerate(cases)],
    )


def test_parses_risk_timestamps(spark):
    cases = {
        "2025-02-03T09:41:07.250Z": datetime(2025, 2, 3, 9, 41, 7, 250_000),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-13-01T00:00:00Z",
                "2025-02-03T24:00:00Z",
                "2025-02-03T09:41:07",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-02-03T09:41:07+01:00",
                "2025-2-3",
                " 2025-02-03",
                "2025-02-03\n",
                "2025",
                "now",
                "",
            ]
        ),
    }
    parsed_df = with_typed_event(
        make_records_with_offsets(spark, [{"riskDate": text} for text in cases])
    )
    assert_rows_equal(
        parsed_df.select("msg_offset", "risk_time"), enumerate(cases.values())
    )


def test_truncated_payloads_parse_to_null_fields(spark):
    event = as_bytes(
        {
            "customer": "zoë@example.com",
            "score": "7",
            "riskDate": "2025-02-03",
            "more": [{"a": 1}],
        }
    )
    events_df = with_risk_fields(
        make_records_with_offsets(spark, [event[:end] for end in range(len(event))])
    )
    assert to_sorted_tuples(events_df.select("customer", "score").distinct()) == [
        (None, None)
    ]

    change = as_bytes(make_addition("one", "two", ch="yes", members=["YQ=="]))
    changes_df = with_envelope_fields(
        make_records_with_offsets(spark, [change[:end] for end in range(len(change))]),
        ENVELOPE_SCHEMA.names,
    )
    assert to_sorted_tuples(changes_df.select(*ENVELOPE_SCHEMA.names).distinct()) == [
        (None,) * len(ENVELOPE_SCHEMA)
    ]


def test_envelope_fields_are_case_sensitive_and_preserve_numeric_literals(spark):
    payloads = [
        '{"ch":true,"expiredValue":9e2,"zSetEntries":[{"element":"a","score":12345678.50}],"zsetEntries":[]}',
        '{"Ch":true,"zSetEntries":[{"element":"\\"score\\":1.50}","Score":1.0}]}',
        '{"ch":"true","expiredValue":900,"zsetEntries":[{"element":"a"}]}',
        '{"ch":false,"zSetEntries":"none"}',
        '{"ch":false,"expiredValue":09}',
    ]
    fields = ["ch", "expiredValue", "zSetEntries"]
    envelopes_df = with_envelope_fields(
        make_records_with_offsets(spark, payloads), fields, numbers_as_written=True
    )
    assert to_sorted_tuples(envelopes_df.select("msg_offset", *fields)) == [
        (0, True, "9e2", [{"element": "a", "score": "12345678.50"}]),
        (1, None, None, [{"element": '"score":1.50}', "score": None}]),
        (2, None, "900", None),
        (3, False, None, None),
        (4, None, None, None),
    ]


def test_parser_and_view_use_last_duplicate_key_at_same_nesting_level(spark):
    payloads = [
        '{"existType":1.50,"ch":true,"ch":"x","incr":1,"incr":true}',
        '{"existType":{"score":1.5, "existType":2.50},"zSetEntries":[],"zSetEntries":7}',
        '{"zSetEntries":[{"score":12345678.5},null,{"element":[ 1 ],"score":0.0,"score":1.50}]}',
    ]
    entries = [
        {"element": None, "score": "12345678.5"},
        None,
        {"element": "[ 1 ]", "score": "1.50"},
    ]
    expected = [
        ("1.50", None, True, None),
        ('{"score":1.5, "existType":2.50}', None, None, None),
    ]
    fields = ["existType", "ch", "incr", "zSetEntries"]
    changes_df = make_records_with_offsets(spark, payloads)
    register_views(changes_df, changes_df)
    for parsed_df in (
        with_envelope_fields(changes_df, fields, numbers_as_written=True),
        spark.table("RedisSortedSet"),
    ):
        assert_rows_equal(
            parsed_df.select(fields), [*expected, (None, None, None, entries)]
        )


def test_decodes_base64(spark):
    cases = {"YQ==": "a", "YQ": "a", "Y Q\r\n==\n": "a", "": "", "6Q==": "�"}
    cases |= dict.fromkeys([None, "Y", "*YQ==", "Y-_Q", "YQ==YQ==", "="])
    assert apply_column_function(spark, base64_text, cases) == list(cases.values())


def test_parses_customers_only_from_valid_first_entries(spark):
    birth_years = {
        "1950-06-15": "1950",
        "15/06/1950": "15/06/1950",
        "": "",
        "-1950": "",
    }
    payloads = [
        make_addition(person("a@example.com", birthday)) for birthday in birth_years
    ]
    payloads += [make_addition(person(""), person("second@example.com"), to="Staff")]
    payloads += [
        make_addition(),
        make_addition(zSetEntries=None),
        make_addition("plain"),
        make_addition(zSetEntries=[{"element": "e"}]),
    ]
    payloads += [
        make_addition(person(None)),
        make_addition(person("b@example.com", None)),
    ]
    payloads += [{"zsetEntries": [{"element": b64(person("redundant@example.com"))}]}]
    assert_rows_equal(
        parse_customer_records(make_records_with_offsets(spark, payloads)).select(
            "email", "birthYear"
        ),
        [("a@example.com", year) for year in birth_years.values()] + [("", "1950")],
    )


def test_numeric_phone_preserves_original_text(spark):
    changes_df = make_records_with_offsets(
        spark,
        [
            make_addition(person("a", phone=phone))
            for phone in (5550100200, 5550100200.0)
        ],
    )
    assert_rows_equal(
        parse_customer_records(changes_df).select("phone"),
        [("5550100200",), ("5550100200.0",)],
    )


def test_field_types_match_raw_json_types(spark):
    text = '{"a":"1", "b" : -1.5e3,"c":null,"d":["x",":","y"],"e":{"k":1,"k":2},"f":true,"a\\"b":"","f":"{","":0}'
    invalid = [
        text[:-1],
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":01}',
        '{"a":1.}',
        '[{"a":1}]',
        '"a"',
        None,
    ]
    actual, empty_result, *invalid_results = apply_column_function(
        spark, lambda column: field_types(json_skeleton(column)), [text, "{}", *invalid]
    )
    expected = {
        "a": "string",
        "b": "number",
        "c": "null",
        "d": "array",
        "e": "object",
        "f": "string",
    }
    assert sorted(map(tuple, actual)) == sorted(
        (expected | {'a"b': "string", "": "number"}).items()
    )
    assert (empty_result, invalid_results) == ([], [None] * len(invalid))
    assert apply_column_function(spark, is_json_object, [text, "{}", *invalid]) == [
        True,
        True,
    ] + [False] * len(invalid)


def test_serializes_score_as_number_or_text(spark):
    rows = [("é", score, "é", "1950") for score in (7.0, -1.4, 2e11, math.nan, None)]
    scores_df = spark.createDataFrame(rows, ENRICHED_SCHEMA)

    def make_messages(*score_fields):
        return [
            ("é", f'{{"customer":"é",{field}"email":"é","birthYear":"1950"}}')
            for field in score_fields
        ]

    assert_rows_equal(
        to_messages(scores_df),
        make_messages(
            '"score":7.0,', '"score":-1.4,', '"score":2.0E11,', '"score":"NaN",', ""
        ),
    )
    assert_rows_equal(
        to_messages(scores_df, score_as_text=True),
        make_messages(
            '"score":"7.0",',
            '"score":"-1.4",',
            '"score":"2.0E11",',
            '"score":"NaN",',
            "",
        ),
    )


@pytest.fixture(scope="module")
def any_floats() -> list[float]:
    return (
        np.random.default_rng(1)
        .integers(0x0080_0000, 0x7F80_0000, 2_000, np.uint32)
        .view(np.float32)
        .tolist()
    )


@pytest.mark.parametrize("score_as_text", [False, True])
def test_message_round_trip_is_lossless(spark, any_floats, score_as_text):
    email = 'a","score":"1"\\\n😀'
    rows = [
        (email, score, email, "")
        for score in [*any_floats, -0.5, math.nan, math.inf, -math.inf, None]
    ]
    messages_df = to_messages(
        spark.createDataFrame(rows, ENRICHED_SCHEMA), score_as_text=score_as_text
    )
    assert all(
        json.loads(value)["customer"] == email
        for _, value in to_sorted_tuples(messages_df)
    )
    assert_rows_equal(from_messages(messages_df), [(email, *row) for row in rows])


def test_format_score_uses_shortest_representation(spark, any_floats):
    texts = apply_column_function(
        spark, lambda column: format_score(column.cast("float")), map(repr, any_floats)
    )
    shortest = [np.format_float_scientific(np.float32(score)) for score in any_floats]
    assert list(map(float, texts)) == list(map(float, shortest))
