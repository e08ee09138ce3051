"""Tests for column expressions. The corrupt JSON and malformed values are synthetic test data."""

import hashlib
import json
import random
from datetime import date, datetime

from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from saleslake.functions import keys, numbers, parsing, strict_json, text
from tests.made_up import CORRUPT_BODIES


def apply(spark, column_fn, values, schema="value string"):
    df = spark.createDataFrame(
        [v if isinstance(v, tuple) else (v,) for v in values], schema
    )
    return [
        result for (result,) in df.select(column_fn(*map(col, df.columns))).collect()
    ]


def assert_maps_to_expected(spark, column_fn, expected, schema="value string"):
    assert (
        dict(zip(expected, apply(spark, column_fn, expected, schema), strict=True))
        == expected
    )


def hashed(body):
    return strict_json.content_hash(strict_json.parse_object(body))


def test_match_key_lowercases_and_trims_spaces_but_not_tabs(spark):
    assert_maps_to_expected(
        spark, text.match_key, {"  ÉMILE ": "émile", "A\t": "a\t", "": "", None: None}
    )


def test_flag_to_int(spark):
    expected = {" YES ": 1, "y": 1, "True": 1, "1": 1, "No": 0, "maybe": 0, None: 0}
    assert_maps_to_expected(spark, text.flag_to_int, expected)


def test_currency_formatting(spark):
    expected = {
        1234567.5: "₹1,234,567.50",
        -1000.0: "₹-1,000.00",
        0.004999999999: "₹0.01",
    }
    assert_maps_to_expected(spark, text.money_text, expected, "value double")


def test_percent_handles_zero_denominator(spark):
    expected = {(1.0, 4.0): 25.0, (1.0, 0.0): 0.0, (0.0, 0.0): None, (None, 0.0): None}
    assert_maps_to_expected(
        spark, numbers.percent, expected, "part double, whole double"
    )


def test_tenths_rounds_half_to_even(spark):
    expected = {0.15: 0.2, 0.25: 0.2, 0.35: 0.4, 0.25000000000000006: 0.2, 0.251: 0.3}
    assert_maps_to_expected(spark, numbers.tenths, expected, "value double")


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    pairs = [("a", None), ("a", ""), (None, "a"), ("ü", "b")]
    surrogate_keys = apply(
        spark, lambda *_: keys.surrogate_key("x", "y"), pairs, "x string, y string"
    )
    assert len(set(surrogate_keys)) == 4
    assert surrogate_keys[3] == hashlib.md5("ü-b".encode()).hexdigest()


def test_set_digest_depends_on_members_but_not_on_their_order(spark):
    sets = {1: ["a", "b", None], 2: ["b", "a"], 3: ["a"], 4: ["ab"], 5: [None]}
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    grouped = spark.createDataFrame(rows, "number int, member string").groupBy("number")
    digests = dict(grouped.agg(keys.set_digest(col("member"))).collect())
    assert digests[1] == digests[2] and len(digests[1]) == 32
    assert len({digests[2], digests[3], digests[4]}) == 3
    assert digests[5] is None


def test_parse_number_and_integer(spark):
    valid_cases = {"7": 7.0, " -7.50 ": -7.5, ".5": 0.5, "1E-3": 0.001}
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "7d", "1,000", "true", "1e999", None]
    )
    assert_maps_to_expected(spark, parsing.parse_number, valid_cases | invalid_cases)
    assert_maps_to_expected(
        spark, parsing.parse_integer, {"1": 1, "1.0": 1, "1.5": None, "1e30": None}
    )


def test_parse_date_and_timestamp(spark):
    invalid_dates = [
        "",
        "2025",
        "2025-6-1",
        "2025-02-30",
        "0000-01-01",
        "31/05/2025",
        "2025-06-01\n",
    ]
    date_cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert_maps_to_expected(spark, parsing.parse_date, date_cases)
    timestamp_cases = {
        "2025-03-30 02:30:00.5": datetime(2025, 3, 30, 2, 30, 0, 500000),
        "now": None,
    }
    assert_maps_to_expected(spark, parsing.parse_timestamp, timestamp_cases)


def test_parse_object_requires_single_complete_json_object(spark):
    # Synthetic inputs, intentionally malformed.
    malformed_bodies = [
        '{"a": 1',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1}] x',
        '{"a": 1},"x"] x',
    ]
    assert set(apply(spark, hashed, CORRUPT_BODIES + malformed_bodies)) == {None}
    assert None not in apply(spark, hashed, ['\n {"": null}\t', '{"a": 1, "a": 2}'])


def test_parse_object_agrees_with_python_on_fuzzed_json(spark):
    # Fuzz a synthetic document with one or two random edits.
    rng = random.Random(1)
    valid_body = r'{"a":1,"b":[1.5,{"c":"x\"y"},null,true],"d":{"é":-0.25}}'
    expected = {}
    for _ in range(3000):
        body = valid_body
        for _ in range(rng.choice([1, 2])):
            pos = rng.randrange(len(body) + 1)
            char = rng.choice(["", *"{}[],:\"\\ \t\ne.-0'"])
            body = body[:pos] + char + body[pos + rng.choice([0, 1]) :]
        try:
            expected[body] = isinstance(json.loads(body), dict)
        except ValueError:
            expected[body] = False
    assert_maps_to_expected(
        spark, lambda body: strict_json.parse_object(body).isNotNull(), expected
    )


def test_equal_json_values_have_equal_hashes(spark):
    equivalent_bodies = [
        '{"a":[100,{"x":"é","y":0.5}],"b":null}',
        '{ "b": null,\n "a": [100.0, {"y": 0.50, "x": "\\u00e9"}] }',
        '{"b":1,"a":[1e2,{"x":"é","y":5E-1}],"b":null}',
    ]
    assert set(apply(spark, hashed, equivalent_bodies)) == {
        hashlib.md5(equivalent_bodies[0].encode()).hexdigest()
    }
    distinct_bodies = ['{"a":[1,2]}', '{"a":[2,1]}', '{"a":["1",2]}', '{"A":[1,2]}']
    distinct_bodies += ['{"a":[1,2],"b":null}']
    assert len(set(apply(spark, hashed, distinct_bodies))) == len(distinct_bodies)


def test_content_hash_normalizes_scientific_notation_outside_strings(spark):
    plain = r'{"n":[0.00001,-25000000000,0,9007199254740993,true],"t":"\" 1.0, 1E5]\\"}'
    scientific = (
        r'{"n":[1e-05,-2.5E+10,-0e0,9007199254740993,true],"t":"\" 1.0, 1E5]\\"}'
    )
    expected = hashlib.md5(plain.encode()).hexdigest()
    assert apply(spark, hashed, [plain, scientific]) == [expected, expected]
    many_escapes = '{"n":1e2,"t":"' + r"a\n" * 100_000 + '"}'
    assert (
        len(
            set(
                apply(spark, hashed, [many_escapes, many_escapes.replace("1e2", "100")])
            )
        )
        == 1
    )


def test_schema_mismatch_nulls_only_the_invalid_value(spark):
    schema = DataType.fromDDL(
        "struct<total:double,items:array<struct<qty:double>>,day:date>"
    )

    def parse_body(body):
        return parsing.parse_as(
            strict_json.stringify_leaves(strict_json.parse_object(body), schema), schema
        )

    mixed_types_row, non_array_row = apply(
        spark,
        parse_body,
        [
            '{"total": {"x": 1}, "items": [{"qty": "2"}, 5, null, {"qty": []}],'
            ' "day": "2025-01-02"}',
            '{"total": 3, "TOTAL": 4, "items": {"qty": 1}, "note": {"day": "2025-01-02"}}',
        ],
    )
    assert mixed_types_row == (None, [(2.0,), None, None, (None,)], date(2025, 1, 2))
    assert non_array_row == (3.0, None, None)
