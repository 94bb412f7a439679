"""Tests for strict JSON parsing, using Python's `json` as the reference. All malformed input is synthetic."""

import json
import random

from pyspark.sql import functions as F

from auditlens.functions import json_text
from auditlens.functions.details import get_detail_long
from tests.builders import make_df, collect_sorted_rows

VALID_JSON_OBJECTS = [
    '{"a":"x","details":{"n":1}}',
    ' { "a" : "x y" , "b" : [1, {"a": "inner"}], "details" : "text" }\n',
    '{"a":"first","a":"last","details":{"n":1},"details":null}',
    '{"a":"x","a":null,"details":"{\\"n\\":1}"}',
    '{"\\u0061":"\\u017e\\n\\"","det\\u0061ils":"null"}',
    '{"a":12,"details":[1.5,true,null]}',
    '{"A":"other case","details":12}',
    '{"details":{"n":1,"n":2},"items":[],"damage":"none","_seal":"1"}',
    '{"details":"replaced","details":{"n":1,"n":2}}',
    '{"a":-1.50e+3,"details":[0.10,-0, 10.0 ,{"b":2E2}]}',
    "{}",
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    '""',
    "12",
    "[]",
    '[{"a":"x"}]',
    '{"a":"x"',
    '{"a":"x"} trailing',
    '{"a":"x"}}',
    '{"a":"x"}{"a":"y"}',
    '{"a":"x"},{"a":"y"}',
    '{"a":"x"},{}]}',
    '{}],"items":[{},{"a":"x"}',
    '{"a":"x",}',
    "{'a':'x'}",
    '{"a":NaN}',
    '{"b":01}',
    '{"a":"x\\q,"b":"y"}',
    '{"b":"tab\there"}',
]


def parse_json_object_strict(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def corrupt_text(rng, text):
    position = rng.randrange(len(text))
    return (
        text[:position]
        + rng.choice(["", *'{}[]",:\\ 0en\t'])
        + text[position + rng.randrange(3) :]
    )


def texts(spark, values):
    return make_df(spark, enumerate(values), "place int, text string")


def test_object_parsing_matches_python_json(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": False})
    rng = random.Random(1)
    cases = (
        VALID_JSON_OBJECTS
        + INVALID_JSON_OBJECTS
        + [corrupt_text(rng, rng.choice(VALID_JSON_OBJECTS)) for _ in range(20_000)]
    )
    parsed_df = json_text.with_json_object(
        texts(spark, cases), "text", ["a", "details"], "object"
    )
    details = json_text.get_field_as_json(
        F.col("text"), "details", F.col("object.details")
    )
    result_df = parsed_df.select(
        "place",
        F.col("object").isNotNull().alias("sound"),
        "object.a",
        details.alias("details"),
    )

    for index, is_valid, field_value, details in collect_sorted_rows(result_df):
        expected = parse_json_object_strict(cases[index])
        assert is_valid == (expected is not None), cases[index]
        if is_valid:
            is_string_or_null = isinstance(expected.get("a"), str | None)
            assert (
                field_value if is_string_or_null else json.loads(field_value)
            ) == expected.get("a"), cases[index]
            assert (json.loads(details) if details else ...) == expected.get(
                "details", ...
            ), cases[index]


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1.10", "-0", "1e400", "-1.0E-7", "12345678901234567.5", "1" * 50]
    cases = [
        f'{{"x":": 1.50,","a": {number} ,"b":[{number},{{"c":{number}}},"\\"1.0]"]}}'
        for number in numbers
    ]
    parsed_df = json_text.with_json_object(
        texts(spark, cases), "text", ["x", "a", "b"], "object"
    )
    assert [row[1:] for row in collect_sorted_rows(parsed_df, "place", "object.*")] == [
        (": 1.50,", number, f'[{number},{{"c":{number}}},"\\"1.0]"]')
        for number in numbers
    ]


def test_minify_json_removes_only_whitespace_between_tokens(spark):
    many_escapes = '\\" ' * 300_000
    cases = ['{ "a b" :\t[1.50, 1e400,\r\n "\\\\" , "c d"] }', f'[ "{many_escapes}" ]']
    minified_df = texts(spark, cases).withColumn(
        "text", json_text.minify_json(F.col("text"))
    )
    assert collect_sorted_rows(minified_df) == [
        (0, '{"a b":[1.50,1e400,"\\\\","c d"]}'),
        (1, f'["{many_escapes}"]'),
    ]


def test_extracts_fields_as_long_and_double(spark):
    expected = {
        "7": (7, 7.0),
        '"7"': (7, 7.0),
        "-7": (-7, -7.0),
        "7.0": (None, 7.0),
        '"1.5"': (None, 1.5),
        "1e21": (None, 1e21),
        "1.5E3": (None, 1500.0),
        **dict.fromkeys(['"1.5E3"', '"1e3"', '"Infinity"'], (None, None)),
        "9223372036854775807": (2**63 - 1, 2.0**63),
        "9223372036854775808": (None, 2.0**63),
        **dict.fromkeys(
            ['" 7"', '"7\\n"', '"+7"', '"7d"', '"NaN"', '""', "true", "null", "[7]"],
            (None, None),
        ),
    }
    details_df = texts(
        spark, [f'{{"n":{value}}}' for value in expected]
    ).withColumnRenamed("text", "details")
    double_col = json_text.get_field_as_double(F.col("details"), "n")
    result_df = details_df.select(
        "place", get_detail_long("n").alias("integer"), double_col.alias("number")
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )
