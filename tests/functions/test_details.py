"""Tests for regex- and parser-based key extraction from `details`, using Python's `json` as the reference."""

import json
import random
import re

from auditlens.functions.details import get_detail_long, has_detail_key
from tests.builders import make_df, collect_sorted_rows

KEYS = ['"n"', '"n"', '"n"', '"N"', '"nn"', '"other"', '"\\u006e"']
VALUES = ["7", "-8", '"9"', "7.0", "7e1", '"7 "', '"7,"', "null", "[7]"]
VALUES += ['"n"', '["n"]', '{"n":5}', '"\\"n\\":5,"', '"{"']


def test_key_presence_and_long_value_match_python_json(spark):
    rng = random.Random(10)

    def random_whitespace():
        return rng.choice(["", "", " ", "\n"])

    def random_field():
        return f"{random_whitespace()}{rng.choice(KEYS)}{random_whitespace()}:{random_whitespace()}{rng.choice(VALUES)}{random_whitespace()}"

    cases = {
        f"{random_whitespace()}{{{','.join(random_field() for _ in range(rng.randrange(4)))}}}"
        for _ in range(10_000)
    }
    cases |= {'[{"n":7}]', '"n"', "null", '{"n":99999999999999999999}'}
    result_df = make_df(spark, zip(cases), "details string").withColumns(
        {"has": has_detail_key("n"), "n": get_detail_long("n")}
    )

    for details, has_key, long_value in collect_sorted_rows(result_df):
        fields = parsed if isinstance(parsed := json.loads(details), dict) else {}
        value_text = str(fields.get("n"))
        assert has_key is ("n" in fields), details
        assert long_value == (
            int(value_text) if re.fullmatch(r"-?\d{1,18}", value_text) else None
        ), details
