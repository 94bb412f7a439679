"""Accessors for top-level keys in an event's free-form `details` JSON. Null or non-object details have no keys.

JSON parsing dominates the cost of most scans, so it is only a fallback here. A substring prefilter skips
rows that cannot contain the key, and flat objects without escapes (nearly all rows) use a regex fast path.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens.functions.json_text import may_contain_string, build_string_schema


def has_detail_key(key: str) -> Column:
    """Check whether the key is present, even with a null value."""
    details = F.col("details")
    json_result = F.array_contains(F.json_object_keys(details), key).eqNullSafe(True)
    return may_contain_string(details, key) & _extract_with_json_fallback(
        key, details.rlike(rf'"{key}"\s*:'), json_result
    )


def get_detail_string(key: str) -> Column:
    """Return the key's value as a string, or null if it is missing or null."""
    return F.when(may_contain_string(F.col("details"), key), _parse_detail_string(key))


def get_detail_long(key: str) -> Column:
    """Return the key's value as a long, or null unless it is a quoted or unquoted 64-bit integer."""
    return get_detail_integer_string(key).try_cast("long")


def get_detail_integer_string(key: str) -> Column:
    """Return the key's value as a string if it is an integer of any size, quoted or not; otherwise null or empty."""
    last_occurrence_pattern = (
        rf'(?s)"{key}"\s*:\s*("?)(-?[0-9]+)\1\s*[,}}](?!.*"{key}"\s*:)'
    )
    regex_result = F.regexp_extract("details", last_occurrence_pattern, 2)
    json_result = F.regexp_extract(_parse_detail_string(key), r"\A-?[0-9]+\z", 0)
    return F.when(
        may_contain_string(F.col("details"), key),
        _extract_with_json_fallback(key, regex_result, json_result),
    )


def _parse_detail_string(key: str) -> Column:
    return F.from_json("details", build_string_schema([key]))[key]


def _extract_with_json_fallback(
    key: str, regex_result: Column, json_result: Column
) -> Column:
    """Use `regex_result` where the regex fast path is safe, and `json_result` otherwise.

    In a well-formed object with no escapes or nested objects, a quoted word before a colon is a top-level key.
    """
    if not re.fullmatch(r"\w+", key):
        return json_result
    details = F.col("details")
    is_simple_object = (
        details.startswith("{")
        & (F.locate("{", details, 2) == 0)
        & ~details.contains("\\")
    )
    return F.when(is_simple_object, regex_result).otherwise(json_result)
