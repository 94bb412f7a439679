"""Strict parsing and lossless minification of JSON strings."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Spark accepts single quotes and NaN by default; the JSON spec does not.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = " \t\r\n"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Integers round-trip through the parser unchanged. Other numbers and negative zero may be rewritten.
_LOSSY_NUMBER_HINT_PATTERN = r"[-+.eE][0-9]++\s*+[,}\]]"
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^-"0-9]++|{_JSON_STRING_PATTERN}|(?:0|-?[1-9][0-9]*+)(?![.eE0-9]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*+[,}\]])"
)


def build_string_schema(field_names: Iterable[str]) -> StructType:
    """Build an all-string schema, so that JSON strings are decoded and other values are read as JSON text."""
    return StructType([StructField(name, StringType()) for name in field_names])


def may_contain_string(json_str: Column, term: str) -> Column:
    """Return a cheap prefilter that matches all JSON containing `term` as a key or string value.

    Any character can be escaped, so JSON containing a backslash always matches.
    Apply it before parsing to skip most rows; it also supports Parquet predicate pushdown.
    """
    return json_str.contains(term) | json_str.contains("\\")


def with_json_object(
    df: DataFrame, input_col: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Parse the top-level `fields` of the JSON in `input_col` into the struct column `output_col`.

    The struct is null unless the input is exactly one well-formed JSON object. For duplicate
    keys, the last value is used. Numbers, including nested ones, keep their original formatting.
    """
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_damage"}
    schema = build_string_schema([*fields, "_seal", "_damage"])
    parsed = F.from_json(output_col, schema, options)
    value = F.col(output_col)
    is_valid = value["_damage"].isNull() & (
        value["_seal"] == _compute_sentinel(input_col)
    )
    sentinel_pattern = F.format_string('"?<%1$s | %1$s>"?', value["_seal"])
    field_cols = [
        _strip_sentinels(sentinel_pattern, value[field], value["_seal"]).alias(field)
        for field in fields
    ]
    sentinel_df = df.withColumn(output_col, _append_sentinel(input_col))
    may_be_lossy = F.col(input_col).rlike(_LOSSY_NUMBER_HINT_PATTERN)
    quoted_df = sentinel_df.withColumn(
        output_col,
        F.when(
            may_be_lossy, _quote_lossy_numbers(value, _compute_sentinel(input_col))
        ).otherwise(value),
    )
    return with_column_evaluated_once(quoted_df, output_col, parsed).withColumn(
        output_col, F.when(is_valid, F.struct(*field_cols))
    )


def _strip_sentinels(pattern: Column, value: Column, sentinel: Column) -> Column:
    return F.when(
        value.contains(sentinel), F.regexp_replace(value, pattern, "")
    ).otherwise(value)


def _quote_lossy_numbers(json_str: Column, sentinel: Column) -> Column:
    """Wrap numbers in sentinel-delimited strings if `from_json` would otherwise round-trip them through a double."""
    replacement = F.concat(
        F.lit('$1"<'), sentinel, F.lit(" $2 "), sentinel, F.lit('>"')
    )
    return F.regexp_replace(json_str, F.lit(_NEXT_LOSSY_NUMBER_PATTERN), replacement)


def _append_sentinel(input_col: str) -> Column:
    """Insert a `_seal` sentinel field before the closing brace to detect trailing content.

    `from_json` stops after the first value and ignores the rest, so the sentinel is parsed only if that
    value spans the whole input. The sentinel is a hash of the input, so the input cannot already contain it.
    """
    key = F.when(F.col(input_col).rlike(r"\A\s*\{\s*\}"), '"_seal":').otherwise(
        ',"_seal":'
    )

    def append_field(json_str: Column) -> Column:
        return F.when(
            json_str.endswith("}"),
            F.concat(
                strip_closing_bracket(json_str),
                key,
                _compute_sentinel(input_col),
                F.lit("}"),
            ),
        )

    # Try the untrimmed input first, since trimming is slow and rarely needed.
    return F.coalesce(
        append_field(F.col(input_col)),
        append_field(F.btrim(input_col, F.lit(_WHITESPACE))),
    )


def strip_closing_bracket(json_str: Column) -> Column:
    """Drop the last character (the closing bracket) of a JSON string so that a field can be appended."""
    return F.substring(json_str.cast("binary"), 1, F.octet_length(json_str) - 1).cast(
        "string"
    )


def _compute_sentinel(input_col: str) -> Column:
    return F.xxhash64(input_col).cast("string")


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not push those filters below a generator.
    """
    return df.withColumn(col_name, F.explode_outer(F.array(expr)))


def get_field_as_json(document: Column, key: str, parsed_value: Column) -> Column:
    """Return an object's field as JSON text, or null only if the field is missing.

    `parsed_value` is the field as returned by `with_json_object`. It is already JSON text, except that strings
    are unquoted and a JSON null looks like a missing field; `document` is reparsed only in those cases.
    """
    is_present = F.array_contains(F.json_object_keys(document), key)
    quoted = F.to_json(parsed_value.cast("variant"))
    may_be_string = document.rlike(rf'"{re.escape(key)}"\s*:\s*"') | document.contains(
        "\\u00"
    )
    is_string = may_be_string & (
        F.to_json(F.from_json(document, StructType().add(key, VariantType()))[key])
        == quoted
    )
    return (
        F.when(parsed_value.isNull(), F.when(is_present, "null"))
        .when(is_string, quoted)
        .otherwise(parsed_value)
    )


def minify_json(json_str: Column) -> Column:
    """Remove whitespace between the tokens of well-formed JSON, leaving everything else unchanged."""
    has_whitespace = reduce(
        or_, (json_str.contains(character) for character in _WHITESPACE)
    )
    string_or_whitespace = rf"({_JSON_STRING_PATTERN})|[{_WHITESPACE}]++"
    return F.when(
        has_whitespace, F.regexp_replace(json_str, string_or_whitespace, "$1")
    ).otherwise(json_str)


def get_field_as_double(document: Column, key: str) -> Column:
    """Return an object's field as a double, or null unless it is a JSON number or a plain decimal string."""
    text = F.from_json(document, build_string_schema([key]))[key]
    decimal = F.regexp_extract(text, r"\A-?[0-9]+(?:\.[0-9]+)?\z", 0).try_cast("double")
    return F.coalesce(
        decimal,
        F.from_json(
            document, StructType().add(key, DoubleType()), _STRICT_JSON_OPTIONS
        )[key],
    )
