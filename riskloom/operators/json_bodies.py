"""Strict parsing of top-level fields from JSON objects."""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.operators.layout import evaluate_once

_END = "_riskloom_end"
_CORRUPT = "_riskloom_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_FINAL_BRACE_PATTERN = rf"\}}{_WHITESPACE_PATTERN}\z"
_EMPTY_OBJECT_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}{_FINAL_BRACE_PATTERN}"
)

# The parser has a non-configurable key limit of 50,000 characters, so keys above this length are blanked first.
_LONG_KEY_LENGTH = 10_000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NEXT_STRING_PATTERN = rf'(?s)\G([^"]*+)"(?:{_STRING_CHAR_PATTERN}{{{_LONG_KEY_LENGTH},}}+"(?={_WHITESPACE_PATTERN}:)|((?:[^"\\]++|\\.)*+)")'


def parse_json_fields(
    df: DataFrame, json_col: str, fields: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse a JSON column once. Return the DataFrame with ``is_object`` and an expression for each field.

    Fields are returned as strings regardless of JSON type. A field is null if it is missing or null, or if the
    input is not a strict JSON object. Field names are case-sensitive, and duplicate keys use the last value.
    """
    token = token_hex(16)
    sanitized = df.withColumn(json_col, _blank_long_keys(F.col(json_col)))
    json_struct = F.from_json(
        _append_sentinel_field(F.col(json_col), token),
        _build_string_schema(fields),
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )
    # Spark column names are case-insensitive but JSON keys are not, so alias the fields by position.
    aliases = [f"member_{index}" for index in range(len(fields))]
    parsed = evaluate_once(
        sanitized, _json=json_struct.cast(_build_string_schema(aliases))
    )

    is_fully_parsed = F.col("_json")[_CORRUPT].isNull() & F.col("_json")[
        _END
    ].eqNullSafe(token)
    is_object = is_fully_parsed | (
        F.isnotnull(json_col) & F.col(json_col).rlike(_EMPTY_OBJECT_PATTERN)
    )
    validated = parsed.withColumns(
        {"is_object": is_object, "_json": F.when(is_fully_parsed, F.col("_json"))}
    )
    return validated.drop(json_col), {
        field: F.col("_json")[alias] for field, alias in zip(fields, aliases)
    }


def _blank_long_keys(text: Column) -> Column:
    return F.when(
        F.octet_length(text) > _LONG_KEY_LENGTH,
        F.regexp_replace(text, _NEXT_STRING_PATTERN, '$1"$2"'),
    ).otherwise(text)


def _append_sentinel_field(text: Column, token: str) -> Column:
    """Insert a sentinel field before the final brace to detect trailing content.

    Spark ignores anything after the first JSON value, so the sentinel is parsed only if the final brace closes
    that value. Clients do not know the token and therefore cannot forge it.
    """
    sentinel = F.lit(f',"{_END}":"{token}"}}')
    with_sentinel = F.overlay(
        text.cast("binary"), sentinel.cast("binary"), F.octet_length(text)
    ).cast("string")
    return F.when(text.endswith("}"), with_sentinel).otherwise(
        F.regexp_replace(text, _FINAL_BRACE_PATTERN, sentinel)
    )


def _build_string_schema(fields: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*fields, _END, _CORRUPT)]
    )
