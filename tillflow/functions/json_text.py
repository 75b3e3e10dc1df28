"""Strict parsing of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_FIELD = "__seal"
_REFORMATTED_NUMBER = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0"
_STRING = r'"(?:[^"\\]++|\\(?s:.)?)*+"?'
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'


def parse_with_sentinel(text: Column, fields: str, sentinel: Column) -> Column:
    """Parse text expected to be a single JSON object with the given fields (a DDL string).

    `from_json` stops after the first value and returns partial results for truncated input. To
    detect both cases, the text is parsed as the first element of an array whose second element
    holds `sentinel`, a number the input cannot predict, such as its own hash. The sentinel is
    parsed at index 1 only if exactly one complete value precedes it. Pass the result to
    `unwrap_if_valid`.
    """
    document = concat(
        lit('{"values":['),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    schema = f"values array<struct<{fields}, {_SENTINEL_FIELD} string>>, damaged string"
    return from_json(
        document, schema, STRICT_JSON | {"columnNameOfCorruptRecord": "damaged"}
    )


def unwrap_if_valid(parsed: Column, sentinel: Column) -> Column:
    """Unwrap a `parse_with_sentinel` result; null unless the input was one complete object."""
    sentinel_matches = get(parsed["values"], 1)[_SENTINEL_FIELD] == sentinel.cast(
        "string"
    )
    return when(sentinel_matches & parsed["damaged"].isNull(), get(parsed["values"], 0))


def quote_numbers(text: Column) -> Column:
    """Quote the top-level numeric values that Spark would otherwise reformat.

    When parsed into a string field, `12.50` would become `12.5` and `1e3` would become `1000.0`.
    Strings and nested values are left unchanged.
    """
    value_pattern = rf":\s*+(?:{_REFORMATTED_NUMBER})\s*+(?:,|\z)"
    next_number_pattern = (
        rf'\G((?:[^":]++|{_STRING}|(?!{value_pattern}):)*+:\s*+)({_REFORMATTED_NUMBER})'
    )

    def make_state(depth: Column, output: Column) -> Column:
        return struct(depth.alias("depth"), output.alias("done"))

    def process_token(acc: Column, token: Column) -> Column:
        depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast(
            "int"
        )
        depth = acc["depth"] + depth_delta
        quoted = when(depth == 1, regexp_replace(token, next_number_pattern, '$1"$2"'))
        return make_state(depth, concat(acc["done"], coalesce(quoted, token)))

    tokens = regexp_extract_all(text, lit(_BRACKET_OR_CONTENT), 0)
    rewritten = aggregate(tokens, make_state(lit(0), lit("")), process_token)["done"]
    return when(text.rlike(rf":\s*+(?:{_REFORMATTED_NUMBER})"), rewritten).otherwise(
        text
    )
