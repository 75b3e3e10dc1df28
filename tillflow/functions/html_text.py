"""Extract cell text from HTML tables, including nested tables."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    flatten,
    format_string,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from tillflow.functions.text import ColumnOrName

_NON_RENDERED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?</\1\s*>"
_TAG = r"""<(/?[a-zA-Z][^\s/>]*+)(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_TABLE_TAG = r"(?i)<(/?t(?:able|head|body|foot|[rdh]))>"
_SAME_DEPTH_SEGMENT = r"(?i)(?:<table>)?+(?:[^<]++|<(?!/?table>))*+(?:</table>)?"
_BARE_TAG = r"</?[a-zA-Z][^>]*+>"
_OUTER_SPACE = r"\A[\s\p{Z}]++|[\s\p{Z}]++\z"

# Legacy entities such as `&nbsp` are also valid without a semicolon. Match the longest name first.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY = f"^&({'|'.join(_LEGACY_ENTITY_NAMES)})"
_NAMED_ENTITY = r"^&(\w++;)"
_NUMERIC_ENTITY = r"^&#(?:(\d++)|[xX](\p{XDigit}++));?"


def _content_pattern(stop_tags: str) -> str:
    """Build a regex matching up to the next stop tag at the table depth captured in group 1."""
    return rf"(?:[^<]++|<(?!/?(?:{stop_tags}) \1>))*+"


# These patterns match tags annotated with their table depth, such as `<tr 2>`. Rows and cells are
# captured in a lookahead so that those in nested tables are matched too.
_SECTIONS = "table|thead|tbody|tfoot"
_BODY = rf"(?i)<tbody (\d+)>{_content_pattern(_SECTIONS)}"
_ROW = rf"(?i)<tr (\d+)>(?=({_content_pattern(_SECTIONS + '|tr')}))"
_CELL = rf"(?i)<td (\d+)>(?=({_content_pattern(_SECTIONS + '|tr|td|th')}))"


def _annotate_table_depths(html: Column) -> Column:
    """Annotate each table tag with its table's nesting depth."""

    def make_state(depth: Column, markup: Column) -> Column:
        return struct(depth.alias("depth"), markup.alias("markup"))

    def annotate_segment(acc: Column, segment: Column) -> Column:
        opens_table = lower(left(segment, lit(len("<table>")))) == "<table>"
        closes_table = lower(substring_index(segment, "<", -1)) == "/table>"
        depth = acc["depth"] + opens_table.cast("int")
        annotated = regexp_replace(
            segment, lit(_TABLE_TAG), format_string("<$1 %d>", depth)
        )
        next_depth = greatest(depth - closes_table.cast("int"), lit(0))
        return make_state(next_depth, concat(acc["markup"], annotated))

    segments = regexp_extract_all(html, lit(_SAME_DEPTH_SEGMENT), 0)
    return aggregate(segments, make_state(lit(0), lit("")), annotate_segment)["markup"]


def table_body_rows(html: ColumnOrName) -> Column:
    """Extract the inner HTML of each `tr` in a `tbody`, in document order, without attributes."""
    cleaned = regexp_replace(
        regexp_replace(html, _NON_RENDERED_MARKUP, "<x>"), _TAG, "<$1>"
    )
    bodies = regexp_extract_all(_annotate_table_depths(cleaned), lit(_BODY), 0)
    return flatten(
        transform(bodies, lambda body: regexp_extract_all(body, lit(_ROW), 2))
    )


def _decode_numeric_entity(text: Column) -> Column:
    decimal, hexadecimal = (
        regexp_extract(text, _NUMERIC_ENTITY, group) for group in (1, 2)
    )
    hex_value = when(hexadecimal.rlike(r"^0*.{1,6}\z"), conv(hexadecimal, 16, 10))
    code_point = coalesce(hex_value, decimal).try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    return when(is_valid, character).otherwise("�")


def _decode_leading_entity(text: Column) -> Column:
    entity_map = from_json(lit(json.dumps(html5)), "map<string, string>")

    def decode_named(name: Column) -> Column:
        return concat(try_element_at(entity_map, name), substr(text, length(name) + 2))

    names = array(
        *(
            regexp_extract(text, pattern, 1)
            for pattern in (_NAMED_ENTITY, _LEGACY_ENTITY)
        )
    )
    named = get(array_compact(transform(array_remove(names, ""), decode_named)), 0)
    numeric = concat(
        _decode_numeric_entity(text), regexp_replace(text, _NUMERIC_ENTITY, "")
    )
    return coalesce(when(text.rlike(_NUMERIC_ENTITY), numeric), named, text)


def _plain_text(piece: Column) -> Column:
    decoded = array_join(transform(split(piece, "(?=&)"), _decode_leading_entity), "")
    return regexp_replace(
        when(piece.contains("&"), decoded).otherwise(piece), _OUTER_SPACE, ""
    )


def row_cells(row_markup: Column) -> Column:
    """Decode, trim and concatenate the text nodes of each `td` in a `table_body_rows` row."""

    def extract_text(cell: Column) -> Column:
        return array_join(transform(split(cell, _BARE_TAG), _plain_text), "")

    return transform(regexp_extract_all(row_markup, lit(_CELL), 2), extract_text)
