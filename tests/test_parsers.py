"""Test the Spark-native JSON, CSV and HTML parsers against Python's standard library.

Inputs include the sample data and fuzzed variants of valid inputs.
"""

import csv
import json
import re
from html.parser import HTMLParser
from random import Random

import pyarrow.parquet as pq

from tests.awkward import generate_edge_case_tables
from tests.builders import at, make_csv_text, make_df, make_message, make_transaction
from tillflow.functions.csv_text import csv_cells
from tillflow.operators.messages import json_decode
from tillflow.operators.rates import parse_rate_pages
from tillflow.schemas import RAW_COLUMNS, SOURCE_FIELDS


def reference_parse_fields(value: bytes | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        typed_fields = json.loads(value.decode(), parse_constant=reject_constant)
        raw_fields = json.loads(value.decode(), parse_int=str, parse_float=str)
        serialized_fields = {
            k: json.dumps(v)
            for k, v in typed_fields.items()
            if isinstance(v, bool | list | dict)
        }
    except (AttributeError, ValueError):
        return (False, *[None] * len(SOURCE_FIELDS))
    return (True, *map((raw_fields | serialized_fields).get, SOURCE_FIELDS.values()))


class TableBodyParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.rows, self._open = [], set()
        self.feed(html)

    def handle_starttag(self, tag, attrs) -> None:
        self._open.add(tag)
        if "tbody" in self._open and tag == "tr":
            self.rows.append([])
        if "tbody" in self._open and tag == "td":
            self.rows[-1].append("")

    def handle_endtag(self, tag) -> None:
        self._open.discard(tag)

    def handle_data(self, data) -> None:
        if {"tbody", "td"} <= self._open:
            self.rows[-1][-1] += data.strip()


def reference_parse_rate(html: str | None) -> int | None:
    usd_rows = (
        row
        for row in TableBodyParser(html or "").rows
        if any("USD" in cell for cell in row)
    )
    candidates = (
        re.sub("[,.]", "", cell) for row in usd_rows for cell in reversed(row)
    )
    return next(
        (int(text) for text in candidates if text.isdecimal() and int(text) > 20_000),
        None,
    )


def test_json_decode_matches_reference(spark, sample_dir):
    rng = Random(11)
    values = pq.read_table(f"{sample_dir}/card_messages.parquet")[
        "msg_value"
    ].to_pylist()
    valid_message = make_message(
        0,
        make_transaction(user_id=7, amount=-12.5, merchant_city='"é"'),
        at("2024-01-01"),
    )
    for _ in range(5000):
        payload = valid_message["msg_value"]
        position = rng.randrange(len(valid_message["msg_value"]) + 1)
        inserted = bytes(rng.choices(b'{}[]",:\\ \n0.e-\xff', k=rng.randrange(3)))
        values.append(
            payload[:position] + inserted + payload[position + rng.randrange(3) :]
        )
    messages = (
        make_message(n, value, at("2024-01-01")) for n, value in enumerate(values)
    )
    decoded_df = json_decode(make_df(spark, "card_messages", messages))
    for offset, *fields in decoded_df.select(
        "msg_offset", "well_formed", *RAW_COLUMNS
    ).collect():
        assert tuple(fields) == reference_parse_fields(values[offset]), values[offset]


def test_csv_cells_matches_reference(spark):
    rng = Random(12)
    cells = ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(1000)]
    lines = make_csv_text(rng.sample(cells, 4) for _ in range(3000)).splitlines()
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = [cells for (cells,) in lines_df.select(csv_cells("line")).collect()]
    assert actual == list(csv.reader(lines))


def test_parse_rate_pages_matches_reference(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/rate_pages.parquet").to_pylist()
    pages += generate_edge_case_tables()["rate_pages"]
    actual = [
        row.usd_sell
        for row in parse_rate_pages(make_df(spark, "rate_pages", pages)).collect()
    ]
    assert actual == [reference_parse_rate(page["html"]) for page in pages]


def test_json_decode_preserves_number_literals_strings_and_nested_values(spark):
    cases = {
        '{"Amount"' + " " * 17 + ": 12.50 }": "12.50",
        r'{"\u0041mount":12.50}': "12.50",
        r'{"Zip":"\\","x":[{"y":1.0}],"MCC":-0,"Amount":1E3}': "1E3",
        r'{"Amount":"\"Amount\":1.50,}","Zip":1.0}': '"Amount":1.50,}',
        '{"Amount":{"Zip":1.5}}': '{"Zip":1.5}',
        '{"Amount":1.50.1}': None,
    }
    messages = (make_message(0, text.encode(), at("2024-01-01")) for text in cases)
    decoded_df = json_decode(make_df(spark, "card_messages", messages))
    assert [row.amount for row in decoded_df.collect()] == list(cases.values())
