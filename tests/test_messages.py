"""Tests for message encoding, decoding and curation. Malformed messages are synthetic."""

import json

import pytest

from tests.awkward import TEXTS
from tests.builders import at, make_df, make_message, make_transaction
from tillflow.operators.curation import filter_clean
from tillflow.operators.messages import json_decode, json_encode
from tillflow.schemas import RAW_COLUMNS, SOURCE_FIELDS


def decode_messages(spark, *values: bytes | None) -> list:
    messages = (
        make_message(offset, value, at("2024-01-01"))
        for offset, value in enumerate(values)
    )
    return (
        json_decode(make_df(spark, "card_messages", messages))
        .orderBy("msg_offset")
        .collect()
    )


def test_encode_preserves_field_order_and_text_and_maps_null_to_empty(spark):
    rows = [
        make_transaction(merchant_city=text, card_no=None, zip=None) for text in TEXTS
    ]
    messages = json_encode(make_df(spark, "card_transactions", rows)).collect()
    assert {m.msg_key for m in messages} == {""}
    assert [list(json.loads(m.msg_value).items()) for m in messages] == [
        [(name, row[column] or "") for column, name in SOURCE_FIELDS.items()]
        for row in rows
    ]


def test_encode_decode_round_trip(spark):
    rows = [
        make_transaction(merchant_city=text) for text in [*TEXTS, '"Zip": 1.50, "a']
    ]
    encoded_df = json_encode(make_df(spark, "card_transactions", rows))
    assert [
        row.asDict() for row in json_decode(encoded_df).select(*RAW_COLUMNS).collect()
    ] == rows


def test_malformed_messages_decode_to_null_fields(spark):
    malformed = [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"7",
            b'"text"',
            b"ping",
            b"[]",
            b'[{"User": "1"}]',
        ),
        *(
            b'{"User": "1", "Card"',
            b'{"User": "1"} x',
            b'{"User": "1"}{}',
            b'{"User": "1"},{}',
        ),
        *(
            b'{"User": "1"}]',
            b'{"User": "1"},{"__seal":0}]',
            b"{'User': '1'}",
            b'{"User": NaN}',
        ),
        *(b'{"User": "\xff"}', b'{"User": 01.5}', b'{"User": "1",}'),
    ]
    for value, row in zip(malformed, decode_messages(spark, *malformed), strict=True):
        assert not row.well_formed and all(row[c] is None for c in RAW_COLUMNS), value


def test_non_string_values_decode_as_json_text(spark):
    value = b' {"User":7,"Amount" : 12.50,"Zip":1e3,"Card":true,"MCC":null,"Day":"","year":"1"}\n'
    (row,) = decode_messages(spark, value)
    assert row.well_formed
    assert (row.user_id, row.amount, row.zip, row.card_no) == (
        "7",
        "12.50",
        "1e3",
        "true",
    )
    assert (row.mcc, row.txn_day, row.txn_year) == (None, "", None)


@pytest.mark.parametrize(
    ("fields", "kept"),
    [
        ({"error_text": None}, True),
        ({"txn_time": "25:61", "amount": "n/a"}, True),
        ({"is_fraud": "no"}, False),
        ({"is_fraud": None}, False),
        ({"error_text": " "}, False),
        ({"error_text": "No"}, False),
        ({"txn_day": ""}, False),
        ({"txn_year": None}, False),
    ],
)
def test_curation_filter_rules(spark, fields, kept):
    assert (
        filter_clean(
            make_df(spark, "card_transactions", [make_transaction(**fields)])
        ).count()
        == kept
    )
