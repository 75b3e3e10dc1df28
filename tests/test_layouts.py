"""Tests for parsing records by their source header and mapping them to the reporting schema."""

from datetime import datetime

import pytest

from tests.builders import make_df, landed
from tests.compare import collect_rows
from tillflow.operators.layouts import to_publishable_records

TIME_PARTS = {"Year": "2024", "Month": "1", "Day": "2", "Time": "06:21:33"}
FALLBACK = {"Date&Time": "2024-01-03T00:00:00Z"}


def records(spark, cells: dict):
    return to_publishable_records(
        spark.createDataFrame([tuple(cells.values())], list(cells))
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        (
            {"event_time": "2024-01-02T06:21:00+07:00"} | TIME_PARTS,
            datetime(2024, 1, 1, 23, 21),
        ),
        ({"event_time": ""} | TIME_PARTS, datetime(2024, 1, 2, 6, 21, 33)),
        ({"event_time": "junk"} | TIME_PARTS, None),
        (TIME_PARTS | {"Year": ""} | FALLBACK, None),
        (
            {"Transaction_Date": "2/1/2024", "Transaction_Time": "06:00"},
            datetime(2024, 1, 2, 6),
        ),
        (
            {"Transaction_Date": "2024-1-2", "Transaction_Time": ""} | FALLBACK,
            datetime(2024, 1, 3),
        ),
        ({"EVENT_TIME": "2024-01-02T06:21"}, None),
    ],
)
def test_event_time_uses_first_matching_rule(spark, cells, expected):
    assert collect_rows(records(spark, cells).select("event_time")) == [(expected,)]


def test_first_existing_column_takes_precedence_even_if_empty(spark):
    cells = {
        "User": "",
        "Card": "3",
        "Merchant Name": "",
        "Merchant_Name": "x",
        "Errors": "late",
    }
    (row,) = records(spark, cells | {"Amount_VND": "3.35225E7"}).collect()
    assert (row.user_num, row.merchant_name, row.error_text) == (0, "", "late")
    assert (row.amount, row.currency, row.is_fraud) == (33_522_500, "VND", "")
