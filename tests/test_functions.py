"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tillflow.functions import csv_text, flags, money, text, times


def assert_cases(spark, function, cases: dict, input_type: str = "string") -> None:
    """Assert that `function` maps each key of `cases` to its value, unpacking tuple keys."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    columns = [f"c{n}" for n in range(len(inputs[0]))]
    df = spark.createDataFrame(inputs, ", ".join(f"{name} string" for name in columns))
    results = collect_rows(
        df.coalesce(1).select(function(*(col(c).cast(input_type) for c in columns)))
    )
    assert dict(zip(cases, (value for (value,) in results))) == cases


def test_number_accepts_only_finite_decimals(spark):
    invalid = [
        "12d",
        "12f",
        "0x1p3",
        "nan",
        "inf",
        "1_000",
        "1e999",
        ".",
        "",
        " ",
        "٣",
        None,
    ]
    valid = {" 12\t": 12.0, "+.5": 0.5, "5.": 5.0, "-3.35225E7": -33_522_500.0}
    assert_cases(spark, text.number, valid | dict.fromkeys(invalid))


def test_parse_integer_rejects_decimals_and_overflow(spark):
    assert_cases(
        spark,
        text.parse_integer,
        {" -7\n": -7, "007": 7, "7.0": None, "2147483648": None},
    )


def test_normalize_text_lowercases_and_trims_only_ascii_whitespace(spark):
    assert_cases(
        spark, text.normalize_text, {"\t ĐỒNG\r\n": "đồng", " A": " a", None: ""}
    )


def test_amount_vnd_is_absolute_and_rounds_half_to_even(spark):
    cases = {"$100": 2_545_000.0, "$-77.00": 1_959_650.0, "$1,234.50": 31_418_025.0}
    cases |= {"$0.01": 254.0, "$0.03": 764.0} | dict.fromkeys(
        ["($5.00)", "n/a", "", None], 0.0
    )
    assert_cases(spark, lambda amount: money.amount_vnd(amount, 25_450.0), cases)


def test_report_and_display_amounts_preserve_sign(spark):
    assert_cases(
        spark,
        money.amount_bi,
        {"$-77.00": -77.0, "-$5": -5.0, "$1,234.50": 1234.5, "x": 0.0},
    )
    assert_cases(
        spark,
        money.amount_cleaned,
        {"$-77.00": -77.0, "$1,234.50": None, "12.50d": None},
    )


def test_cents_rounds_half_to_even(spark):
    cases = {
        "$1.005": 100,
        "$1.015": 102,
        "$-0.29": -29,
        "999999999999.99": 99_999_999_999_999,
    }
    assert_cases(spark, money.cents, cases | {"1e12": None, "1e300": None, "n/a": None})


def test_event_time_from_parts_parses_strictly(spark):
    invalid = [
        ("2023", "2", "30", "01:00"),
        ("2024", "1", "2", "6:21"),
        ("2024", "1", "2", "06:21:33"),
        ("2024", "1", "2", "24:00"),
        ("2024", "1", "2", "06:21\n"),
        ("2024", "001", "2", "06:21"),
        ("24", "1", "2", "06:21"),
        ("2024", None, "2", "06:21"),
    ]
    valid = {("2024", "02", "29", "23:59"): datetime(2024, 2, 29, 23, 59)}
    assert_cases(spark, times.event_time_from_parts, valid | dict.fromkeys(invalid))


def test_lenient_time_from_parts_accepts_seconds_and_whitespace(spark):
    cases = {(" 2024", "1 ", "2", "06:21:33"): datetime(2024, 1, 2, 6, 21, 33)}
    assert_cases(
        spark, times.lenient_time_from_parts, cases | {("2024", "1", "2", "6:21"): None}
    )


def test_parse_iso_time(spark):
    cases = {
        "2024-01-02T06:21:00.000+07:00": datetime(2024, 1, 1, 23, 21),
        " 2024-01-02 06:21Z\n": datetime(2024, 1, 2, 6, 21),
        "2024-01-02T06:21-01:30": datetime(2024, 1, 2, 7, 51),
        "2024-01-02T06:21:07.25": datetime(2024, 1, 2, 6, 21, 7, 250_000),
    }
    invalid = [
        "2024-01-02",
        "2024-1-2T06:21",
        "2024-02-30T06:21",
        "2024-01-02T06:21:00 UTC",
    ]
    assert_cases(spark, times.parse_iso_time, cases | dict.fromkeys(invalid))


def test_parse_day_first_date(spark):
    cases = {"29/02/2024": date(2024, 2, 29), "2/4/2024": None, "30/02/2024": None}
    assert_cases(spark, times.parse_day_first_date, cases)


def test_iso_text_omits_zero_fractional_seconds(spark):
    cases = {
        "2024-01-06 23:59:00": "2024-01-06T23:59:00+00:00",
        "2024-01-06 23:59:00.25": "2024-01-06T23:59:00.250000+00:00",
        None: None,
    }
    assert_cases(spark, times.iso_text, cases, "timestamp")


def test_hour_from_time_accepts_out_of_range_times(spark):
    assert_cases(
        spark, times.hour_from_time, {"06:21": 6, "25:61": 25, " 6:21": 6, "6:21": None}
    )


def test_display_formats(spark):
    dates = {
        ("2024", "2", "30"): "30/02/2024",
        (None, " 1", "123"): "123/01/None",
        ("24", "-1", "+2"): "02/-1/24",
        ("2024", "??", "2"): "",
    }
    assert_cases(spark, times.format_date_dmy, dates)
    assert_cases(
        spark,
        times.format_time_hms,
        {"6:21": "6:21:00", "06:21:33": "06:21:33", None: ""},
    )


@pytest.mark.parametrize(
    ("function", "saturday", "sunday", "monday", "missing"),
    [
        (times.weekday_label_vi, "Thứ 7", "Chủ Nhật", "Thứ 2", None),
        (times.weekday_name_en, "Saturday", "Sunday", "Monday", None),
        (times.weekday_num, 5, 6, 0, None),
        (times.is_weekend, 1, 1, 0, 0),
    ],
)
def test_weekdays(spark, function, saturday, sunday, monday, missing):
    cases = {
        "2024-01-06 23:59": saturday,
        "2024-01-07 01:50": sunday,
        "2024-01-08 00:00": monday,
    }
    assert_cases(spark, function, cases | {None: missing}, "timestamp")


def test_time_buckets_reset_hourly_and_floor_pre_epoch_timestamps(spark):
    cases = {
        "2024-01-06 01:59:59": datetime(2024, 1, 6, 1, 50),
        "2024-01-06 02:24:00": datetime(2024, 1, 6, 2, 0),
        "1969-12-31 23:25:00.5": datetime(1969, 12, 31, 23, 25),
    }
    assert_cases(spark, lambda ts: times.bucket_minutes(ts, 25), cases, "timestamp")
    assert_cases(
        spark,
        times.bucket_2h,
        {"1969-12-31 23:59": datetime(1969, 12, 31, 22)},
        "timestamp",
    )


def test_flags(spark):
    fraud_cases = dict.fromkeys(["Yes", " TRUE", "1\n"], 1)
    assert_cases(
        spark,
        flags.is_fraud_flag,
        fraud_cases | dict.fromkeys(["No", "pending", "11", None], 0),
    )
    no_error_cases = dict.fromkeys(["", " ", "No", "none", "FALSE ", None], 0)
    assert_cases(
        spark,
        flags.has_error_flag,
        no_error_cases | {"Bad PIN,Bad CVV": 1, "no,none": 1},
    )


def test_csv_cells_and_lines(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a"b, "c"': ['a"b', ' "c"'],
    }
    assert_cases(spark, csv_text.csv_cells, cases)
    assert_cases(
        spark, csv_text.csv_lines, {"\na\r\n\r\n \nb\rc": ["a", " ", "b\rc"], "": []}
    )


def test_long_quoted_cell_is_not_truncated(spark):
    assert_cases(
        spark,
        csv_text.csv_cells,
        {'"' + 'x"",' * 50_000 + '",y': ['x",' * 50_000, "y"]},
    )
