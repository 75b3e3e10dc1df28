"""Tests for parsing, selecting and joining exchange rates. Payloads and pages are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at, make_df, write_tables
from tillflow.operators import rates
from tillflow.plans.rates import upsert_rate_cache, write_daily_rates
from tillflow.reports.conversion import batch_totals_in_dong
from tillflow.sources.versioned import VersionedTable


def make_rate_payload(*sell_rates, day: int = 1, fetch_id: int = 0) -> dict:
    payload = json.dumps(
        {"Data": [{"currencyCode": "USD", "sell": rate} for rate in sell_rates]}
    )
    metadata = {"fetch_id": fetch_id, "fetched_at": at(f"2024-01-0{day}")}
    return metadata | {"http_status": 200, "payload": payload}


def make_rate_page(body: str, day: int = 1) -> dict:
    html = f"<table><thead><tr><td>USD<td>88,888</thead><tbody>{body}</tbody></table>"
    return {"fetch_id": day, "fetched_at": at(f"2024-01-0{day}"), "html": html}


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Day 1 has all sources, day 2 an invalid cache entry, day 3 only a page, and day 4 no data."""
    return write_tables(
        tmp_path,
        rate_cache=[
            {"cache_date": "01/01/2024", "usd_sell": 25_400.0},
            {"cache_date": "01/01/2024", "usd_sell": 25_300.0},
            {"cache_date": "02/01/2024", "usd_sell": 0.0},
        ],
        rate_payloads=[
            make_rate_payload(25_450, day=1),
            make_rate_payload(25_460, day=2, fetch_id=2),
            make_rate_payload(25_470, day=2, fetch_id=1),
            make_rate_payload("-", day=5, fetch_id=3),
        ],
        rate_pages=[
            make_rate_page("<tr><td>USD</td><td>25,500</td></tr>", day)
            for day in (1, 2, 3)
        ],
    )


def test_unparseable_item_invalidates_payload_unless_skipped(spark):
    payloads_df = make_df(
        spark,
        "rate_payloads",
        [make_rate_payload(0, "25450.00"), make_rate_payload("junk", 25_450)],
    )
    assert [r.usd_sell for r in rates.parse_rate_payloads(payloads_df).collect()] == [
        25_450,
        None,
    ]
    lenient_df = rates.parse_rate_payloads(payloads_df, skip_unreadable=True)
    assert [r.usd_sell for r in lenient_df.collect()] == [25_450, 25_450]


def test_parse_rate_pages_handles_number_formats_and_html_edge_cases(spark):
    inner_table = "<table><tbody><tr><td>note</td></tr></tbody></table>"
    cases = {
        "<tr><td>USD</td><td>25,100</td><td>25,450</td></tr>": (25_450, 25_450),
        "<tr><td>USD</td><td>25.450</td><td>-</td></tr>": (25_450, 25_450),
        "<tr><td>USD</td><td>25,450.00</td></tr>": (2_545_000, 25_450),
        "<tr><td>USD</td><td>25.450,5</td></tr>": (254_505, 25_450.5),
        "<tr><td>USD</td><td>20,000</td></tr>": (None, None),
        "<TR><TD>USD<TD>-<TR><TD>1 <i>U</i> SD<TD>25,450": (25_450, 25_450),
        "<tr><td>&#85;&#x53;D &amp;c</td><td>&#160;25&comma;450&nbsp;</td></tr>": (
            25_450,
            25_450,
        ),
        "<tr><td title='a > USD'>EUR</td><td>27,000</td></tr>": (None, None),
        "<tr><th>USD</th><td>25,450</td></tr>": (None, None),
        "<script>'<tr><td>USD</td><td>25,450</td></tr>'</script>": (None, None),
        f"<tr><td>{inner_table}</td></tr><tr><td>USD</td><td>25,450</td></tr>": (
            25_450,
            25_450,
        ),
        f"<tr><td>{inner_table}</td><td>USD</td><td>25,450</td></tr>": (25_450, 25_450),
        f"<tr><td>USD<td>25,100<td>{inner_table}<td>25,450</tr>": (25_450, 25_450),
        f"<tr><td>USD<td>25,100<td>25,450{inner_table}</tr>": (25_100, 25_100),
        "<tr><td><table><tr><td>USD<td>25,450</table></td></tr>": (25_450, 25_450),
        "<tr><td>USD<td>25,100<td>25,450&nbsp</tr>": (25_450, 25_450),
        "<tr><td>USD<td>25,100<td>&NonBreakingSpace;25&#44450&#x2C;</tr>": (
            25_100,
            25_100,
        ),
        "<tr><td>USD<td>25,100<td>&NonBreakingSpace;25,450</tr>": (25_450, 25_450),
        "<tr><td>USD<td>25,100<td>25&#60;b&#62;450</tr>": (25_100, 25_100),
        "<tr><td>USD & &#0; &#xD800; &#x1F600 &#xFFFFFFFFFFFFFFFFF; &no;<td>25,450": (
            25_450,
        )
        * 2,
        "<tr><td>EUR<td>1" * 20_000 + "<tr><td>USD<td>25,450": (25_450, 25_450),
    }
    parsed = rates.parse_rate_pages(
        make_df(spark, "rate_pages", map(make_rate_page, cases))
    ).collect()
    assert [(row.usd_sell, row.usd_sell_decimal) for row in parsed] == list(
        cases.values()
    )


def test_rate_sources_fall_back_in_priority_order(spark, data_dir, tmp_path):
    rates_df = write_daily_rates(
        spark, data_dir, f"{tmp_path}/rates", default_rate=24_000
    )
    assert [row[1:] for row in sorted(rates_df.collect())] == [
        (25_400, "cache"),
        (25_470, "api"),
        (25_500, "page"),
        (24_000, "default"),
        (24_000, "default"),
    ]


def test_lenient_mode_parses_page_decimals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rate_pages=[make_rate_page("<tr><td>USD</td><td>25,450.00</td></tr>")]
    )
    for lenient, expected in ((False, 2_545_000), (True, 25_450)):
        rates_df = write_daily_rates(
            spark, data_dir, f"{tmp_path}/rates", lenient=lenient
        )
        assert rates_df.first().usd_sell == expected


def test_rate_joins_do_not_drop_or_duplicate_rows(spark, data_dir, tmp_path):
    rates_df = write_daily_rates(spark, data_dir, f"{tmp_path}/rates")
    days = [
        date(2023, 1, 1),
        date(2024, 1, 2),
        date(2024, 1, 4),
        date(2030, 1, 1),
        None,
    ]
    days_df = spark.createDataFrame(enumerate(days), "n int, day date")

    def collect_joined_rates(join_fn) -> list[float]:
        return [
            row.usd_sell
            for row in sorted(join_fn(days_df, rates_df, col("day")).collect())
        ]

    assert collect_joined_rates(rates.join_rates) == [
        25_000,
        25_470,
        25_000,
        25_000,
        25_000,
    ]
    assert collect_joined_rates(rates.join_last_known_rates) == [
        25_000,
        25_470,
        25_500,
        25_500,
        25_000,
    ]


def test_last_known_rate_forward_fills_across_years_to_outlier_date(spark):
    known_rates = [
        (date(2023, 12, 30), 1.0),
        (date(2025, 1, 2), 2.0),
        (date(9999, 12, 31), 3.0),
    ]
    rates_df = spark.createDataFrame(known_rates, "rate_date date, usd_sell double")
    rates_df = rates_df.withColumn("rate_source", lit("cache"))
    expected = {
        date(2023, 12, 29): 25_000,
        date(2023, 12, 31): 1,
        date(2025, 1, 1): 1,
        date(2025, 1, 2): 2,
        date(9999, 12, 30): 2,
        date(9999, 12, 31): 3,
    }
    days_df = spark.createDataFrame(list(zip(expected)), "day date")
    joined_df = rates.join_last_known_rates(days_df, rates_df, col("day"))
    assert dict(joined_df.select("day", "usd_sell").collect()) == expected


def test_totals_in_dong_count_all_users_and_parse_page_decimals(spark, tmp_path):
    text = "User,Date&Time,Amount\nguest,2024-01-01T10:00,$1\n7,2024-01-01T11:00,$-0.50\n7,,$9"
    data_dir = write_tables(
        tmp_path,
        batch_files=[{"file_name": "batch_manual_1.csv", "file_text": text}],
        rate_pages=[make_rate_page("<tr><td>USD</td><td>25,450.00</td></tr>")],
    )
    assert batch_totals_in_dong(spark, data_dir).collect() == [
        (date(2024, 1, 1), 2, 2, 12_725)
    ]


def test_cache_upsert_is_idempotent(spark, data_dir, tmp_path):
    cache_path = f"{tmp_path}/cache"
    first_result = sorted(upsert_rate_cache(spark, data_dir, cache_path).collect())
    assert [row.merge_action for row in first_result] == [
        "kept",
        "replaced",
        "inserted",
    ]
    version = VersionedTable(spark, cache_path).latest()
    assert (
        sorted(upsert_rate_cache(spark, data_dir, cache_path).collect()) == first_result
    )
    assert VersionedTable(spark, cache_path).latest() == version


def test_failed_upsert_leaves_cache_readable(spark, data_dir, tmp_path):
    cache_path = f"{tmp_path}/cache"
    before = sorted(upsert_rate_cache(spark, data_dir, cache_path).collect())
    (tmp_path / "rate_pages.parquet" / "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        upsert_rate_cache(spark, data_dir, cache_path)
    assert sorted(VersionedTable(spark, cache_path).read().collect()) == before
