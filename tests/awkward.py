"""Synthetic edge-case tables. All malformed text in this module is intentional.

The data is skewed: one card accounts for a third of the rows. Values have low cardinality to
produce ties, duplicates and rows that fall exactly on the queries' thresholds.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import at, make_csv_text, landed, make_message, make_transaction
from tillflow.schemas import EXPORT_FIELDS, SOURCE_FIELDS

SINGLE_LINE_TEXTS = [
    " padded\t",
    'Old "Mill" Town',
    "East, Upper",
    "Đồng",
    "Đồng",
    "a\\",
]
TEXTS = [
    *SINGLE_LINE_TEXTS,
    "two\nlines",
    "crlf\r\n",
    "lone\rcr",
    '"',
    "#",
    "😀",
    "～",
    "ALL",
]

_DAYS = [
    "2023-12-31",
    "2024-01-30",
    "2024-02-29",
    "2024-04-02",
    "2024-08-31",
    "2024-09-01",
]
_MINUTES = [0, 0, 1, 5, 10, 11, 30, 60, 61, 91, 1379, 1380, 1409, 1435, 1439]
_DIRTY_VALUES = {
    "user_id": ["U12", " 7 ", " ", "1e2", "1e999", "nan", "007"],
    "card_no": ["01", " 0"],
    "txn_year": ["24", "2024.0", " 2024", "1969", "0000", "0204", "9999", "٢٠٢٤"],
    "txn_month": ["13", "02", "??", "-1", "+2", "001", "99999999999"],
    "txn_day": ["30", "31", " ", "0", "7 "],
    "txn_time": [
        "6:21",
        "06:21:33",
        "25:61",
        "24:00",
        "06:21\n",
        "-1:00",
        "06:21Z",
        "06:21:60",
    ],
    "amount": [
        "$1,234.50",
        "-$5.00",
        "($5.00)",
        "12.50d",
        " $3 ",
        "$0.00",
        "1.015",
        "1e3",
        "1e13",
    ],
    "use_chip": ["CHIP TRANSACTION", " Swipe Transaction"],
    "merchant_name": ["5.64508E+18", *TEXTS],
    "merchant_city": [" online", *TEXTS],
    "merchant_state": [" ca", " ", "Far Land"],
    "zip": ["1017.0"],
    "mcc": [" 5411", "all"],
    "error_text": [
        " ",
        "No",
        "none",
        "FALSE ",
        "Bad PIN, bad pin,",
        "no,none",
        "Bad PIN,Timeout",
    ],
    "is_fraud": ["no", "No ", "TRUE", "1", "pending", "\tyes\n"],
}
_LONG_MERCHANT_NUMBERS = [
    *("5.64508E+18", "5645079084298985012"),
    *("-1.20000E+17", "-120000000000000001", "-120000000000000002"),
    "9.99999E+18",
    *("5.6451E+18", "5645100000000000007"),
]
_MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"[]",
    b"{}",
    b"ping",
    b'{"User": "1"',
    b'{"User": "\xff"}',
]
_BATCH_CELLS = {
    "User": ["7", "8", " 9 ", "guest"],
    "Card": ["0", "1", "x"],
    "event_time": ["2024-01-02T06:21:00.000+07:00", "2024-07-01 10:00", "junk", ""],
    "Year": ["2024", "2024", " 2024", "24"],
    "Month": ["1", "02", "7", "13"],
    "Day": ["2", "30", " 5"],
    "Time": ["06:21", "06:21:33", "6:21", "06:21-05:00"],
    "Transaction_Date": ["2/1/2024", "31/12/2023", "2024-01-02", "30/02/2024", "1/2"],
    "Transaction_Time": ["06:21", "06:21:00.25"],
    "Date&Time": [
        "2024-01-03T00:00:00Z",
        "2024-09-03T00:00+01:00",
        "2024-02-30T00:00Z",
    ],
    "Amount": ["$1,234.50", "3.35225E7", "-5", "n/a", "99999999999999999999"],
    "Amount_VND": ["250000.0", "7"],
}
_BATCH_HEADERS = [
    list(EXPORT_FIELDS.values()),
    sorted(EXPORT_FIELDS.values()),
    [*SOURCE_FIELDS.values(), "event_time", "Amount_VND"],
    [
        "Card",
        "Transaction_Date",
        "Transaction_Time",
        "Amount_VND",
        "Merchant_Name",
        "Date&Time",
    ],
    [
        "Date&Time",
        "user",
        "Amount",
        "Amount",
        "a.b `c`, d",
        "",
        "source_file",
        "Merchant_City",
    ],
]


def _random_time(rng: Random) -> datetime:
    return at(rng.choice(_DAYS)) + timedelta(minutes=rng.choice(_MINUTES))


def _random_transaction(rng: Random, time: datetime) -> dict:
    is_hot_key = rng.random() < 1 / 3
    row = make_transaction(
        time,
        user_id="7" if is_hot_key else str(rng.randrange(10, 38)),
        card_no="0" if is_hot_key else rng.choice("001"),
        amount=rng.choice(
            [*["$10.00", "$12.50", "$2.00"] * 5, "$-10.00", "$-12.50", "$900.00"]
        ),
        use_chip=rng.choice(["Chip Transaction", "Online Transaction"]),
        merchant_name=str(rng.randrange(2 if is_hot_key or rng.random() < 0.3 else 18)),
        merchant_city=rng.choice(["ONLINE", "Northfold", "Southfold"]),
        merchant_state=rng.choice(["CA", "CA", "NY", ""]),
        mcc=rng.choice(["5411", "5812"]),
        error_text=rng.choice(["", "", "", None, "Bad PIN", "Timeout"]),
    )
    if rng.random() < (0.6 if row["merchant_name"] == "5" else 0.03):
        row["is_fraud"] = "Yes"
    if rng.random() < 0.3:
        column = rng.choice(list(_DIRTY_VALUES))
        row[column] = rng.choice([None, "", *_DIRTY_VALUES[column]])
    return row


def generate_edge_case_messages(count: int = 1200) -> list[dict]:
    """Generate messages in offset order, with out-of-order send times."""
    rng, messages, offset = Random(2), [], 2**32
    lags = [
        0,
        0.5,
        -0.5,
        60,
        120,
        120.000001,
        3600,
        3600.001,
        86400,
        86400.001,
        9e6,
        -9e6,
    ]
    while len(messages) < count:
        time = _random_time(rng)
        value = (
            rng.choice(_MALFORMED_MESSAGES)
            if rng.random() < 0.05
            else _random_transaction(rng, time)
        )
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            offset += rng.choice([1, 1, 1, 2, 40])
            sent_at = time + timedelta(seconds=rng.choice(lags))
            messages.append(
                make_message(offset, value, sent_at, rng.choice([0, 0, 0, 0, 1]))
            )
    return messages


def _random_landed_row(rng: Random) -> dict:
    time = _random_time(rng) + rng.choice(
        [timedelta(0)] * 9 + [timedelta(seconds=7, microseconds=250)]
    )
    raw = _random_transaction(rng, time)
    edge_case_amounts = [None, 0.0, float("nan"), float("inf"), 33_522_500.0]
    amounts = [
        250_000.0,
        250_000.0,
        float(rng.randrange(1, 400)),
        rng.choice(edge_case_amounts),
    ]
    return landed(
        None if rng.random() < 0.03 else time,
        file_name=rng.choice(
            [*(f"part-{n}.parquet" for n in range(9)), "copy-1.parquet", "a.tmp"]
        ),
        landed_at=rng.choice([time, _random_time(rng)])
        + timedelta(seconds=rng.choice([0, 0.001, 600])),
        amount_vnd=(
            float(rng.randrange(10**9)) if rng.random() < 0.05 else rng.choice(amounts)
        ),
        event_hour=rng.choice([None, 25, 6]),
        error_text=rng.choice([None, ""]),
        **{
            name: raw[name]
            for name in ("user_id", "card_no", "merchant_name", "merchant_city")
        },
    )


def _random_batch_text(rng: Random, header: list[str]) -> str:
    lines = [header]
    for _ in range(rng.randrange(25)):
        cells = [
            rng.choice(_BATCH_CELLS.get(name, SINGLE_LINE_TEXTS) * 3 + [""])
            for name in header
        ]
        lines.append(
            rng.choice([cells] * 12 + [cells[:3], [*cells, "spare"], [], [" "], header])
        )
    text = make_csv_text(lines, rng.choice(["\n", "\r\n"]))
    return rng.choice([text, text, "\n" + text, text.rstrip("\r\n")])


def _random_batch_files(rng: Random) -> list[dict]:
    texts = [_random_batch_text(rng, header) for header in _BATCH_HEADERS * 5]
    texts += [None, "", "\r\n", "only,a,header\n", *texts[:4], texts[0] + "\n1,2\n"]
    names = [
        f"batch_{rng.choice(['', 'manual_', 'a b+%'])}{n}.csv"
        for n in range(len(texts))
    ]
    files = dict(zip(names, texts)) | dict.fromkeys(
        ["BATCH_1.CSV", "batch_1.csv.tmp"], texts[0]
    )
    return [
        {"file_name": name, "modified_at": at(rng.choice(_DAYS)), "file_text": text}
        for name, text in files.items()
    ]


def _random_batch_changes(files: list[dict]) -> list[dict]:
    rng = Random(3)
    return [
        {
            "change_id": change_id,
            "file_name": rng.choice([*files[:12], {"file_name": "batch_new.csv"}])[
                "file_name"
            ],
            "changed_at": at(rng.choice(_DAYS)),
            "action": rng.choice(
                ["upload", "upload", "upload", "withdraw", "WITHDRAW", None]
            ),
            "file_text": rng.choice(files)["file_text"],
        }
        for change_id in range(30)
    ]


def _random_rate_payload(rng: Random) -> str | None:
    sell_rates = ["25450.00", 25460.5, " 25470 ", "0", -1, None, "-", "25,450.00"]
    quotes = [{"currencyCode": "USD", "sell": rng.choice(sell_rates)} for _ in range(3)]
    malformed = [
        {"currencyCode": "USD"},
        {"currencyCode": "usd", "sell": 9},
        {"sell": 9},
        "USD",
        None,
    ]
    text = json.dumps({"Data": rng.sample(quotes + malformed, 4)})
    return rng.choice(
        [text] * 9 + [None, text[:-1], text + "x", f"[{text}]", '{"Data": 1}']
    )


def _random_rate_page(rng: Random) -> str | None:
    rates = [
        "25,450",
        "25.460",
        "25,470.00",
        "20,000",
        "-",
        "\n <b>25,</b>&nbsp;480&nbsp;",
    ]
    rows = "".join(
        f'<tr><td><img alt="USD">{code}</td><td>{rng.choice(rates)}</td>'
        f"<td>{rng.choice(rates)}</td></tr>"
        for code in rng.choices(["USD", "EUR", "usd"], k=3)
    )
    ignored_row = "<tr><td>USD</td><td>99,999</td></tr>"
    page = f"<table><tbody><!-- {ignored_row} -->{rows}</tbody><tfoot>{ignored_row}</tfoot></table>"
    return rng.choice([page] * 8 + [None, "<p>USD 50,000</p>"])


def _random_fetches(rng: Random, count: int) -> list[dict]:
    times = (
        at(rng.choice(_DAYS[1:5])) - timedelta(days=rng.randrange(6))
        for _ in range(count)
    )
    return [{"fetch_id": count - n, "fetched_at": time} for n, time in enumerate(times)]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(1)
    transactions = [_random_transaction(rng, _random_time(rng)) for _ in range(2000)]
    transactions += [
        make_transaction(merchant_name=name) for name in _LONG_MERCHANT_NUMBERS
    ]
    landed_rows = [_random_landed_row(rng) for _ in range(1500)]
    cache_dates = [
        "29/02/2024",
        "28/01/2024",
        "2/4/2024",
        "30/02/2024",
        "2024-04-01",
        None,
    ]
    watermarks = {
        "dashboard_full": "2024-01-30T07:00:00+07:00",
        "dashboard_basic": " 2024-02-29 00:00Z\n",
        "regional": "2024-01-30T00:00:07.00025",
        "future": "2042-01-01T00:00",
        "ancient": "1960-01-01T00:00",
        "junk": "2024-13-4",
        "blank": None,
    }
    batch_files = _random_batch_files(rng)
    return {
        "card_transactions": transactions + transactions[:150],
        "card_messages": generate_edge_case_messages(),
        "landed_transactions": landed_rows + landed_rows[:100],
        "batch_files": batch_files,
        "batch_changes": _random_batch_changes(batch_files),
        "rate_payloads": [
            fetch
            | {
                "http_status": rng.choice([200] * 6 + [None, 400]),
                "payload": _random_rate_payload(rng),
            }
            for fetch in _random_fetches(rng, 60)
        ],
        "rate_pages": [
            fetch | {"html": _random_rate_page(rng)}
            for fetch in _random_fetches(rng, 30)
        ],
        "rate_cache": [
            *(
                {"cache_date": d, "usd_sell": 25_400.0 + n}
                for n, d in enumerate(cache_dates * 2)
            ),
            *(
                {"cache_date": "31/08/2024", "usd_sell": bad_rate}
                for bad_rate in (0.0, None, float("nan"))
            ),
        ],
        "push_marks": [
            {"destination": name, "mark_text": text}
            for name, text in watermarks.items()
        ],
        "send_log": [
            {
                "run_id": rng.randrange(3) if n else 9,
                "row_no": rng.randrange(30),
                "attempt": rng.choice([1, 1, 2]),
                "logged_at": _random_time(rng),
                "outcome": rng.choice(["queued", "Queued", "failed", None]),
            }
            for n in range(150)
        ],
        "push_log": [
            {
                "run_id": rng.choice([0, 0, 0, 1]),
                "batch_no": rng.randrange(-20, 100),
                "destination": rng.choice(["regional", "ancient", "unmarked"]),
                "sent_at": _random_time(rng),
                "n_rows": rng.choice([100, 40]),
                "http_status": rng.choice([200, *[500, 429, 202, None] * 9]),
            }
            for _ in range(500)
        ],
    }
