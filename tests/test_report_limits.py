"""Boundary tests for each report's thresholds and time windows."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import at, make_df, landed, make_transaction, write_tables
from tests.compare import collect_rows
from tests.faults import inject_failure
from tillflow.plans.history import quarantine
from tillflow.plans.merchants import open_daily_totals_table, merge_load
from tillflow.reports import (
    billing,
    conversion,
    delivery,
    networks,
    quality,
    signals,
    spending,
    users,
)
from tillflow.sources.versioned import VersionedTable

START = datetime(2024, 1, 1, 23, 30)


def after(**elapsed) -> datetime:
    return START + timedelta(**elapsed)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, columns: list[str], **tables) -> list[tuple]:
        return collect_rows(
            query(spark, write_tables(tmp_path, **tables)).select(columns).sort(columns)
        )

    return run_report


def test_double_charges_groups_charges_up_to_five_minutes_apart(report):
    rows = [make_transaction(after(minutes=minutes)) for minutes in (0, 0, 5, 10, 16)]
    columns = ["last_time", "charges", "excess_cents"]
    charge_groups = report(billing.double_charges, columns, card_transactions=rows)
    assert charge_groups == [(after(minutes=10), 4, 3000)]


def test_refunds_match_purchases_within_previous_thirty_days(report):
    times = [after(minutes=-1), START, after(days=30), after(days=30, minutes=1)]
    rows = [make_transaction(START)] * 2 + [
        make_transaction(time, amount="$-10") for time in times
    ]
    columns = ["refund_time", "purchase_time"]
    matches = report(billing.match_refunds, columns, card_transactions=rows)
    assert matches == list(zip(times, [None, START, START, None]))


def test_recurring_charge_series_ends_at_34_day_gap(report):
    rows = [make_transaction(after(days=days)) for days in (0, 0, 27, 60, 94, 124)]
    series = report(
        billing.recurring_charges, ["last_date", "charges"], card_transactions=rows
    )
    assert series == [(date(2024, 3, 1), 3)]


def test_card_velocity_counts_only_earlier_minutes(report):
    rows = [make_transaction(after(minutes=minutes)) for minutes in (0, 0, 60, 1441)]
    columns = ["event_time", "count_1h", "count_24h", "idle_minutes", "new_merchant"]
    assert [
        row[1:]
        for row in report(signals.card_velocity, columns, card_transactions=rows)
    ] == [
        (0, 0, None, True),
        (0, 0, None, True),
        (2, 2, 60, False),
        (0, 1, 1381, False),
    ]


def test_state_changes_are_detected_across_midnight(report):
    state_by_minute = {0: "CA", 60: " ny", 70: "", 121: "TX"}
    rows = [
        make_transaction(after(minutes=m), merchant_state=state)
        for m, state in state_by_minute.items()
    ]
    columns = ["from_state", "to_state", "gap_minutes"]
    changes = report(signals.rapid_state_changes, columns, card_transactions=rows)
    assert changes == [("CA", "NY", 60)]


@pytest.mark.parametrize(("weeks", "unusual"), [(10, []), (11, [(8,)])])
def test_unusual_hours_must_exceed_three_standard_deviations(report, weeks, unusual):
    rows = [landed(after(weeks=week)) for week in range(weeks)] + [landed(START)] * 7
    assert (
        report(spending.unusual_hours, ["txn_count"], landed_transactions=rows)
        == unusual
    )


def test_rows_are_compared_only_with_high_water_mark_of_earlier_refreshes(report):
    arrivals = {"10:00:00": ["09:50", "09:00"], "10:00:01": ["09:49", "09:50", "09:51"]}
    rows = [
        landed(f"2024-01-01 {time}", landed_at=at(f"2024-01-01 {arrival}"))
        for arrival, times in arrivals.items()
        for time in times
    ]
    columns = ["published_rows", "tied_rows", "late_rows"]
    assert report(delivery.rows_missed_by_mark, columns, landed_transactions=rows) == [
        (3, 1, 1)
    ]


def test_baseline_counts_empty_hours_to_year_9999_without_materializing_them(report):
    weeks = (datetime(9999, 12, 31) - START).days // 7
    rows = [landed(START), landed(after(weeks=weeks))]
    baselines = report(
        spending.unusual_hours, ["usual_count"], landed_transactions=rows
    )
    assert baselines == [(2 / (weeks + 1),)] * 2


def make_batch_file(name: str, text: str | None, **elapsed) -> dict:
    return {"file_name": name, "file_text": text, "modified_at": after(**elapsed)}


def make_request(
    batch_no: int, status: int | None, n_rows: int = 100, **elapsed
) -> dict:
    entry = {
        "run_id": 1,
        "batch_no": batch_no,
        "destination": "desk",
        "sent_at": after(**elapsed),
    }
    return entry | {"n_rows": n_rows, "http_status": status}


def test_event_time_accepts_last_second_of_day_and_rejects_hour_24(report):
    txn_times = [" 00:00 ", "23:59:59", "24:00", "6:21", None]
    rows = [make_transaction("2024-02-29", txn_time=txn_time) for txn_time in txn_times]
    rows.append(make_transaction("2024-02-29", txn_day="30"))
    columns = ["total_rows", "valid_rows", "missing_rows", "first_time", "last_time"]
    profile = report(quality.event_time_profile, columns, card_transactions=rows)
    assert profile == [
        (6, 2, 4, datetime(2024, 2, 29), datetime(2024, 2, 29, 23, 59, 59))
    ]


def test_row_counts_as_sent_if_any_attempt_was_queued(report):
    entries = [(1, 1, 1, "queued", 0)] * 2 + [
        (1, 2, 1, "failed", 0),
        (1, 2, 2, "queued", 1),
    ]
    entries += [(1, 3, 1, "Queued", 2.5), (1, 4, 3, None, 1), (2, 1, 1, "queued", 9)]
    fields = ["run_id", "row_no", "attempt", "outcome"]
    log = [
        dict(zip(fields, entry), logged_at=after(seconds=entry[-1]))
        for entry in entries
    ]
    count_columns = ["sent_rows", "failed_rows", "retried_rows"]
    columns = ["run_id", *count_columns, "success_pct", "rows_per_second"]
    runs = report(delivery.delivery_stats, columns, send_log=log)
    assert runs == [(1, 2, 2, 2, 50, 1.6), (2, 1, 0, 0, 100, None)]


def test_outage_ends_on_success_or_batch_number_gap(report):
    log = [
        make_request(1, 202),
        make_request(2, None, 40),
        make_request(2, 500, 60),
        make_request(4, 500),
    ]
    log += [make_request(5, 500), make_request(5, 200), make_request(6, 429)]
    columns = ["first_batch", "last_batch", "lost_rows", "recovered"]
    outages = report(delivery.push_outages, columns, push_log=log)
    assert outages == [(1, 2, 160, True), (4, 4, 100, True), (6, 6, 100, False)]


def test_request_counts_on_first_attempt_date_and_is_accepted_if_any_attempt_succeeds(
    report,
):
    log = [
        make_request(1, 429),
        make_request(1, 200, minutes=40),
        make_request(2, 429, 30, minutes=29),
    ]
    log.append(make_request(3, None, 5, minutes=30))
    columns = ["sent_date", "throttled_requests", "unanswered_requests"]
    columns += ["accepted_rows", "refused_rows"]
    daily_stats = report(delivery.endpoint_health, columns, push_log=log)
    assert daily_stats == [
        (date(2024, 1, 1), 1, 0, 100, 30),
        (date(2024, 1, 2), 0, 1, 0, 5),
    ]


def test_rate_audit_flags_deviation_over_five_percent_from_seven_day_baseline(report):
    rates = {1: 20_000.0, 8: 21_000.0, 15: 22_051.0, 23: 99_000.0}
    cache = [
        {"cache_date": f"{day:02d}/01/2024", "usd_sell": rate}
        for day, rate in rates.items()
    ]
    columns = ["rate_source", "rate_date", "baseline", "suspicious"]
    audit_rows = report(conversion.rate_audit, columns, rate_cache=cache)
    cached = [row[2:] for row in audit_rows if row[0] == "cache"]
    assert cached == [(None, False), (20_000, False), (21_000, True), (None, False)]


def test_fraud_risk_propagates_between_merchant_and_customers(report):
    rows = [make_transaction(user_id="a", merchant_name="m", is_fraud="Yes")]
    rows += [make_transaction(user_id="b", merchant_name="m")] * 3 + [
        make_transaction(merchant_name="x")
    ]
    nodes = report(
        networks.fraud_risk_propagation, ["node_id", "score"], card_transactions=rows
    )
    merchant_score = 0.15 * (1 + 0.85**2 + 0.85**4 + 0.85**6 + 0.85**8) + 0.85**10
    expected = {
        "m": merchant_score,
        "a": (1 - merchant_score) / 4,
        "b": (1 - merchant_score) * 3 / 4,
        "x": 0,
        "8": 0,
    }
    assert dict(nodes) == pytest.approx(expected)


def test_outliers_require_twenty_purchases_and_deviation_over_ten_times_spread(report):
    amounts = ["$9"] * 6 + ["$10"] * 6 + ["$11"] * 6 + ["$20", "$20.01"]
    rows = [make_transaction(amount=amount) for amount in amounts]
    rows += [
        make_transaction(user_id="19", amount=amount) for amount in ["$0", *amounts[1:]]
    ]
    columns = ["user_id", "cents", "median_cents", "spread_cents"]
    outliers = report(signals.user_amount_outliers, columns, card_transactions=rows)
    assert outliers == [("8", 2001, 1000, 100)]


def test_cohort_retention_includes_inactive_months(report):
    visits = [("1", "2024-01-31 23:59"), ("2", "2024-01-01"), ("1", "2024-03-01")]
    visits += [("3", "2024-02-01"), ("", "2024-09-01")]
    rows = [landed(time, user_id=user) for user, time in visits]
    columns = ["cohort_month", "months_since", "retention"]
    retention = report(users.cohort_retention, columns, landed_transactions=rows)
    expected = [(1, 0, 1), (1, 1, 0), (1, 2, 0.5), (2, 0, 1), (2, 1, 0)]
    assert [(cohort.month, *rest) for cohort, *rest in retention] == expected


def test_card_testing_flags_large_purchase_within_an_hour_of_two_dollar_probe(report):
    purchases = [
        ("1", 0, "$2"),
        ("1", 60, "$100"),
        ("1", 61, "$500"),
        ("1", 5, "$99.99"),
    ]
    purchases += [("2", 0, "$2.01"), ("2", 1, "$500")]
    rows = [
        make_transaction(after(minutes=m), card_no=card, amount=usd)
        for card, m, usd in purchases
    ]
    flagged = report(
        signals.card_testing, ["card_no", "probe_time", "cents"], card_transactions=rows
    )
    assert flagged == [("1", START, 10_000)]


def test_truncated_merchant_number_is_repaired_only_on_unique_match(report):
    names = ["5.6451E+18", "5645104000000000000", "5645106000000000000"]
    names += ["-1E+17", "-100000000000000001", "-100000000000000002"]
    rows = [make_transaction(merchant_name=name) for name in names]
    columns = ["merchant_name", "candidates", "repaired_name"]
    repairs = report(quality.repair_merchant_numbers, columns, card_transactions=rows)
    assert repairs == [("-1E+17", 2, None), ("5.6451E+18", 1, "5645104000000000000")]


def test_quarantine_counts_every_rejection_reason_per_row(spark, tmp_path):
    rows = [
        make_transaction(),
        make_transaction(is_fraud="no", txn_time="6:21"),
        make_transaction(is_fraud=None),
    ]
    counts = quarantine(make_df(spark, "card_transactions", rows), str(tmp_path))
    assert {reason: n for reason, n in counts.items() if n} == {
        "not_cleared": 2,
        "invalid_time": 1,
    }


def test_merge_load_is_idempotent_after_failed_commit(spark, tmp_path):
    totals = open_daily_totals_table(spark, str(tmp_path))
    load_df = make_df(spark, "landed_transactions", [landed()] * 2)
    merge_load(totals, load_df, "first")
    with inject_failure(VersionedTable, "commit", after=False):
        merge_load(totals, load_df, "late")
    assert totals.read().select("txn_count", "loads").collect() == [(2, 1)]
    for load_id in ("late", "late", "first"):
        merge_load(totals, load_df, load_id)
    assert totals.read().select("txn_count", "loads").collect() == [(4, 2)]
