"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from tests.builders import at, landed, make_transaction, write_tables
from tillflow.reports import sketches


def test_active_user_estimates_are_within_tolerance_for_every_window(spark, tmp_path):
    rng = Random(8)
    visits = [
        (
            rng.choice("aaab"),
            at("2024-01-20") + timedelta(days=3 * rng.randrange(16)),
            str(user),
        )
        for user in rng.choices(range(20_000), k=40_000)
    ]
    rows = [
        landed(t, merchant_city=f" {city.upper()}", user_id=user)
        for city, t, user in visits
    ]
    invalid_rows = [landed(None), landed(user_id=None), landed(user_id="")]
    data_dir = write_tables(
        tmp_path, landed_transactions=rows + rows[:5000] + invalid_rows
    )
    results = sketches.approx_active_users(spark, data_dir).collect()
    assert len(results) == 3 * 16
    for city, day, *estimates in results:
        visit_ages = [
            ((day - t.date()).days, user) for c, t, user in visits if city in (c, "ALL")
        ]
        for estimate, window_days in zip(estimates, (1, 30, day.day)):
            exact = len({user for age, user in visit_ages if 0 <= age < window_days})
            assert abs(estimate - exact) <= 0.03 * exact


def test_quantile_rank_error_is_within_tolerance(spark, tmp_path):
    rng, amounts = Random(9), defaultdict(list)
    for mcc in rng.choices(["5411", "5812"], [9, 1], k=40_000) + [None]:
        amounts[mcc].append(1 + int(rng.lognormvariate(7, 1.5)))
    rows = [
        make_transaction(mcc=m, amount=f"${c / 100}")
        for m, cents in amounts.items()
        for c in cents
    ]
    excluded_rows = [
        make_transaction(amount=amount) for amount in ("$-5", "$0", "n/a", None)
    ]
    data_dir = write_tables(tmp_path, card_transactions=rows + excluded_rows)
    groups = sketches.approx_amount_quantiles(spark, data_dir).collect()
    assert len(groups) == 3
    for mcc, _, count, *estimates in groups:
        cents = sorted(amounts[mcc or None])
        assert count == len(cents)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(cents, estimate) <= (quantile + 0.002) * count
            assert bisect_right(cents, estimate) >= (quantile - 0.002) * count


def test_heavy_hitters_are_detected_when_merchants_outnumber_counters(spark, tmp_path):
    counts = Counter({"giant": 20_000, "just in": 400, "just out": 319})
    counts.update(map(str, range(80_000 - counts.total())))
    names = Random(10).sample(list(counts.elements()), 80_000)
    rows = [make_transaction(merchant_name=name) for name in [*names, "", None]]
    result_df = sketches.approx_heavy_merchants(
        spark, write_tables(tmp_path, card_transactions=rows)
    )
    estimates = {row.merchant_name: row for row in result_df.collect()}
    assert set(estimates) == {"giant", "just in"}
    for name, row in estimates.items():
        assert row.month_rows == 80_000 and abs(row.est_count - counts[name]) <= 80
