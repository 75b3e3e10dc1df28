"""Test blockwise operators against reference implementations, with a hot key and many ties."""

import math
import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tillflow.operators import ordering, quantiles, skew

pytestmark = pytest.mark.usefixtures("as_if_huge")

RNG = Random(3)
ROWS = [
    (
        RNG.choice("aaabcde"),
        3 * n - 500,
        RNG.choice([7, RNG.randrange(-300, 300), 10 ** (n % 13)]),
    )
    for n in range(900)
] + [("lone", 0, 5)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, id bigint, value bigint")


def values_by_key() -> dict[str, list[int]]:
    groups = defaultdict(list)
    for key, _, value in ROWS:
        groups[key].append(value)
    return groups


def test_row_numbers_are_consecutive_and_follow_sort_order(rows):
    numbered = (
        ordering.with_row_number(rows, [col("value")], "n").orderBy("n").collect()
    )
    assert [row.n for row in numbered] == list(range(1, len(ROWS) + 1))
    assert [row.value for row in numbered] == sorted(value for _, _, value in ROWS)
    assert sorted(row[:3] for row in numbered) == sorted(ROWS)


def test_ranks_count_strictly_greater_values(rows):
    ranked = ordering.with_rank(rows, "value", "place").collect()
    assert len(ranked) == len(ROWS)
    assert all(
        row.place == 1 + sum(value > row.value for *_, value in ROWS) for row in ranked
    )


def test_lag_values_cross_block_boundaries(rows):
    result_df = ordering.with_lag_values(rows, ["key"], "id", col("value"), depth=3)
    actual = defaultdict(list)
    for row in result_df.orderBy("id").collect():
        actual[row.key].append(row.previous)
    for key, values in values_by_key().items():
        padded = [None] * 3 + values
        assert actual[key] == [padded[n : n + 3][::-1] for n in range(len(values))]


def test_exact_median(rows):
    medians = dict(quantiles.exact_median(rows, ["key"], "value", "median").collect())
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key().items()
    }


@pytest.mark.parametrize("percent", [1, 90, 100])
def test_exact_percentile(rows, percent):
    actual = dict(
        quantiles.exact_percentile(rows, ["key"], "value", percent, "p").collect()
    )
    assert actual == {
        key: sorted(values)[math.ceil(len(values) * percent / 100) - 1]
        for key, values in values_by_key().items()
    }


def test_salted_join_matches_plain_join_beyond_hot_key_limit(rows, monkeypatch):
    monkeypatch.setattr(skew, "_slices", lambda _: 3)
    lookup_df = rows.where("key != 'b'").groupBy("key").count()
    salted_df = skew.salted_join(rows, lookup_df, ["key"], "count", "left")
    assert Counter(salted_df.collect()) == Counter(
        rows.join(lookup_df, "key", "left").collect()
    )


def test_hot_keys_are_detected_by_share_of_total_rows(spark):
    key_counts = [("a", 10**12), ("b", 4 * 10**10), ("c", 3 * 10**10), ("d", 1)]
    hot_keys_df = skew._find_hot_keys(
        spark.createDataFrame(key_counts, "key string, n long"), ["key"], "n"
    )
    assert sorted(row.key for row in hot_keys_df.collect()) == ["a", "b"]


def test_duplicate_rows_of_a_hot_key_get_different_salts(spark):
    duplicates_df = spark.range(0, 6000, 1, 12).select(
        lit("a").alias("key"), lit(6000).alias("n")
    )
    salt_counts = skew.with_salt(duplicates_df, "n").groupBy("salt").count().collect()
    assert max(row["count"] for row in salt_counts) <= 1500
