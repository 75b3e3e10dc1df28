"""Micro-batch increments and the time ranges they can affect in a stored table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, unix_date, unix_micros

from tillflow.scratch import cached

# Beyond this many ranges a filter costs more than it saves, so the closest ranges are merged.
_MAX_RANGES = 24

# Inclusive (start, end) bounds in microseconds since the epoch.
TimeRange = tuple[int, int]


def _coalesce_ranges(ranges: list[TimeRange]) -> list[TimeRange]:
    """Merge sorted, disjoint ranges into at most `_MAX_RANGES`, preserving the largest gaps."""
    by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    starts = [0, *sorted(by_gap[: _MAX_RANGES - 1])] if ranges else []
    return [
        (ranges[a][0], ranges[b - 1][1])
        for a, b in zip(starts, [*starts[1:], len(ranges)])
    ]


@dataclass(frozen=True)
class Increment:
    """A micro-batch's rows and the time ranges that cover them."""

    rows: DataFrame
    ranges: list[TimeRange]

    def near(
        self,
        start_col: str,
        end_col: str | None = None,
        reach: timedelta = timedelta(0),
    ) -> Column:
        """Build a filter matching at least the stored rows within `reach` of the increment's times.

        A stored row spans `start_col` to `end_col`. The filter uses only simple comparisons, so it
        can be pushed down to the Parquet reader for data skipping.
        """
        margin_micros = reach // timedelta(microseconds=1)
        overlap_predicates = (
            f"({end_col or start_col} >= timestamp_micros({start - margin_micros})"
            f" AND {start_col} <= timestamp_micros({end + margin_micros}))"
            for start, end in self.ranges
        )
        return expr(" OR ".join(overlap_predicates) or "false")


@contextmanager
def cached_increment(rows: DataFrame, time: str) -> Iterator[Increment]:
    """Cache a micro-batch and yield it with the ranges covering its `time` column.

    Computing the ranges collects one row per calendar day to the driver.
    """
    with cached(rows):
        micros = unix_micros(time)
        daily_bounds = rows.groupBy(unix_date(to_date(time))).agg(
            F.min(micros), F.max(micros)
        )
        ranges = sorted((start, end) for _, start, end in daily_bounds.collect())
        yield Increment(rows, _coalesce_ranges(ranges))
