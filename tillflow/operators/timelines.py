"""Gap-based sessionization and as-of lookups of the nearest event.

Rows are pre-aggregated by key and time bucket, so a key's window contains at most one row per
bucket, regardless of how many input rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count_if, desc, last, lit, when

from tillflow.functions.times import floor_time
from tillflow.operators.skew import salted_join
from tillflow.scratch import materialize

Aggregate = Callable[[str], Column]


def as_spans(events: DataFrame, time_col: str) -> DataFrame:
    """Convert events to zero-length spans for `merge_spans`."""
    return events.withColumns({"first_time": col(time_col), "last_time": col(time_col)})


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each key's (first_time, last_time) spans into sessions with gaps of at most `max_gap`.

    `max_gap` must be at least one second. `measures` maps columns to aggregates that can be
    reapplied to partial results, such as sum or min. The output is valid input, so a stream can
    incrementally merge new events into its stored sessions.
    """
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {
            "first_time": F.min,
            "last_time": F.max,
            **measures,
        }.items()
    ]
    time_bucket = floor_time("first_time", int(max_gap.total_seconds())).alias("_slot")
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, time_bucket)
        .agg(*agg_exprs)
        .withColumn("_after_gap", col("first_time") > previous_end + max_gap)
        .withColumn("_chain", count_if("_after_gap").over(window))
        .groupBy(*keys, "_chain")
        .agg(*agg_exprs)
        .drop("_chain")
    )


def with_nearest_time(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the time of the nearest event with the same key, or null if none is within `tolerance`.

    A positive `tolerance` searches forward and a negative one backward; both bounds are inclusive.
    The row count of `df` is preserved, and its rows are never joined to individual events.
    """
    is_forward = tolerance > timedelta(0)
    timeline = (
        df.select(*keys, time_col, lit(True).alias("_probe"))
        .union(events.select(*keys, time_col, lit(False)))
        .groupBy(*keys, time_col)
        .agg(
            count_if("_probe").alias("_probes"), bool_or(~col("_probe")).alias("_event")
        )
    )
    window = Window.partitionBy(*keys).orderBy(
        desc(time_col) if is_forward else asc(time_col)
    )
    nearest_time = last(when(col("_event"), col(time_col)), ignorenulls=True).over(
        window
    )
    cutoff = col(time_col) + tolerance
    in_range = col(output_col) <= cutoff if is_forward else col(output_col) >= cutoff
    matches = timeline.withColumn(output_col, nearest_time).where(
        (col("_probes") > 0) & in_range
    )
    matches = materialize(matches.drop("_event"))
    return salted_join(df, matches, [*keys, time_col], "_probes", "left").drop(
        "_probes"
    )
