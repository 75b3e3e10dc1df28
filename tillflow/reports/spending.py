"""Spending reports over landed payments by location and time. Rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_format,
    date_sub,
    desc,
    explode,
    floor,
    hour,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    sqrt,
    timestamp_seconds,
    to_date,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from tillflow.functions import times
from tillflow.functions.money import finite_or_zero
from tillflow.functions.text import non_empty, or_empty
from tillflow.operators.ordering import sort_into_blocks, with_rank, with_running_totals
from tillflow.operators.payments import prepare_spending
from tillflow.operators.quantiles import exact_median, exact_percentile
from tillflow.scratch import ScratchTable, materialize
from tillflow.sources.tables import read_table

_REFERENCE_MONDAY = date(2024, 1, 1)
_HOURS_PER_WEEK = 7 * 24


def _read_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_spending(read_table(spark, data_dir, "landed_transactions"))


def _count_and_total_aggs() -> list[Column]:
    return [F.count("*").alias("txn_count"), F.sum("vnd").alias("total_vnd")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def minute_bucket_totals(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (10, 25, 60)
) -> DataFrame:
    """Aggregate payments into minute buckets of each width. Buckets reset on the hour."""
    minute = times.floor_time("event_time", times.MINUTE).alias("minute")
    bucket = times.bucket_minutes("minute", col("width_minutes"))
    return (
        _read_spending(spark, data_dir)
        .groupBy(minute)
        .agg(*_count_and_total_aggs())
        .withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy("width_minutes", bucket.alias("bucket_start"))
        .agg(*_sum_columns("txn_count", "total_vnd"))
    )


def merchant_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments, spend and distinct users per merchant by day, month, year and overall."""
    day = to_date("event_time")
    payments = _read_spending(spark, data_dir).select(
        or_empty("merchant_name").alias("merchant"),
        trunc(day, "year").alias("year"),
        trunc(day, "month").alias("month"),
        day.alias("day"),
        nullif("user_id", lit("")).alias("user_id"),
        "vnd",
    )
    rollup = payments.rollup("merchant", "year", "month", "day").agg(
        *_count_and_total_aggs(), count_distinct("user_id").alias("user_count")
    )
    formats = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
    grains = (when(col(grain).isNotNull(), grain) for grain in (*formats, "merchant"))
    labels = (date_format(grain, pattern) for grain, pattern in formats.items())
    return rollup.select(
        coalesce(*grains, lit("total")).alias("grain"),
        or_empty("merchant").alias("merchant_name"),
        coalesce(*labels, lit("all")).alias("period_label"),
        "txn_count",
        "total_vnd",
        "user_count",
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total and exact median for each of the week's 168 hours."""
    hour_of_week = (times.weekday_num("event_time") * 24 + hour("event_time")).alias(
        "cell"
    )
    payments = _read_spending(spark, data_dir).select(hour_of_week, "vnd")
    medians = exact_median(
        payments.where(col("vnd") > 0), ["cell"], "vnd", "median_vnd"
    )
    weekday = (col("cell") / 24).cast("int")
    return (
        spark.range(_HOURS_PER_WEEK, numPartitions=1)
        .select(col("id").cast("int").alias("cell"))
        .join(payments.groupBy("cell").agg(*_count_and_total_aggs()), "cell", "left")
        .join(medians, "cell", "left")
        .fillna(0, ["txn_count", "total_vnd"])
        .select(
            weekday.alias("weekday_num"),
            (col("cell") % 24).alias("txn_hour"),
            times.weekday_name_en(date_add(lit(_REFERENCE_MONDAY), weekday)).alias(
                "weekday_name"
            ),
            "txn_count",
            "total_vnd",
            "median_vnd",
        )
    )


def city_weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by spend and compute their ratio of weekend to weekday spend per day."""
    is_weekend = times.is_weekend("event_time") == 1
    cities = (
        _read_spending(spark, data_dir)
        .groupBy("city")
        .agg(
            count_if(~is_weekend).alias("weekday_count"),
            count_if(is_weekend).alias("weekend_count"),
            F.sum(when(~is_weekend, col("vnd")).otherwise(0.0)).alias("weekday_vnd"),
            F.sum(when(is_weekend, col("vnd")).otherwise(0.0)).alias("weekend_vnd"),
        )
    )
    totals = materialize(
        cities.withColumn("total", col("weekday_vnd") + col("weekend_vnd"))
    )
    return with_rank(totals, "total", "spend_rank").select(
        *cities.columns,
        try_divide(col("weekend_vnd") / 2, col("weekday_vnd") / 5).alias(
            "weekend_lift"
        ),
        col("spend_rank").cast("int"),
    )


def top_merchants_per_city(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top `places` merchants by spend per city and month, with their share of spend.

    Spark applies the rank limit before the window's shuffle, which limits skew from large cities.
    """
    group_keys = ["city", "month_start"]
    payments = _read_spending(spark, data_dir).where(non_empty("merchant_name"))
    payments = payments.withColumn("month_start", times.month_start("event_time"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_vnd"), "merchant_name"
    )
    top_merchants = (
        payments.groupBy(*group_keys, "merchant_name")
        .agg(*_count_and_total_aggs())
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
    )
    city_totals = payments.groupBy(*group_keys).agg(F.sum("vnd").alias("city_vnd"))
    return top_merchants.join(city_totals, group_keys).select(
        *group_keys,
        "place",
        "merchant_name",
        "txn_count",
        "total_vnd",
        try_divide("total_vnd", "city_vnd").alias("city_share"),
    )


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by spend and compute their cumulative share of total spend."""
    landed = read_table(spark, data_dir, "landed_transactions").where(
        non_empty("merchant_name")
    )
    payments = landed.select("merchant_name", finite_or_zero("amount_vnd").alias("vnd"))
    order = [desc("total_vnd"), asc("merchant_name")]
    merchants = sort_into_blocks(
        payments.groupBy("merchant_name").agg(*_count_and_total_aggs()), order
    )
    sum_columns = {"merchants": lit(1), "vnd": col("total_vnd")}
    running_totals = with_running_totals(merchants, sum_columns, col("block"), order)
    return with_rank(running_totals, "txn_count", "count_rank", among=merchants).select(
        "merchant_name",
        "txn_count",
        "total_vnd",
        col("merchants_so_far").alias("place"),
        "count_rank",
        try_divide("vnd_so_far", "vnd_overall").alias("cumulative_share"),
    )


def daily_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily spend per city with a 7-day mean, month-to-date sum and 7-day lag.

    The windows run on pre-aggregated data, with one row per city and day.
    """
    city_window = Window.partitionBy("city").orderBy("txn_date")
    fill_end_date = coalesce(
        date_sub(lead("txn_date").over(city_window), 1), "txn_date"
    )
    has_payments = col("day") == col("txn_date")
    daily_totals = (
        _read_spending(spark, data_dir)
        .groupBy("city", to_date("event_time").alias("txn_date"))
        .agg(*_count_and_total_aggs())
        .withColumn("until", fill_end_date)
        .withColumn("day", explode(sequence("txn_date", "until")))
        .select(
            "city",
            col("day").alias("txn_date"),
            when(has_payments, col("txn_count")).otherwise(0).alias("txn_count"),
            when(has_payments, col("total_vnd")).otherwise(0.0).alias("total_vnd"),
        )
    )
    month_window = Window.partitionBy("city", trunc("txn_date", "month")).orderBy(
        "txn_date"
    )
    return daily_totals.withColumns(
        {
            "avg_7d_vnd": avg("total_vnd").over(city_window.rowsBetween(-6, 0)),
            "month_to_date_vnd": F.sum("total_vnd").over(month_window),
            "week_ago_vnd": lag("total_vnd", 7).over(city_window),
        }
    )


def unusual_hours(spark: SparkSession, data_dir: str, z_limit: int = 3) -> DataFrame:
    """Return hours whose payment count has a z-score above `z_limit` for that hour of the week.

    The comparison uses integer arithmetic, so rounding cannot flag an hour exactly at the limit.
    Empty hours count toward the sample size but add nothing to the sums, so they need no rows.
    """
    epoch_hour = floor(unix_seconds("event_time") / times.HOUR).alias("hour")
    counts = (
        _read_spending(spark, data_dir)
        .groupBy(epoch_hour)
        .agg(F.count("*").alias("txn_count"))
    )
    hourly_table = ScratchTable(counts, first=F.min("hour"), last=F.max("hour"))
    first, last = (
        lit(hourly_table.measures[key]).cast("bigint") for key in ("first", "last")
    )
    spans = col("hour") - first, last - col("hour")
    n = 1 + sum(floor(span / _HOURS_PER_WEEK) for span in spans)
    hour_of_week_window = Window.partitionBy(pmod("hour", lit(_HOURS_PER_WEEK)))
    count = col("txn_count").cast("decimal(14, 0)")
    total, sum_squares = (
        F.sum(expr).over(hour_of_week_window) for expr in (count, count * count)
    )
    scored = hourly_table.rows.withColumns(
        {
            "usual_count": total.cast("double") / n,
            "excess": n * count - total,
            "scatter": n * sum_squares - total * total,
        }
    )
    scaled_dev = col("excess")
    scaled_var = col("scatter")
    return scored.where(
        (scaled_dev > 0) & (scaled_dev * scaled_dev > z_limit**2 * scaled_var)
    ).select(
        timestamp_seconds(col("hour") * times.HOUR).alias("hour_start"),
        "txn_count",
        "usual_count",
        (scaled_dev / sqrt(scaled_var)).alias("z_score"),
    )


def large_transactions(
    spark: SparkSession, data_dir: str, percentile: int = 99
) -> DataFrame:
    """Return payments above their month's exact percentile. Monthly thresholds are broadcast."""
    payments = _read_spending(spark, data_dir).where(col("vnd") > 0)
    payments = payments.withColumn("month_start", times.month_start("event_time"))
    thresholds = exact_percentile(
        payments, ["month_start"], "vnd", percentile, "threshold_vnd"
    )
    return (
        payments.join(broadcast(thresholds), "month_start")
        .where(col("amount_vnd") > col("threshold_vnd"))
        .select(
            "month_start",
            "user_id",
            "card_no",
            "event_time",
            "merchant_name",
            "merchant_city",
            "amount_vnd",
            "threshold_vnd",
        )
    )
