"""User value (RFM) and cohort retention reports over landed payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    to_date,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from tillflow.functions.text import non_empty
from tillflow.functions.times import month_start
from tillflow.operators.ordering import value_distribution
from tillflow.operators.payments import prepare_spending
from tillflow.scratch import ScratchTable
from tillflow.sources.tables import read_table

SCORE_LEVELS = 5


def _read_user_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_table(spark, data_dir, "landed_transactions")
    return prepare_spending(landed.where(non_empty("user_id")))


def _build_quantile_scores(users: DataFrame, measures: list[str]) -> dict[str, Column]:
    """Build a score expression per measure from the share of users with a strictly lower value.

    Only the lower bound of each score level is collected, so scoring the users needs no join.
    """
    unpivoted = users.unpivot([], measures, "measure", "value")
    counts = value_distribution(unpivoted, "value", ["measure"])
    level = expr(f"1 + {SCORE_LEVELS} * (n_so_far - n) div n_overall").alias("level")
    lower_bounds = (
        counts.groupBy("measure", level).agg(F.min("value").alias("floor")).collect()
    )
    scores = dict.fromkeys(measures, lit(1))
    for measure, level, lower_bound in sorted(lower_bounds):
        scores[measure] = when(col(measure) >= lower_bound, level).otherwise(
            scores[measure]
        )
    return scores


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and monetary value (RFM)."""
    totals = (
        _read_user_spending(spark, data_dir)
        .groupBy("user_id")
        .agg(
            unix_date(to_date(F.max("event_time"))).alias("last_day"),
            count("*").alias("txn_count"),
            F.sum("vnd").alias("total_vnd"),
        )
    )
    users = ScratchTable(totals, last_day=F.max("last_day"))
    scores = _build_quantile_scores(users.rows, ["last_day", "txn_count", "total_vnd"])
    return users.rows.select(
        "user_id",
        (lit(users.measures["last_day"]).cast("int") - col("last_day")).alias(
            "idle_days"
        ),
        "txn_count",
        "total_vnd",
        scores["last_day"].alias("recency_score"),
        scores["txn_count"].alias("frequency_score"),
        scores["total_vnd"].alias("value_score"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of first payment.

    The number of calendar months bounds both the per-user sets and the final cohort matrix.
    """
    active_months = collect_set(month_start("event_time")).alias("months")
    month_offset = months_between("month", "cohort_month").cast("int")
    cohorts = (
        _read_user_spending(spark, data_dir)
        .groupBy("user_id")
        .agg(active_months)
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct(month_offset, "count"))).alias(
                "active"
            ),
            F.max("month").alias("month"),
        )
        .withColumn("month", F.max("month").over(Window.partitionBy()))
        .withColumn("months_since", explode(sequence(lit(0), month_offset)))
    )
    cohort_size = col("active")[0]
    active = zeroifnull(try_element_at("active", "months_since"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_users"),
        active.alias("active_users"),
        (active / cohort_size).alias("retention"),
    )
