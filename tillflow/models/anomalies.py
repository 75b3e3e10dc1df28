"""Unsupervised anomaly scoring of payments against each user's typical behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, get, hour, lit, log

from tillflow.functions.flags import is_fraud_flag
from tillflow.functions.text import normalize_text, non_empty
from tillflow.models import features
from tillflow.models.features import Feature
from tillflow.operators.payments import filter_valid_amount, filter_valid_time
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.operators.skew import salted_join
from tillflow.schemas import CARD_KEY_COLUMNS
from tillflow.scratch import ScratchTable
from tillflow.sources.tables import read_table

# Pseudocount of payments that smooths each user's profile towards the global distribution.
_PRIOR_PAYMENTS = 10
# Keeps the variance above zero for users who always pay the same amount.
_MIN_SIZE_VARIANCE = 16.0


def _behaviour_features() -> dict[str, Feature]:
    return {
        "time_of_day": Feature((hour("event_time") / 3).cast("int"), 8),
        "channel": features.channel(),
        "state": features.hash_encode(normalize_text("merchant_state"), 29),
    }


def _feature_surprisal(
    name: str, count_cols: list[str], global_totals: dict[str, int]
) -> Column:
    """Return the negative log of this level's smoothed frequency in the user's other payments."""
    user_count = get(f"{name}_counts", name) - 1
    prior = get(
        lit([global_totals[col] / global_totals["n"] for col in count_cols]), name
    )
    return -log(
        (user_count + _PRIOR_PAYMENTS * prior) / (F.col("n") - 1 + _PRIOR_PAYMENTS)
    )


def _amount_surprisal(global_totals: dict[str, int]) -> Column:
    """Return half the squared z-score of the log-scaled amount against the user's profile."""
    prior_weight = _PRIOR_PAYMENTS / global_totals["n"]
    mean, mean_square = (
        (F.col(name) + prior_weight * global_totals[name])
        / (F.col("n") + _PRIOR_PAYMENTS)
        for name in ("sizes", "squares")
    )
    return (F.col("size") - mean) ** 2 / (
        2 * (mean_square - mean**2 + _MIN_SIZE_VARIANCE)
    )


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's surprisal in nats, given its user's amount, time, channel and state profile.

    `fraud_flag` is passed through for evaluation only and does not affect the scores.
    """
    feature_defs = _behaviour_features()
    raw = read_table(spark, data_dir, "card_transactions").where(non_empty("user_id"))
    output_cols = [
        *CARD_KEY_COLUMNS,
        "event_time",
        "merchant_name",
        "cents",
        "fraud_flag",
    ]
    featurized = with_pushdown_barrier(
        filter_valid_amount(filter_valid_time(raw)),
        fraud_flag=is_fraud_flag(),
        size=features.log_scaled_amount(F.col("cents") / 100),
        **{name: feature.level for name, feature in feature_defs.items()},
    )
    payments = featurized.select(*output_cols, "size", *feature_defs)

    count_cols = {
        name: [f"{name}_{n}" for n in range(feature.levels)]
        for name, feature in feature_defs.items()
    }
    log_amount = F.col("size")
    aggs = {
        "n": count("*"),
        "sizes": F.sum(log_amount),
        "squares": F.sum(log_amount * log_amount),
    }
    for name, columns in count_cols.items():
        aggs |= {column: count_if(F.col(name) == n) for n, column in enumerate(columns)}
    user_stats = ScratchTable(
        payments.groupBy("user_id").agg(
            *(expr.alias(name) for name, expr in aggs.items())
        ),
        **{name: F.sum(name) for name in aggs},
    )
    global_totals = {name: total or 1 for name, total in user_stats.measures.items()}
    profiles = user_stats.rows.withColumns(
        {f"{n}_counts": array(*c) for n, c in count_cols.items()}
    )

    surprisals = (
        _feature_surprisal(name, columns, global_totals)
        for name, columns in count_cols.items()
    )
    score = sum(surprisals, _amount_surprisal(global_totals))
    return salted_join(payments, profiles, ["user_id"], "n").select(
        *output_cols, score.alias("score")
    )
