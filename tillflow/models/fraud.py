"""An explainable fraud model for batch and streaming scoring.

The model is a logistic regression on bucketized features. Some describe the payment itself; others
compare it with stored user and merchant profiles. A score therefore depends only on the payment
and the saved model, never on the other payments being scored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    hour,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tillflow.functions.flags import is_fraud_flag
from tillflow.functions.money import signed_amount
from tillflow.functions.text import normalize_text, or_empty
from tillflow.functions.times import month_start
from tillflow.models import features
from tillflow.models.features import Feature
from tillflow.operators.payments import filter_valid_amount, filter_valid_time
from tillflow.operators.projection import (
    filter_non_null_with_barrier,
    with_pushdown_barrier,
)
from tillflow.operators.skew import salted_join
from tillflow.schemas import CARD_KEY_COLUMNS
from tillflow.scratch import ScratchTable, cached, materialize, create_scratch_folder
from tillflow.sources.tables import read_table

logger = logging.getLogger(__name__)

TRAINING_END = datetime(2024, 7, 1, tzinfo=UTC)
MAX_ITERATIONS = 100

_PAYMENT_KEY = (*CARD_KEY_COLUMNS, "event_time", "merchant_name", "cents")


@dataclass(frozen=True)
class _Profile:
    """Aggregates per `key`. `totals` maps each output column to (expression, aggregate function)."""

    name: str
    totals: dict[str, tuple[Column, Callable[[Column | str], Column]]]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def monthly(self, payments: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(value).alias(name) for name, (value, agg_fn) in self.totals.items()
        )
        return payments.groupBy(self.key, "month").agg(
            count("*").alias("_rows"), *agg_exprs
        )

    def before_each_month(self, monthly: DataFrame) -> DataFrame:
        month_window = Window.partitionBy(self.key).orderBy("month")
        prior_months = month_window.rowsBetween(Window.unboundedPreceding, -1)
        return monthly.withColumns(
            {
                name: agg_fn(name).over(prior_months)
                for name, (_, agg_fn) in self.totals.items()
            }
        )

    def overall(self, monthly: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(name).alias(name) for name, (_, agg_fn) in self.totals.items()
        )
        return monthly.groupBy(self.key).agg(F.sum("_rows").alias("_rows"), *agg_exprs)


def _profiles() -> list[_Profile]:
    not_fraud = 1 - col("fraud_flag")
    user_aggs = {
        "user_payments": (not_fraud, F.sum),
        "user_sizes": (not_fraud * col("size"), F.sum),
        "user_states": (not_fraud * col("state_bit"), bit_or),
    }
    merchant_aggs = {
        "merchant_payments": (lit(1), F.sum),
        "merchant_frauds": (col("fraud_flag"), F.sum),
    }
    return [_Profile("user", user_aggs), _Profile("merchant", merchant_aggs)]


def _transaction_features() -> dict[str, Feature]:
    return {
        "payment_size": features.amount_bucket(col("dollars")),
        "hour_of_day": Feature(hour("event_time"), 24),
        "channel": features.channel(),
        "region": features.region(),
        "merchant_category": features.hash_encode(normalize_text("mcc"), 47),
        "error_kind": features.error_kind(),
    }


def _profile_features() -> dict[str, Feature]:
    log2_ratio = (
        col("size") - try_divide("user_sizes", "user_payments")
    ) / features.SIZE_STEPS
    is_known_state = col("user_states").bitwiseAND(col("state_bit")) != 0
    # Smooth the merchant's fraud rate with a 1% prior, weighted as 20 payments.
    merchant_risk = (col("merchant_frauds") + 0.2) / (col("merchant_payments") + 20)
    return {
        "size_for_user": features.bucketize(log2_ratio, -5, 5),
        "new_state_for_user": Feature(coalesce(is_known_state.cast("int"), lit(2)), 3),
        "merchant_fraud_history": features.bucketize(log2(merchant_risk), -10, -2),
        "merchant_popularity": features.bucketize(log2("merchant_payments") / 2, 0, 6),
    }


def _feature_cardinalities() -> dict[str, int]:
    return {
        name: f.levels
        for name, f in (_transaction_features() | _profile_features()).items()
    }


def _with_feature_levels(
    payments: DataFrame, feature_specs: dict[str, Feature]
) -> DataFrame:
    return with_pushdown_barrier(
        payments, **{name: feature.level for name, feature in feature_specs.items()}
    )


def scorable_payments(raw: DataFrame, keep: Sequence[str] = _PAYMENT_KEY) -> DataFrame:
    """Return the `keep` columns and model inputs for rows with a valid timestamp and amount."""
    txn_features = _transaction_features()
    state_bucket = features.hash_encode(normalize_text("merchant_state"), 63).level
    profile_inputs = {
        "fraud_flag": is_fraud_flag(),
        "user_key": or_empty("user_id"),
        "merchant_key": or_empty("merchant_name"),
        "size": features.log_scaled_amount(col("dollars")),
        "state_bit": call_function("shiftleft", lit(1).cast("bigint"), state_bucket),
    }
    payments = _with_feature_levels(
        filter_non_null_with_barrier(
            filter_valid_time(raw), dollars=signed_amount("amount")
        ),
        txn_features,
    )
    return with_pushdown_barrier(payments, **profile_inputs).select(
        *keep, *profile_inputs, *txn_features
    )


def _fit(weighted_examples: DataFrame, max_iterations: int) -> LogisticRegressionModel:
    """Fit the regression on feature levels, with `fraud_flag` as label and `count` as weight."""
    cardinalities = _feature_cardinalities()
    # One synthetic row per class, at each feature's highest level, fixes the one-hot vector size
    # and keeps the fit well defined when the training data is empty or has a single class.
    synthetic_rows = weighted_examples.sparkSession.range(2, numPartitions=1).select(
        *(
            lit(num_levels - 1).alias(name)
            for name, num_levels in cardinalities.items()
        ),
        col("id").alias("fraud_flag"),
        lit(1).alias("count"),
    )
    encoded_cols = [f"{name}_encoded" for name in cardinalities]
    encoder = OneHotEncoder(
        inputCols=list(cardinalities), outputCols=encoded_cols, dropLast=False
    ).fit(synthetic_rows)
    assembler = VectorAssembler(inputCols=encoded_cols, outputCol="features")
    examples = assembler.transform(
        encoder.transform(weighted_examples.unionByName(synthetic_rows))
    )
    regression = LogisticRegression(
        labelCol="fraud_flag",
        weightCol="count",
        regParam=1e-3,
        maxIter=max_iterations,
        tol=1e-4,
    )
    with cached(examples.select("features", "fraud_flag", "count")) as training_data:
        model = regression.fit(training_data)
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "the fraud model has not converged after %d iterations", max_iterations
        )
    return model


def train_fraud_model(
    raw: DataFrame,
    path: str,
    until: datetime = TRAINING_END,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Train on raw transactions before `until` and save the model to a new directory at `path`.

    To prevent label leakage, each training row is joined to profiles built from earlier months.
    Duplicate examples are aggregated into one weighted row. If the fit has not converged after
    `max_iterations`, a warning is logged and the model is still saved.
    """
    history = scorable_payments(raw, keep=["event_time"]).where(
        col("event_time") < lit(until)
    )
    with ScratchTable(
        history.withColumn("month", month_start("event_time"))
    ) as payments:
        examples = payments
        for profile in _profiles():
            monthly = materialize(profile.monthly(payments))
            profile.overall(monthly).write.parquet(f"{path}/{profile.name}")
            prior_totals = profile.before_each_month(monthly)
            examples = salted_join(
                examples, prior_totals, [profile.key, "month"], "_rows"
            ).drop("_rows")
        examples = _with_feature_levels(examples, _profile_features())
        weighted_examples = examples.groupBy(
            *_feature_cardinalities(), "fraud_flag"
        ).count()
        _fit(weighted_examples, max_iterations).save(f"{path}/regression")


class FraudModel:
    """A saved fraud model that scores in Spark SQL, using two profile joins and a sum of weights."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        regression = LogisticRegressionModel.load(f"{path}/regression")
        # Round off floating-point noise caused by task completion order during training.
        self._intercept = round(regression.intercept, 4)
        weights = iter(regression.coefficients.toArray().round(4).tolist())
        self._weights = {
            name: list(islice(weights, n))
            for name, n in _feature_cardinalities().items()
        }
        self._profiles = {
            p.key: spark.read.parquet(f"{path}/{p.name}") for p in _profiles()
        }

    def effects(self) -> dict[str, Column]:
        """Return each feature's contribution to a scored row's log-odds of fraud."""
        return {
            name: get(lit(weights), name) for name, weights in self._weights.items()
        }

    def score(self, payments: DataFrame) -> DataFrame:
        """Add the fraud probability as `score` to batch or streaming `scorable_payments` output."""
        for key, profile in self._profiles.items():
            payments = salted_join(payments, profile, [key], "_rows", "left").drop(
                "_rows"
            )
        log_odds = sum(self.effects().values(), lit(self._intercept))
        payments = _with_feature_levels(payments, _profile_features())
        return with_pushdown_barrier(payments, score=1 / (1 + exp(-log_odds)))


def area_under_roc(scored: DataFrame) -> float:
    """Compute the ROC AUC of `score` against `fraud_flag`."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="fraud_flag"
    )
    return evaluator.evaluate(scored)


def _score_later_payments(
    spark: SparkSession, data_dir: str, until: datetime, max_iterations: int
) -> tuple[FraudModel, DataFrame]:
    raw = filter_valid_amount(read_table(spark, data_dir, "card_transactions"))
    path = f"{create_scratch_folder(spark)}/model"
    train_fraud_model(raw, path, until, max_iterations)
    model = FraudModel(spark, path)
    return model, model.score(
        scorable_payments(raw).where(col("event_time") >= lit(until))
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    until: datetime = TRAINING_END,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on transactions before `until` and predict the fraud probability of the rest."""
    _, scored = _score_later_payments(spark, data_dir, until, max_iterations)
    scores = ScratchTable(
        scored.select(*_PAYMENT_KEY, "fraud_flag", "score"),
        payments=count("*"),
        frauds=count_if(col("fraud_flag") == 1),
    )
    if 0 < scores.measures["frauds"] < scores.measures["payments"]:
        auc = area_under_roc(scores.rows)
        logger.info(
            "area under the ROC curve on the later %s: %.3f", scores.measures, auc
        )
    return scores.rows


def fraud_score_reasons(
    spark: SparkSession,
    data_dir: str,
    until: datetime = TRAINING_END,
    min_score: float = 0.2,
    max_reasons: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the top contributing features for each high-scoring transaction from `until` onward.

    `odds_factor` is the multiplier a feature applies to the odds of fraud, relative to its mean
    effect across all scored payments. The model is additive, so these factors are exact.
    """
    model, scored = _score_later_payments(spark, data_dir, until, max_iterations)
    output_cols = [*_PAYMENT_KEY, "score"]
    effects = model.effects()
    effects_table = ScratchTable(
        scored.withColumns(effects).select(*output_cols, *effects),
        **{name: avg(name) for name in effects},
    )
    factors = {
        name: exp(col(name) - (mean or 0.0))
        for name, mean in effects_table.measures.items()
    }
    reasons = (
        struct(factor.alias("odds_factor"), lit(name).alias("reason"))
        for name, factor in factors.items()
    )
    top_reasons = F.slice(sort_array(array(*reasons), asc=False), 1, max_reasons)
    return (
        effects_table.rows.where(col("score") >= min_score)
        .select(*output_cols, posexplode(top_reasons))
        .select(
            *output_cols,
            (col("pos") + 1).alias("reason_rank"),
            "col.reason",
            "col.odds_factor",
        )
        .where(col("odds_factor") > 1)
    )
