"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.awkward import generate_edge_case_messages, generate_edge_case_tables
from tests.builders import (
    add_parquet_file,
    at,
    make_df,
    landed,
    make_transaction,
    write_tables,
)
from tests.compare import collect_rows, run_sql
from tillflow.crosscheck import expand_sql
from tillflow.models import anomalies, forecast, fraud, segments
from tillflow.operators.messages import json_decode
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.scoring import FraudScorer, stream_fraud_scoring


def area_under_curve(scored_df) -> float:
    pdf = scored_df.select("fraud_flag", "score").toPandas()
    num_positives = (pdf.fraud_flag == 1).sum()
    num_negatives = (pdf.fraud_flag == 0).sum()
    assert np.isfinite(pdf.score).all()
    return (
        pdf.score.rank()[pdf.fraud_flag == 1].mean() - (num_positives + 1) / 2
    ) / num_negatives


def count_where(data_dir: str, table: str, condition: str) -> int:
    sql = f"-- uses: {table}\nSELECT count(*) FROM {table} WHERE cents IS NOT NULL AND {condition}"
    return collect_rows(run_sql(data_dir, expand_sql(sql)))[0][0]


def write_transactions(data_dir: Path, rows: list[dict]) -> str:
    data_dir.mkdir()
    return write_tables(data_dir, card_transactions=rows)


def test_fraud_scores_ignore_future_labels_and_rows(spark, tmp_path):
    history = [
        row
        for row in generate_edge_case_tables()["card_transactions"]
        if row["txn_month"] != "8"
    ]
    null_fields = dict.fromkeys(
        ["user_id", "merchant_name", "merchant_state", "mcc", "use_chip"]
    )
    holdout_rows = [
        make_transaction("2024-07-01 00:00", user_id="7"),
        make_transaction("2024-07-02", **null_fields),
    ]
    relabelled = [row | {"is_fraud": "Yes"} for row in holdout_rows]
    future_rows = [make_transaction("2024-07-03", user_id="7", is_fraud="Yes")] * 50

    def score_holdout(name: str, rows: list[dict]) -> list[float]:
        scored_df = fraud.fraud_classifier(
            spark, write_transactions(tmp_path / name, history + rows)
        )
        holdout_df = scored_df.where("event_time <= '2024-07-02'").orderBy("event_time")
        return [row.score for row in holdout_df.collect()]

    original = score_holdout("original", holdout_rows)
    assert len(original) == 2 and all(0 < score < 1 for score in original)
    assert score_holdout("changed", relabelled + future_rows) == pytest.approx(
        original, rel=1e-8
    )


def test_top_score_reason_is_the_predictive_feature(spark, tmp_path):
    legitimate_rows = [
        make_transaction(f"2024-0{1 + n % 8}-05 12:00", user_id=str(n % 41))
        for n in range(800)
    ]
    night_fraud_rows = [
        row | {"txn_time": "03:00", "is_fraud": "Yes"} for row in legitimate_rows[:80]
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=legitimate_rows + night_fraud_rows
    )
    reasons = fraud.fraud_score_reasons(spark, data_dir).collect()
    assert [row.reason for row in reasons if row.reason_rank == 1] == [
        "hour_of_day"
    ] * 20
    assert all(row.odds_factor > 1 and row.score >= 0.2 for row in reasons)


def test_stream_scores_meet_auc_threshold(spark, sample_dir):
    scored_df = stream_fraud_scoring(spark, sample_dir)
    assert scored_df.count() == count_where(
        sample_dir, "messages", "event_time IS NOT NULL"
    )
    assert area_under_curve(scored_df) >= 0.85


def test_stream_scores_match_batch_scores_across_restarts(spark, tmp_path, as_if_huge):
    model_path = f"{tmp_path}/model"
    messages = generate_edge_case_messages()
    history_df = make_df(
        spark, "card_transactions", generate_edge_case_tables()["card_transactions"]
    )
    fraud.train_fraud_model(history_df, model_path)
    topic = FolderTopic(f"{tmp_path}/topic")
    for message_batch in (messages[::2], messages[1::2]):
        add_parquet_file(tmp_path / "topic", "card_messages", message_batch)
        scorer = FraudScorer(spark, model_path, f"{tmp_path}/scorer")
        streamed_df = scorer.catch_up(
            topic.subscribe(spark, scorer.progress, skip_backlog=False)
        )
    decoded_df = json_decode(make_df(spark, "card_messages", messages))
    batch_df = fraud.FraudModel(spark, model_path).score(
        fraud.scorable_payments(decoded_df, ["msg_offset"])
    )
    columns = ["msg_offset", "score"]
    assert sorted(streamed_df.select(columns).collect()) == sorted(
        batch_df.select(columns).collect()
    )


def test_anomaly_scores_ignore_labels(spark, awkward_dir, tmp_path, as_if_huge):
    relabelled = [
        row | {"is_fraud": "Yes"}
        for row in generate_edge_case_tables()["card_transactions"]
    ]
    original_scores, relabelled_scores = (
        Counter(
            anomalies.unlabelled_anomaly_scores(spark, data_dir)
            .drop("fraud_flag")
            .collect()
        )
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, card_transactions=relabelled),
        )
    )
    assert original_scores == relabelled_scores and all(
        math.isfinite(row.score) for row in original_scores
    )


def test_segments_are_compact(spark, sample_dir):
    users = segments.user_segments(spark, sample_dir).toPandas()
    features = users[list(segments.BEHAVIOUR_FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array([scaled[users.segment == n].mean(axis=0) for n in range(5)])
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.9
    assert ((scaled - centroids[users.segment]) ** 2).sum() <= 0.5 * (scaled**2).sum()


def test_single_user_features_use_only_valid_payments(spark, tmp_path):
    sunday = landed("2024-01-07 06:59", amount_vnd=math.e, merchant_city=" Online")
    monday = landed("2024-01-08 16:00", amount_vnd=math.e**2, merchant_city=None)
    invalid = [
        landed(None),
        *(landed(amount_vnd=amount) for amount in (0.0, None, math.inf, math.nan)),
    ]
    low_activity = [landed(user_id="thin")] * 9
    data_dir = write_tables(
        tmp_path,
        landed_transactions=[sunday] * 2 + [monday] * 8 + invalid + low_activity,
    )
    (user,) = segments.user_segments(spark, data_dir).collect()
    assert user[1:] == pytest.approx((1.8, 14, 0.2, 0.2, 0))


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample_dir):
    sql = "-- uses: landed\nSELECT city, time_bucket(INTERVAL 2 HOUR, event_time) FROM landed"
    counts = Counter(collect_rows(run_sql(sample_dir, expand_sql(sql))))
    week_start = datetime(2024, 9, 10)
    week = timedelta(days=7)
    squared_errors = Counter()
    for city, start, actual, predicted in collect_rows(
        forecast.city_volume_forecast(spark, sample_dir)
    ):
        assert actual == counts[city, start] and predicted >= 0
        seasonal_naive = counts[city, week_start + (start - week_start) % week]
        mean = sum(counts[city, week_start + n * week / 84] for n in range(84)) / 84
        for name, value in (
            ("model", predicted),
            ("repeated", seasonal_naive),
            ("mean", mean),
        ):
            squared_errors[name] += (value - actual) ** 2
    assert squared_errors["model"] < min(
        squared_errors["repeated"], squared_errors["mean"]
    )


def test_forecast_has_no_leakage_from_forecast_horizon(spark, awkward_dir, tmp_path):
    future_rows = [
        landed(at("2024-09-17"), merchant_city=city)
        for city in ("Northfold", "Newtown")
    ]
    rows = generate_edge_case_tables()["landed_transactions"] + future_rows
    original, with_future_rows = (
        {
            row[:2]: row.forecast
            for row in forecast.city_volume_forecast(spark, data_dir).collect()
        }
        for data_dir in (awkward_dir, write_tables(tmp_path, landed_transactions=rows))
    )
    assert len(original) == 168 * len(
        {city for city, _ in original}
    ) and with_future_rows == pytest.approx(original)
