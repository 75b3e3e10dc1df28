"""Tests for producing raw CSV rows to a topic. Kafka options are checked without a broker."""

import csv
import json
from unittest.mock import DEFAULT, MagicMock

import pytest
from pyspark.sql.functions import col, when

from tests.awkward import TEXTS
from tests.builders import make_csv_text, make_transaction, write_source_csv
from tillflow.plans.produce import produce
from tillflow.schemas import SOURCE_FIELDS
from tillflow.sources import topics
from tillflow.sources.topics import FolderTopic, KafkaTopic, resolve_topic

FIELD_NAMES = list(SOURCE_FIELDS.values())


def read_sent_messages(spark, topic: FolderTopic) -> list[dict]:
    return [
        json.loads(m.msg_value)
        for m in topic.read(spark).orderBy("msg_offset").collect()
    ]


def test_sends_every_row_verbatim(spark, tmp_path):
    rows = [make_transaction(merchant_city=text, is_fraud="Yes") for text in TEXTS * 2]
    rows.append(dict.fromkeys(SOURCE_FIELDS, ""))
    topic = FolderTopic(f"{tmp_path}/topic")
    report = produce(spark, write_source_csv(tmp_path / "raw.csv", rows), topic)
    assert (report.total_rows, report.sent_rows, report.failed_rows) == (
        len(rows),
        len(rows),
        0,
    )
    assert read_sent_messages(spark, topic) == [
        dict(zip(FIELD_NAMES, row.values())) for row in rows
    ]


def test_columns_resolve_by_name_and_offsets_increase_across_runs(spark, tmp_path):
    values = list(make_transaction().values())
    (tmp_path / "raw.csv").write_text(
        make_csv_text([["x.y", *FIELD_NAMES[::-1]], ["extra", *values[::-1]]])
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        produce(spark, f"{tmp_path}/raw.csv", topic)
    assert [list(value.items()) for value in read_sent_messages(spark, topic)] == [
        list(zip(FIELD_NAMES, values))
    ] * 2
    first, second = topic.read(spark).orderBy("sent_at").collect()
    assert first.msg_key == b"2" and first.msg_offset < second.msg_offset


def test_missing_file_or_column_raises_before_sending(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    with pytest.raises(FileNotFoundError):
        produce(spark, f"{tmp_path}/raw.csv", topic)
    (tmp_path / "raw.csv").write_text(
        make_csv_text([FIELD_NAMES[:-1], FIELD_NAMES[:-1]])
    )
    with pytest.raises(ValueError, match="Is Fraud"):
        produce(spark, f"{tmp_path}/raw.csv", topic)
    assert not (tmp_path / "topic").exists()


@pytest.mark.parametrize(("failures", "sent_rows"), [(2, 1), (3, 0)])
def test_send_is_attempted_up_to_three_times(
    spark, tmp_path, monkeypatch, failures, sent_rows
):
    side_effects = [OSError("disk away")] * failures + [DEFAULT]
    mock_append = MagicMock(wraps=topics.append_once, side_effect=side_effects)
    monkeypatch.setattr(topics, "append_once", mock_append)
    source = write_source_csv(tmp_path / "raw.csv", [make_transaction()])
    report = produce(spark, source, FolderTopic(f"{tmp_path}/topic"))
    assert (mock_append.call_count, report.sent_rows, report.failed_rows) == (
        3,
        sent_rows,
        1 - sent_rows,
    )


def test_only_rejected_messages_are_retried_and_counted_as_failed(
    spark, tmp_path, monkeypatch
):
    rejected_keys = iter([["1", "2"], ["2"], ["2"]])
    monkeypatch.setattr(
        FolderTopic,
        "refusal",
        lambda _: when(col("msg_key").isin(next(rejected_keys)), "full"),
    )
    source = write_source_csv(
        tmp_path / "raw.csv", (make_transaction(card_no=n) for n in "00112")
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    report = produce(spark, source, topic, given_up=f"{tmp_path}/lost")
    assert (report.total_rows, report.sent_rows, report.failed_rows) == (5, 4, 1)
    assert [message["Card"] for message in read_sent_messages(spark, topic)] == list(
        "0011"
    )
    assert sorted(report.by_key().collect()) == [
        ("0", 2, 2, 0, 0, 2, 100),
        ("1", 2, 2, 0, 2, 4, 100),
        ("2", 1, 0, 1, 1, 3, 0),
    ]
    dead_letter_df = spark.read.parquet(f"{tmp_path}/lost").select(
        "msg_key", "refusal", "attempts"
    )
    assert dead_letter_df.collect() == [("2", "full", 3)]


def test_retries_and_report_do_not_reread_source(spark, tmp_path, monkeypatch):
    def write_and_change_source(
        topic, messages_df, original_write=FolderTopic.write
    ) -> None:
        original_write(topic, messages_df)
        write_source_csv(
            tmp_path / "raw.csv", (make_transaction(card_no=n) for n in "777")
        )

    rejected_keys = iter([["1"], []])
    monkeypatch.setattr(
        FolderTopic,
        "refusal",
        lambda _: when(col("msg_key").isin(next(rejected_keys)), "full"),
    )
    monkeypatch.setattr(FolderTopic, "write", write_and_change_source)
    source = write_source_csv(
        tmp_path / "raw.csv", (make_transaction(card_no=n) for n in "001")
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    report = produce(spark, source, topic)
    assert [message["Card"] for message in read_sent_messages(spark, topic)] == list(
        "001"
    )
    assert sorted(report.by_key().collect()) == [
        ("0", 2, 2, 0, 0, 2, 100),
        ("1", 1, 1, 0, 1, 2, 100),
    ]


@pytest.mark.parametrize(
    ("error", "sent_rows"), [(None, 1), (OSError("broker away"), 0)]
)
def test_kafka_receives_no_oversized_or_duplicate_messages(
    spark, tmp_path, monkeypatch, error, sent_rows
):
    def fake_write(_, messages_df) -> None:
        sent_keys.extend(message.msg_key for message in messages_df.collect())
        if error:
            raise error

    sent_keys = []
    rows = [make_transaction(card_no="1"), make_transaction(zip="9" * 600)]
    monkeypatch.setattr(KafkaTopic, "write", fake_write)
    topic = KafkaTopic("a:1", "payments", {"max.request.size": "900"})
    report = produce(spark, write_source_csv(tmp_path / "raw.csv", rows), topic)
    assert (sent_keys, report.sent_rows, report.total_rows) == (["1"], sent_rows, 2)


def test_kafka_options():
    assert resolve_topic("kafka://a:1,b:2/payments") == KafkaTopic(
        "a:1,b:2", "payments"
    )
    topic = KafkaTopic("a:1", "payments", {"acks": "all"})
    messages_df, spark = MagicMock(), MagicMock()

    topic.write(messages_df)
    write_options = messages_df.select().write.format("kafka").options.call_args.kwargs
    assert (write_options["topic"], write_options["kafka.bootstrap.servers"]) == (
        "payments",
        "a:1",
    )
    assert (write_options["kafka.acks"], write_options["kafka.retries"]) == ("all", "3")

    topic.subscribe(spark, "progress", skip_backlog=True)
    read_options = spark.readStream.format("kafka").options.call_args.kwargs
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "payments",
        "latest",
    )
