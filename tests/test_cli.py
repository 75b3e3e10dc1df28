"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import pytest

from tests.builders import make_transaction, write_source_csv
from tillflow import cli
from tillflow.catalog import MONITORS
from tillflow.plans.merchants import open_daily_totals_table
from tillflow.sources.versioned import VersionedTable
from tillflow.streaming.scoring import FraudScorer

DESTINATION_ARGS = "--endpoint @inbox --destination desk --state @state"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    rows = [
        make_transaction(user_id="1"),
        make_transaction("2024-02-01", user_id="2", is_fraud="Yes"),
    ]
    write_source_csv(tmp_path / "raw.csv", rows)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_monitoring_and_scoring(spark, tmp_path, run):
    run("produce --source @raw.csv --topic @topic")
    run(
        "monitor --watch profiles --topic @topic --folder @profiles --once --from-start"
    )
    run("train --source @raw.csv --model @model --until 2025-01-01")
    run("score --model @model --topic @topic --folder @scores --once --from-start")
    assert MONITORS["profiles"](spark, f"{tmp_path}/profiles").result().count() == 2
    assert (
        FraudScorer(spark, f"{tmp_path}/model", f"{tmp_path}/scores").result().count()
        == 2
    )


@pytest.mark.parametrize(
    ("command", "rows"),
    [("curate-history", 1), ("quarantine", 2), ("merchant-dimension", 1)],
)
def test_rerun_overwrites_table(spark, tmp_path, run, capsys, command, rows):
    for _ in range(2):
        assert run(f"{command} --source @raw.csv --table @table") == 0
    assert VersionedTable(spark, f"{tmp_path}/table").read().count() == rows
    run("unused-folders --root @ --older-than 0")
    assert len(capsys.readouterr().out.split()) == 1


def test_named_queries(spark, tmp_path, sample_dir, run, capsys):
    run("list")
    assert "weekday_hour_heatmap: " in capsys.readouterr().out
    run(f"query --name weekday_hour_heatmap --data {sample_dir} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 168
