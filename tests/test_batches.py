"""Tests for export, backfill, compaction and snapshots on the local filesystem."""

import threading
from pathlib import Path

import pytest
from tests.builders import at, make_df, landed
from tillflow.session import override_setting


@pytest.fixture
def batches(tmp_path) -> Path:
    (tmp_path / "batches").mkdir()
    return tmp_path / "batches"


def collect_users(df) -> list[str]:
    return sorted(row.User for row in df.collect())


def test_overlapping_overrides_restore_session_config(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    first = override_setting(spark, key, "5")
    second = override_setting(spark, key, "6")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "6"
    assert spark.conf.get(key, None) is None
