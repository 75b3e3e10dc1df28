from __future__ import annotations

import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tillflow import build_session
from tillflow.operators import graphs, ordering, skew
from tillflow.sources import versioned


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks once to mimic a cluster."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillflow tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(monkeypatch, spark):
    """Force large-table code paths on small inputs: hot keys, many blocks and no auto-broadcast."""
    monkeypatch.setattr(skew, "HOT_ROWS", 60)
    monkeypatch.setattr(ordering, "BLOCK_WIDTH", 16)
    monkeypatch.setattr(graphs, "LARGE_GRAPH_LINKS", 100)
    monkeypatch.setattr(graphs, "LINKS_PER_PARTITION", 150)
    monkeypatch.setattr(versioned, "PARTS_PER_FOLD", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
