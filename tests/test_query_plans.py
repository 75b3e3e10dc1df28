"""Tests for physical plan properties that affect performance at scale."""

import pytest
from pyspark.sql.functions import col
from tillflow.catalog import QUERIES
from tillflow.plans.merchants import open_daily_totals_table, merge_load
from tillflow.plans.rates import write_daily_rates
from tillflow.sources.tables import read_table
from tillflow.streaming.curate import stream_curate

REPORTS = [
    name
    for name, query in QUERIES.items()
    if ".reports." in query.__module__ and not query.__module__.endswith("networks")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    for operator in (
        "EvalPython",
        "InPandas",
        "InArrow",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert operator not in plan


def test_curation_parses_once_and_never_shuffles(spark, sample_dir, tmp_path, plan_of):
    write_daily_rates(spark, sample_dir, str(tmp_path))
    plan = plan_of(
        stream_curate(read_table(spark, sample_dir, "card_messages"), str(tmp_path))
    )
    assert plan.count("from_json(") == 1
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_key_filter_is_pushed_down_through_keyed_table(
    spark, sample_dir, tmp_path, plan_of
):
    totals_table = open_daily_totals_table(spark, str(tmp_path))
    for load_id in ("a", "b"):
        merge_load(
            totals_table, read_table(spark, sample_dir, "landed_transactions"), load_id
        )
    assert "EqualTo(txn_date" in plan_of(
        totals_table.read().where(col("txn_date") == "2024-06-01")
    )


def test_top_merchants_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_merchants_per_city"](spark, sample_dir))
    assert "row_number(), 5, Partial" in plan
