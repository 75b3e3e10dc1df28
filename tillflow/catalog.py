"""Registry of the reports and monitors exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import anomalies, forecast, fraud, segments
from tillflow.plans import refresh
from tillflow.reports import (
    billing,
    networks,
    risk,
    signals,
    sketches,
    spending,
    users,
)
from tillflow.streaming import (
    alerts,
    chains,
    curate,
    profiles,
    routing,
    scoring,
    totals,
)

Query = Callable[[SparkSession, str], DataFrame]

MONITORS = {
    "routes": routing.Router,
    "resends": chains.ResendFilter,
    "sessions": chains.CardSessions,
    "city-totals": totals.CityBucketTotals,
    "lag": totals.LagMonitor,
    "profiles": profiles.CardProfiles,
    "bursts": alerts.CardBursts,
    "streaks": alerts.ErrorStreaks,
    "retries": alerts.RetryMatcher,
}


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Find public functions that require only `spark` and `data_dir` and return a DataFrame."""
    queries = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            returns_dataframe = function.__annotations__.get("return") == "DataFrame"
            if (
                required == ["spark", "data_dir"]
                and returns_dataframe
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


QUERIES = {
    **_discover_queries(alerts, chains, curate, profiles, routing, scoring, totals),
    **_discover_queries(billing, networks, risk, signals, sketches, spending, users),
    **_discover_queries(anomalies, forecast, fraud, segments),
}
