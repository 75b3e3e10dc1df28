"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.catalog import MONITORS, QUERIES
from tillflow.functions.money import DEFAULT_RATE
from tillflow.functions.times import EPOCH, to_micros
from tillflow.models.fraud import train_fraud_model
from tillflow.plans import (
    compact,
    export,
    history,
    merchants,
    produce,
    publish,
    rates,
    refresh,
    repair,
    storage,
)
from tillflow.session import build_session
from tillflow.sources.csv_files import scan_raw_csv
from tillflow.sources.endpoints import endpoint_at
from tillflow.sources.landing import read_landed, scan_new_parquet
from tillflow.sources.topics import resolve_topic
from tillflow.streaming.arrivals import publish_by_arrival
from tillflow.streaming.curate import LANDING_INTERVAL, run_curation
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.scoring import FraudScorer

# A command returns whether any rows failed, or None if it only signals failure by raising.
Command = Callable[[SparkSession, Namespace], bool | None]


def _parse_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_REQUIRED_OPTIONS = {
    "source": "raw transaction CSV, a file or a folder",
    "topic": "kafka://host:port/name, or a folder",
    "data": "folder of the standard tables",
    "landing": "folder of landed Parquet files",
    "batches": "folder of CSV batches",
    "snapshots": "folder of snapshot versions, or of plain CSV parts to publish",
    "progress": "folder in which this job saves its position",
    "state": "folder of marks, outboxes and receipts",
    "endpoint": "report endpoint: an http(s) URL, or a folder",
    "destination": "name under which the endpoint's mark is kept",
    "root": "folder under which every stage gets its own",
    "table": "folder of the stored table",
    "folder": "folder of the job's progress, state and result",
    "model": "folder of the fraud model",
    "received": "folder of the requests that the endpoint accepted",
    "store": "a batch folder or a snapshot folder",
    "load": "name of the load; a name that was merged before is skipped",
}
_OPTIONAL_OPTIONS = {
    "given-up": {
        "help": "Parquet folder for the messages that the topic kept refusing"
    },
    "since": {
        "type": _parse_time,
        "default": EPOCH,
        "help": "the report's first mark, an ISO time",
    },
    "older-than": {
        "type": _hours,
        "default": storage.LONGEST_WRITE,
        "help": "hours (24)",
    },
    "rate-table": {
        "help": "daily rate table; without it all days have the default rate"
    },
    "default-rate": {"type": float, "default": DEFAULT_RATE, "help": "dong per dollar"},
    "interval": {
        "default": LANDING_INTERVAL,
        "help": "time between batches (%(default)s)",
    },
    "once": {"action": "store_true", "help": "take what is waiting, then stop"},
    "from-start": {
        "action": "store_true",
        "help": "at the first start, take the backlog too",
    },
    "no-preview": {"action": "store_true", "help": "do not log sample rows"},
    "time": {
        "type": _parse_time,
        "help": "ISO time that names the batch; now by default",
    },
    "until": {
        "type": _parse_time,
        "required": True,
        "help": "learn from rows before this ISO time",
    },
    "basic": {"action": "store_true", "help": "send only the nine basic fields"},
    "max-connections": {
        "type": int,
        "help": "most tasks that call the endpoint at once",
    },
    "convert-with": {
        "help": "daily rate table with which to send backfilled dollars as dong"
    },
    "lenient": {
        "action": "store_true",
        "help": "skip damaged items; read page decimals as such",
    },
    "watch": {
        "required": True,
        "choices": list(MONITORS),
        "help": "which monitor to run",
    },
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see `list`",
    },
    "output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
}
_STREAM_OPTIONS = ("interval", "once")
_RATE_OPTIONS = ("rate-table", "default-rate")
_DESTINATION_OPTIONS = (
    "endpoint",
    "destination",
    "state",
    "basic",
    "max-connections",
    "convert-with",
)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


def _trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.interval


def _subscribe(spark: SparkSession, args: Namespace, checkpoint_path: str) -> DataFrame:
    return resolve_topic(args.topic).subscribe(
        spark, checkpoint_path, skip_backlog=not args.from_start
    )


def _build_destination(spark: SparkSession, args: Namespace) -> publish.Destination:
    return publish.Destination(
        name=args.destination,
        endpoint=endpoint_at(spark, args.endpoint),
        state=args.state,
        basic=args.basic,
        max_connections=args.max_connections,
        convert_with=args.convert_with,
    )


def _run_monitor(monitor: Monitor, args: Namespace) -> None:
    messages_df = _subscribe(monitor.spark, args, monitor.progress)
    monitor.start(messages_df, _trigger_interval(args)).awaitTermination()


@_command("produce", "source", "topic", "given-up")
def _produce(spark: SparkSession, args: Namespace) -> bool:
    """Send every row of a raw CSV to the topic."""
    return (
        produce.produce(
            spark, args.source, resolve_topic(args.topic), args.given_up
        ).failed_rows
        > 0
    )


@_command("rates", "data", "table", "default-rate", "lenient")
def _write_rates(spark: SparkSession, args: Namespace) -> None:
    """Build the daily exchange rate table from stored responses."""
    rates.write_daily_rates(
        spark, args.data, args.table, args.default_rate, args.lenient
    )


@_command("cache-rates", "data", "table")
def _cache_rates(spark: SparkSession, args: Namespace) -> None:
    """Upsert fetched exchange rates into the rate cache."""
    rates.upsert_rate_cache(spark, args.data, args.table)


@_command(
    "curate",
    "topic",
    "landing",
    "progress",
    *_RATE_OPTIONS,
    *_STREAM_OPTIONS,
    "from-start",
    "no-preview",
)
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Convert the topic's valid payments to VND and write them to the landing zone as Parquet."""
    run_curation(
        _subscribe(spark, args, args.progress),
        args.landing,
        args.progress,
        args.rate_table,
        args.default_rate,
        _trigger_interval(args),
        preview=not args.no_preview,
    )


@_command("export", "landing", "batches", "progress", "time")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the newly landed rows as a CSV batch."""
    export.export_landed(spark, args.landing, args.batches, args.progress, args.time)


@_command("backfill", "source", "batches", "time")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Upload a raw CSV as a manual batch."""
    export.backfill_raw(spark, args.source, args.batches, args.time)


@_command("compact", "batches", "snapshots")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the batches into a snapshot."""
    compact.compact_snapshot(spark, args.batches, args.snapshots)


@_command("publish", "snapshots", *_DESTINATION_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Publish snapshot rows newer than the high-water mark."""
    report = publish.publish_snapshot(
        spark, args.snapshots, _build_destination(spark, args)
    )
    return report.refused_rows > 0


@_command("refresh", "batches", "snapshots", *_DESTINATION_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Compact the batches and publish the snapshot. Intended to run on a schedule."""
    report = refresh.refresh(
        spark, args.batches, args.snapshots, _build_destination(spark, args)
    )
    return report.publishing.refused_rows > 0


@_command("repair", "snapshots", "received", "since", *_DESTINATION_OPTIONS)
def _repair(spark: SparkSession, args: Namespace) -> bool:
    """Publish rows skipped by the high-water mark and list delivered rows that no longer exist."""
    destination = _build_destination(spark, args)
    since_micros = to_micros(args.since)
    report = repair.repair_report(
        spark, args.snapshots, args.received, destination, since_micros
    )
    return report.refused_rows > 0


@_command("chain", "topic", "root", *_DESTINATION_OPTIONS, *_RATE_OPTIONS, "from-start")
def _chain(spark: SparkSession, args: Namespace) -> bool:
    """Run the end-to-end pipeline on pending messages, from topic to endpoint."""
    destination = _build_destination(spark, args)
    messages_df = _subscribe(spark, args, refresh.curation_checkpoint_path(args.root))
    report = refresh.run_chain(
        messages_df, args.root, destination, args.rate_table, args.default_rate
    )
    return report.publishing.refused_rows > 0


@_command(
    "publish-arrivals", "landing", "progress", *_DESTINATION_OPTIONS, *_STREAM_OPTIONS
)
def _publish_arrivals(spark: SparkSession, args: Namespace) -> bool:
    """Publish landed rows as they arrive, including late data."""
    landed_df = scan_new_parquet(spark, args.landing)
    return (
        publish_by_arrival(
            landed_df,
            _build_destination(spark, args),
            args.progress,
            _trigger_interval(args),
        )
        > 0
    )


@_command("import-marks", "data", "state")
def _import_marks(spark: SparkSession, args: Namespace) -> None:
    """Import high-water marks stored as text."""
    publish.import_marks(spark, args.data, args.state)


@_command("advance-marks", "data", "state")
def _advance_marks(spark: SparkSession, args: Namespace) -> None:
    """Advance all high-water marks past the landed rows without publishing those rows."""
    publish.advance_marks(spark, args.data, args.state).show(truncate=False)


@_command("curate-history", "source", "table", *_RATE_OPTIONS)
def _curate_history(spark: SparkSession, args: Namespace) -> None:
    """Curate a raw CSV in batch mode, using the exchange rate for each payment's date."""
    raw_df = scan_raw_csv(spark, args.source)
    daily_rates = rates.read_daily_rates(spark, args.rate_table)
    history.curate_history(raw_df, daily_rates, args.table, args.default_rate)


@_command("quarantine", "source", "table")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a raw CSV into accepted and quarantined rows."""
    history.quarantine(scan_raw_csv(spark, args.source), args.table)


@_command("merchant-dimension", "source", "table")
def _merchant_dimension(spark: SparkSession, args: Namespace) -> None:
    """Write the merchant dimension with its category code history."""
    merchants.write_merchant_dimension(scan_raw_csv(spark, args.source), args.table)


@_command("merge-totals", "landing", "load", "table")
def _merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge one folder of landed files into the daily merchant totals."""
    totals = merchants.open_daily_totals_table(spark, args.table)
    merchants.merge_load(totals, read_landed(spark, args.landing), args.load)


@_command("compact-landed", "landing", "table")
def _compact_landed(spark: SparkSession, args: Namespace) -> None:
    """Compact the landed files into a few large files per month."""
    compacted = compact.rewrite_by_month(read_landed(spark, args.landing), args.table)
    compact.summarize_months(compacted).show(truncate=False)


@_command("monitor", "watch", "topic", "folder", *_STREAM_OPTIONS, "from-start")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update totals, profiles or alerts from the topic."""
    _run_monitor(MONITORS[args.watch](spark, args.folder), args)


@_command("train", "source", "model", "until")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a fraud model on a labelled raw CSV."""
    train_fraud_model(scan_raw_csv(spark, args.source), args.model, args.until)


@_command("score", "model", "topic", "folder", *_STREAM_OPTIONS, "from-start")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages with a saved fraud model."""
    _run_monitor(FraudScorer(spark, args.model, args.folder), args)


@_command("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the standard tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


@_command("current-files", "store")
def _list_current_files(spark: SparkSession, args: Namespace) -> None:
    """List a store's current CSV files, which together contain each record exactly once."""
    for path in storage.current_files(spark, args.store):
        print(path)


@_command("unused-folders", "root", "older-than")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List data folders no longer used by the tables under a root folder."""
    for folder in storage.unused_folders(spark, args.root, args.older_than):
        print(folder.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            required_kwargs = {"required": True, "help": _REQUIRED_OPTIONS.get(option)}
            subparser.add_argument(
                f"--{option}", **_OPTIONAL_OPTIONS.get(option, required_kwargs)
            )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    return 1 if command(build_session(f"tillflow {args.command}"), args) else 0
