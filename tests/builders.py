"""Builders for small synthetic test rows and tables."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import to_micros
from tillflow.schemas import SOURCE_FIELDS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_micros(text: str) -> int:
    return to_micros(at(text))


def make_transaction(time: datetime | str = "2024-01-07 06:21", **fields) -> dict:
    time = at(time) if isinstance(time, str) else time
    return {
        "user_id": "8",
        "card_no": "2",
        "txn_year": str(time.year),
        "txn_month": str(time.month),
        "txn_day": str(time.day),
        "txn_time": f"{time:%H:%M}",
        "amount": "$10.00",
        "use_chip": "Chip Transaction",
        "merchant_name": "3500000000000000042",
        "merchant_city": "Northfold",
        "merchant_state": "CA",
        "zip": "01017",
        "mcc": "5411",
        "error_text": "",
        "is_fraud": "No",
    } | fields


def make_message(
    offset: int, value: dict | bytes | None, sent_at: datetime, partition: int = 0
) -> dict:
    key = b"0"
    if isinstance(value, dict):
        key = None if value["card_no"] is None else value["card_no"].encode()
        value = json.dumps(
            {SOURCE_FIELDS[column]: text for column, text in value.items()}
        ).encode()
    position = {"partition_no": partition, "msg_offset": offset}
    return position | {"sent_at": sent_at, "msg_key": key, "msg_value": value}


def landed(time: datetime | str | None = "2024-01-07 06:21", **fields) -> dict:
    return {
        "file_name": "part-0.parquet",
        "landed_at": at("2024-02-01 00:00"),
        "user_id": "8",
        "card_no": "2",
        "event_time": at(time) if isinstance(time, str) else time,
        "event_hour": 6,
        "day_label": "Chủ Nhật",
        "amount_vnd": 250_000.0,
        "merchant_name": "3500000000000000042",
        "merchant_city": "Northfold",
        "error_text": None,
        "is_fraud": "No",
    } | fields


def make_csv_text(rows: Iterable[Sequence], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def write_source_csv(path: Path, transactions: Iterable[dict]) -> str:
    records = ([row[column] for column in SOURCE_FIELDS] for row in transactions)
    path.write_bytes(make_csv_text([SOURCE_FIELDS.values(), *records]).encode())
    return str(path)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_parquet_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically write `rows` to a new Parquet file in `folder`, using the schema of `table_name`."""
    folder.mkdir(exist_ok=True)
    target = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), folder / "_draft")
    (folder / "_draft").rename(target)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to `folder` in up to three Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for start in range(3 if len(rows) > 3 else 1):
            add_parquet_file(
                folder / f"{name}.parquet",
                name,
                rows[start::3] if len(rows) > 3 else rows,
            )
    return str(folder)
