"""Versioned tables, where an overwrite commits a new version without deleting the old one.

Spark writes the data to a new subdirectory. A small numbered manifest under `_versions` then lists
the subdirectories in that version. Readers use the highest-numbered manifest, so they never see a
failed or in-progress write. If two writers commit the same version number, only one succeeds.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.filesystem import Location
from tillflow.scratch import write_with_metrics

Writer = Callable[[DataFrame, str], None]

# Number of small parts that triggers compaction.
PARTS_PER_FOLD = 8
# Matches the directories created by `VersionedTable.write_part`.
PART_GLOB = "data-" + "[0-9a-f]" * 32


@dataclass(frozen=True)
class Part:
    """A data subdirectory and the metrics collected while writing it."""

    folder: str
    rows: int
    measures: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table with no commits."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    schema: StructType | None = None
    loads: tuple[str, ...] = ()

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = (lit(None).cast(column.dataType).alias(column.name) for column in schema)
    return spark.range(0).limit(0).select(*columns)


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return empty_frame(spark, struct_type)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), to_arrow_schema(struct_type)), struct_type
    )


def parquet_writer(*partition_by: str) -> Writer:
    return lambda df, path: df.write.partitionBy(*partition_by).parquet(path)


def compact_small_parts(
    parts: tuple[Part, ...], rewrite: Callable[[tuple[Part, ...]], Part]
) -> tuple[Part, ...]:
    """Compact recent parts into one using `rewrite`, once enough have accumulated.

    Leading parts with more rows than all later parts combined are skipped. A row is therefore
    rewritten only when its part at least doubles, and the part count is logarithmic in the rows.
    """

    def exceeds_later_total(index: int) -> bool:
        return parts[index].rows > sum(part.rows for part in parts[index + 1 :])

    start = next(
        (i for i in range(len(parts)) if not exceeds_later_total(i)), len(parts)
    )
    if len(parts) - start < PARTS_PER_FOLD:
        return parts
    return (*parts[:start], rewrite(parts[start:]))


class VersionedTable:
    """A versioned table stored at `path`, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._versions = Location(spark, f"{path}/_versions")

    def _record(self, number: int) -> Location:
        """Return a manifest's location. With 1,000 per shard, two short listings find the latest."""
        return self._versions / f"{number // 1000:07d}/{number:010d}.json"

    def latest(self) -> Version:
        """Return the latest committed version."""
        numbers = (
            int(name.removesuffix(".json"))
            for shard in self._versions.names_descending("[0-9]*")
            for name in (self._versions / shard).names_descending("[0-9]*.json")
        )
        number = next(numbers, 0)
        if not number:
            return Version()
        manifest = json.loads(self._record(number).read_text())
        parts = tuple(Part(**part) for part in manifest["parts"])
        return Version(
            number,
            parts,
            StructType.fromJson(manifest["schema"]),
            tuple(manifest["loads"]),
        )

    def paths(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.path}/{part.folder}" for part in parts]

    def write_part(
        self, rows: DataFrame, writer: Writer, /, **metric_exprs: Column
    ) -> Part:
        """Write rows to a new part. Readers cannot see it until a committed version includes it."""
        path = Location(self.spark, self.path).own_subfolder("data")
        metrics = write_with_metrics(
            rows, lambda df: writer(df, path), _rows=count("*"), **metric_exprs
        )
        return Part(posixpath.basename(path), metrics.pop("_rows"), metrics)

    def discard(self, part: Part) -> None:
        """Delete a part that is no longer needed, if this run wrote it."""
        part_dir = Location(self.spark, self.path) / part.folder
        Location(self.spark, part_dir.qualified()).remove_if_own()

    def commit(self, version: Version) -> Version:
        """Commit a version; raise FileExistsError if another writer already used its number."""
        manifest = {
            "parts": [asdict(part) for part in version.parts],
            "schema": version.schema.jsonValue(),
            "loads": version.loads,
        }
        self._record(version.number).create_text(json.dumps(manifest))
        return version

    def replace(
        self, rows: DataFrame, writer: Writer | None = None, /, **metric_exprs: Column
    ) -> Version:
        """Overwrite the table with `rows`, as Parquet unless a writer is given."""
        number = self.latest().number + 1
        part = self.write_part(rows, writer or parquet_writer(), **metric_exprs)
        return self.commit(Version(number, (part,), rows.schema))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of a Parquet table, defaulting to the latest."""
        version = version or self.latest()
        if version.schema is None:
            raise FileNotFoundError(f"{self.path} has no complete version")
        if not version.parts:
            return empty_frame(self.spark, version.schema)
        return self.spark.read.schema(version.schema).parquet(
            *self.paths(version.parts)
        )

    def read_or_empty(
        self, schema: StructType | str, version: Version | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with `schema` if the table has no commits."""
        version = version or self.latest()
        return self.read(version) if version.number else empty_frame(self.spark, schema)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup.

        In-progress writes are included, so a retention policy should skip recent directories.
        """
        part_dirs = set(Location(self.spark, self.path).names_descending(PART_GLOB))
        referenced_dirs = {part.folder for part in self.latest().parts}
        return [
            f"{self.path}/{part_dir}"
            for part_dir in sorted(part_dirs - referenced_dirs)
        ]
